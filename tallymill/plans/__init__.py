"""Batch queries and jobs, with one package per data domain.

A *query* takes `(spark, source)` and returns a DataFrame. A `write_*` *job* also takes a new target
directory and writes the result there. The logic lives in DataFrame transformations that can be used independently.
Each query's output is specified by the adjacent `sql/<query>.sql` file (see `tallymill.specs`).
"""
