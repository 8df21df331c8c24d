"""Analyses of the typed star schema: the `viewings` fact table and `titles`, `members` and `locations` dimensions.

Unless a query states otherwise, every ingested viewing row is counted, including duplicates and corrections,
and each title or member resolves to its latest record (highest `record_no`).
"""
