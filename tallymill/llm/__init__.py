"""Operators that prepare text corpora for language model training.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to the tables in a data directory. The
rest of the library does not import this package. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated, whatever its length.
- Each input row is one document and produces its own output row, including duplicates and rows with a null id.
- Only the columns listed in `keep` are passed through to the output. Other columns are ignored, and an output column
  replaces a passthrough column with the same name.
- Empty input produces an empty DataFrame with the usual schema.
"""
