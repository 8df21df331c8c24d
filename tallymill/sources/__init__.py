"""Input sources: Parquet tables, folders of text files, and records parsed from delimited lines."""
