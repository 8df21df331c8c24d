"""Customer and order queries over a directory of pipe-delimited files."""
