"""Spark jobs for text corpora, retail orders and video viewing data."""

__version__ = "0.1.0"
