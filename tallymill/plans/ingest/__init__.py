"""Audit, repair and load raw delimited files into stored tables."""
