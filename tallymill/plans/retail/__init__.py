"""Retail orders: aggregations over the raw CSV files and analyses of the typed order rows."""
