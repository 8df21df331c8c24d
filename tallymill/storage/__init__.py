"""Storage for intermediate results (scratch tables) and results that persist across runs (stored tables)."""
