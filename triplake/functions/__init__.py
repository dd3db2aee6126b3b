"""Column expressions: row keys, time arithmetic, text parsing and casts."""
