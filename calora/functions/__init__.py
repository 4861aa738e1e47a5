"""Column expressions: calendar buckets, comfort tests and saving formulas."""
