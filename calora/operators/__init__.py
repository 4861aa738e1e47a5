"""Relational operators: selections, aggregations, windows and sketches."""
