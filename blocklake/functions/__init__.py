"""Column expressions: text patterns, hash keys, stamps and durations."""
