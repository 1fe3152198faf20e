"""Column expressions: numbers, text, dates, laboratory formulas and exact aggregates."""
