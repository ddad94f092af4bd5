"""Column expressions: key folding, document numbers, dates and durations, business rules."""
