"""Column expressions: text parsing, trimming and state lookups."""
