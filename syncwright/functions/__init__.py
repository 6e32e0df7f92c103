"""Column expressions: canonical value and row forms, and the fixed copy rules."""
