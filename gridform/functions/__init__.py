"""Column expressions for typing and repairing raw text values."""
