"""Column expressions, and the small per-row helpers that built-in functions cannot replace."""
