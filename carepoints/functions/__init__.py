"""Column expressions and constants shared by the operators."""
