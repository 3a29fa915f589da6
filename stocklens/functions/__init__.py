"""Column expressions shared by the operators: rounding, text and parsing."""
