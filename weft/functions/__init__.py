"""Column expressions shared by the operators, plus user functions for SQL."""
