"""Column expressions shared by the operators. None of them raises an error on invalid data."""
