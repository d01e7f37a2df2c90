"""Column expressions of the weekly subscriber feature library."""
