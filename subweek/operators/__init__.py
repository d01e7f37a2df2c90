"""DataFrame operators of the weekly subscriber feature library."""
