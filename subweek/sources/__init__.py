"""Schemas, reads and writes of the weekly subscriber feature library."""
