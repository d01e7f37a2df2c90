"""Structured Streaming jobs of the weekly subscriber feature library."""
