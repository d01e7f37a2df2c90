"""Runnable jobs of the weekly subscriber feature library."""
