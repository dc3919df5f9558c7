"""Reusable table operators and data-quality checks."""
