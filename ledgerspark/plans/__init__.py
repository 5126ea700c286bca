"""Composed jobs: each reads the bill tables from a folder and returns a DataFrame."""
