"""Whole jobs: each reads landing tables from a folder and returns a DataFrame."""
