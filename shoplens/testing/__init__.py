"""Helpers for checking jobs against reference SQL run by DuckDB."""
