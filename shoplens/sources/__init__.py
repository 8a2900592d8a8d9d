"""Readers for the landing tables, topics, files, JDBC and the order store."""
