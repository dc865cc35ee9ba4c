"""Readers for tables, landed files, JSON and XML."""
