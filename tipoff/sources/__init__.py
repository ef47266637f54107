"""Readers and writers for tables and files."""
