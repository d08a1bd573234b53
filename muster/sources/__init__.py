"""Readers for the exported tables, the management database and supplementary files."""
