"""Readers for stored tables, paginated APIs, raw JSON pages, CSV files and databases."""
