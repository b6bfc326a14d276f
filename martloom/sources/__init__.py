"""Readers for warehouse tables, relational databases and JSON web services."""
