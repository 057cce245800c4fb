"""Readers for the input tables and day documents."""

from wattscore.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
