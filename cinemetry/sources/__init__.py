"""Readers for the catalogue tables, the raw title feeds and databases."""

from cinemetry.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
