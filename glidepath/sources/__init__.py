"""Readers of the raw tables and writers of the published tables."""

from glidepath.sources.tables import RAW_SCHEMAS, RawTables, load_raw, read_table

__all__ = ["RAW_SCHEMAS", "RawTables", "load_raw", "read_table"]
