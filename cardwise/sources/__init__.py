"""Readers and writers for the loyalty tables."""

from cardwise.sources.readers import read_receipts, read_table, table_path
from cardwise.sources.sinks import export_table, write_table

__all__ = [
    "read_receipts",
    "read_table",
    "table_path",
    "export_table",
    "write_table",
]
