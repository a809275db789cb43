"""Readers and writers: Parquet tables, delimited text, JSON lines, catalog tables."""

from tabkit.sources.tables import (
    read_csv,
    read_jsonl,
    read_table,
    replace_table,
    write_csv,
)

__all__ = ["read_csv", "read_jsonl", "read_table", "replace_table", "write_csv"]
