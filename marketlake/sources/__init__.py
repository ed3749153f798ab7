"""Readers and writers: the only modules that touch storage."""

from marketlake.sources.tables import read_table, table_path
from marketlake.sources.sinks import (
    append_new_rows,
    replace_partitions,
    write_quarantine,
)

__all__ = [
    "read_table",
    "table_path",
    "append_new_rows",
    "replace_partitions",
    "write_quarantine",
]
