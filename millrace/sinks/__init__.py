"""Writers for text folders, CSV files, tables, document collections and versioned results."""

from millrace.sinks.files import (
    CSV_WRITE_OPTIONS,
    read_single_csv,
    write_collection,
    write_csv,
    write_lines,
    write_single_csv,
    write_table,
)
from millrace.sinks.versions import new_version, read_published

__all__ = [
    "CSV_WRITE_OPTIONS",
    "new_version",
    "read_published",
    "read_single_csv",
    "write_collection",
    "write_csv",
    "write_lines",
    "write_single_csv",
    "write_table",
]
