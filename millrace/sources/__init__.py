"""Readers for tables, text lines, CSV exports, word lists and message topics."""

from millrace.sources.files import (
    from_rows,
    read_csv_inferred,
    read_csv_typed,
    read_lines,
    read_positional,
    read_table,
    read_word_list,
)
from millrace.sources.messages import MESSAGE_SCHEMA, read_message_stream, read_messages
from millrace.sources.schemas import load_schema, save_schema, schema_changes

__all__ = [
    "MESSAGE_SCHEMA",
    "from_rows",
    "load_schema",
    "read_csv_inferred",
    "read_csv_typed",
    "read_lines",
    "read_message_stream",
    "read_messages",
    "read_positional",
    "read_table",
    "read_word_list",
    "save_schema",
    "schema_changes",
]
