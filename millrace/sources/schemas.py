"""Schemas found once, kept, and compared with those of later files."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession, types as T

from millrace.sinks.versions import current_version, new_version
from millrace.sources.files import from_rows


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Keep the schema that later files are expected to have, replacing an older one."""
    with new_version(spark, path) as folder:
        from_rows(spark, [(schema.json(),)], "value string").coalesce(1).write.text(folder)


def load_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema kept at ``path``, or None if there is none yet."""
    folder = current_version(spark, path)
    return T.StructType.fromJson(json.loads(spark.read.text(folder).first().value)) if folder else None


def schema_changes(expected: T.StructType, found: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns that appeared, vanished or changed their type: name, expected and found type."""
    before, now = ({field.name: field.dataType.simpleString() for field in schema} for schema in (expected, found))
    return [(name, before.get(name), now.get(name)) for name in dict.fromkeys([*before, *now]) if before.get(name) != now.get(name)]
