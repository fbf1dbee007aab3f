"""Exact duplicates among texts, found by content hashes and confirmed byte by byte.

Everything here is Spark SQL. Texts are grouped by a 128-bit hash, and inside
each group by their bytes. Should different texts ever share a hash, the text
itself joins their key, so that no collision merges them. From then on only
narrow rows of ids and keys move, and copies of one text are counted where they
lie before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import stored
from millrace.operators.joins import frequent_keys, join_lookup


def normalised(text: Column) -> Column:
    """A text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents with equal text and choose the one that stays.

    Texts are equal when identical after replacing runs of white space by one
    space; null counts as empty. Returns one row per input row: the id,
    ``keep_id`` (the smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Exactly one row of each group is
    kept: that of the smallest id, any one of them if the id is repeated, and a
    row without an id only where no other has one. Other columns are not
    returned, so their names cannot clash.
    """
    texts = docs.select(docs[doc_id].alias("id"), normalised(docs[text]).alias("text")).withColumn("key", content_hash(F.col("text")))
    collisions = stored(texts.groupBy("key", "text").agg(F.count("*").alias("copies"))
                        .groupBy("key").agg(F.count("*").alias("texts")).filter("texts > 1"), "hash-collisions")
    key = F.when(F.col("texts").isNull(), F.col("key")).otherwise(F.concat_ws(" ", "key", "text"))
    rows = stored(texts.join(collisions, "key", "left").select(
        "id", F.monotonically_increasing_id().alias("row"), key.alias("key"), F.sha2("text", 256).alias("text_sha256")), "text-keys")
    groups = stored(rows.groupBy("key").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"),
        F.coalesce(F.min_by("row", "id"), F.min("row")).alias("keep_row")), "equal-texts")
    found = join_lookup(rows, groups, "key", frequent_keys(groups, "key", "group_size"))
    return found.select(F.col("id").alias(doc_id), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                        "text_sha256")


# A DuckDB statement over a view ``documents`` with an id for every row.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
