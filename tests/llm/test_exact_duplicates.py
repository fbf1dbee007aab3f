"""Exact duplicates against a plain grouping of whole texts and a DuckDB statement."""

import hashlib
import re

import duckdb
from pyspark.sql import functions as F

from millrace.llm.exact_duplicates import EXACT_DUPLICATES_SQL, find_exact_duplicates

TEXTS = ["a  b", "a b", "a\tb", "a\x0b\r\nb", " a b", "a b", "", None, "\n", " ", "x" * 200_000, "x" * 200_000 + "y", "A b", "é"] * 3


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return {(doc_id, min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc_id in ids}


def test_groups_equal_whole_texts_under_any_hash(spark):
    rows = [(97 * n % 1000, text) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for content_hash in (F.md5, lambda text: F.substring(F.md5(text), 1, 1), lambda text: F.lit("all collide")):
        assert {tuple(r) for r in find_exact_duplicates(docs, content_hash=content_hash).collect()} == expected(rows)


def test_groups_equal_the_statement(spark, data_root):
    path = f"{data_root}/odd/documents.parquet"
    got = find_exact_duplicates(spark.read.parquet(path)).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert sorted(map(tuple, got)) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_one_row_stays_if_ids_repeat_or_are_missing(spark):
    rows = [(1, "a", 0), (1, "a", 1), (None, "a", 2), (None, "b", 3), (None, "b", 4), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = find_exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.keep_id or 0, r.group_size, r.doc_id or 0) for r in got if r.kept) == [(0, 2, 0), (1, 3, 1), (5, 1, 5)]
    assert find_exact_duplicates(docs.limit(0)).count() == 0
