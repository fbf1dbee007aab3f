"""Cleans a document table for training and packs what is left into sequences.

``run(spark, tables_dir)`` applies the stages in order. Each reads all that its
predecessor kept, from Parquet files in the shared checkpoint folder, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from millrace.llm.components import stored
from millrace.llm.queries import WORD_VOCABULARY
from millrace.llm.vocabularies import tokenizer_path

#: Bytes of a repeated passage: few enough for 50 words of a text with short words.
PASSAGE_BYTES = 250


def _with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage while columns it does not use bear neutral names, so that none clashes with a new one."""
    used = {"doc_id", "text", "lang", "source"}
    names = {name: name if name in used else f"__own{n}" for n, name in enumerate(docs.columns)}
    return stage(docs.withColumnsRenamed(names)).select(*(F.col(own).alias(name) for name, own in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity score, learned from the labels, does not reject.

    Null and empty texts are not toxic; repeated rows are judged alike. Rows
    without an id are scored, but no label applies to them.
    """
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _with_own_columns(docs, lambda rows: toxicity.score_toxicity(rows, model).filter("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are ordinary for their language and source.

    Null, empty and very short texts go; repeated rows are judged alike. Null
    languages and sources are groups like others.
    """
    return _with_own_columns(docs, lambda rows: quality.judge_quality(rows).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, whether ids are missing, repeated or neither.

    Texts without words are no duplicates of each other and stay.
    """
    def keep(rows: DataFrame) -> DataFrame:
        # Rows are told apart by a number of their own, stored so that every read sees the same one.
        rows = stored(rows.withColumn("stored_row", F.monotonically_increasing_id()), "numbered-rows")
        kept = near_duplicates.find_near_duplicates(rows, doc_id="stored_row").filter("kept").select("stored_row")
        return rows.join(kept.hint("merge"), "stored_row", "left_semi")

    return _with_own_columns(docs, keep)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of about 50 words that other documents hold too; documents left without text go.

    ``n_chars`` follows the new text.
    """
    def cut(rows: DataFrame) -> DataFrame:
        # A cut inside a character leaves bytes that are no text.
        plain = F.col("kept_text").cast("string")
        text = F.when(F.is_valid_utf8(plain), plain).otherwise(F.replace(F.make_valid_utf8(plain), F.lit("\ufffd"), F.lit("")))
        return (repeated_passages.remove_repeated_passages(rows, length=PASSAGE_BYTES).withColumn("text", text)
                .filter(F.length(F.trim("text")) > 0))

    left = _with_own_columns(docs, cut)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their token ids.

    An empty text is packed as its end token; repeated rows are packed one by one.
    """
    return packing.pack_documents(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
