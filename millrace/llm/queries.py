"""The text and vector operators applied to a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` and returns one row per input row, or
per piece for packing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (byte_pairs, centroid_clusters, embedding_duplicates, exact_duplicates, language_model, main_text,
                          near_duplicates, packing, quality, repeated_passages, token_counts, toxicity, whitening)
from millrace.llm.vocabularies import tokenizer_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels").filter(~_held_out(5)))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", _held_out(5).alias("held_out"),
                                                                        "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY),
                                     limit=2048, keep=["doc_id"])


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_path(BYTE_VOCABULARY)
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return byte_pairs.decode_texts(encoded, vocabulary, keep=["doc_id"], digests=True)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict of the adaptive rules."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"), keep=["doc_id"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of at least 0.93."""
    return embedding_duplicates.find_near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model of nine tenths of them."""
    scores = language_model.score_language(_table(spark, tables_dir, "documents"), ~_held_out(10))
    return scores.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, scaled to unit variance."""
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's nearest centroid of eight, after ten rounds."""
    return centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_duplicates.find_exact_duplicates(_table(spark, tables_dir, "documents"))
