"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_one_copy_stays_of_rows_with_missing_or_repeated_ids(spark):
    texts = [made_up_text(seed) for seed in range(4)]
    ids = [(None, 0), (None, 1), (None, 1), (5, 2), (5, 2), (6, 3), (7, 3)]
    docs = spark.createDataFrame([(i, texts[n], "en", "s", len(texts[n])) for i, n in ids], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted(row.text for row in left) == sorted(texts)


def test_shared_passages_of_just_over_fifty_words_are_cut(spark):
    shared, own = made_up_text(10, words=51), [made_up_text(seed) for seed in (11, 12)]
    assert 250 < len(shared) < 400
    docs = spark.createDataFrame([(n, f"{text}\n{shared}", "en", "s", 0) for n, text in enumerate(own)], DOCS)
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted(row.text.strip() for row in left) == sorted(own)


#: A column for every name that a stage uses for its own results.
CLASHES = ["score", "predicted", "kept", "n_words", "word_chars", "base_failed", "n_removed", "kept_text", "component_id", "stored_row"]


def pipeline_tables(spark, folder, docs):
    """Documents and labels as the pipeline reads them; toxic texts hold a made-up insult."""
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.filter("doc_id IS NOT NULL").selectExpr("doc_id", "1 AS quality", "int(coalesce(text, '') LIKE '%blodmann%') AS toxic")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_every_stage_and_the_whole_pipeline(spark, scratch):
    """Clean texts reach the end whole; a toxic one, a short one, a copy and null texts do not."""
    clean = [made_up_text(seed) for seed in range(60)]
    toxic = [f"{made_up_text(100 + n)} blodmann" for n in range(12)]
    rows = list(enumerate(clean + toxic + [clean[0], "too short", None, ""])) + [(None, clean[1]), (None, None)]
    docs = spark.createDataFrame([(n, text, "en" if n else None, "s", len(text or "")) for n, text in rows], DOCS)
    docs = docs.selectExpr("*", *(f"'own {name}' AS {name}" for name in CLASHES))
    pipeline_tables(spark, scratch, docs)
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        assert all(row[column] == f"own {column}" for row in left.collect() for column in CLASHES)
    assert sorted(row.text for row in left.collect()) == sorted(clean)
    packed = corpus_pipeline.run(spark, scratch).collect()
    tokens = {}
    for piece in packed:
        tokens[piece.doc_id] = tokens.get(piece.doc_id, 0) + piece.length
        assert len(np.frombuffer(piece.token_ids, np.uint32)) == piece.length
    assert len(packed) >= 60 and all(piece.doc_tokens == tokens[piece.doc_id] for piece in packed if piece.doc_id)


def test_pipeline_of_an_empty_table(spark, scratch):
    pipeline_tables(spark, scratch, spark.createDataFrame([], DOCS))
    assert corpus_pipeline.run(spark, scratch).count() == 0
