"""Anagram classes: words grouped by their sorted characters.

The signature of a word is its code points sorted ascending and joined.
Words are taken exactly as stored (case, accents, combining marks and
trailing blanks all count), so ``Chine`` and ``chine`` are different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.functions.text import char_signature
from millrace.operators.ordering import top_k
from millrace.plans.words import clean_tokens

def _order() -> list:
    return [F.col("n").desc(), F.col("signature")]


def _per_word(words: DataFrame, col: str) -> DataFrame:
    """(signature, word, copies): repeated words cross the shuffle once per partition."""
    return (words.select(char_signature(col).alias("signature"), F.col(col).alias("word"))
            .groupBy("signature", "word").agg(F.count(F.lit(1)).alias("copies")))


def _assemble(per_word: DataFrame, distinct: bool) -> DataFrame:
    grouped = per_word.groupBy("signature").agg(
        F.array_sort(F.collect_list(F.struct("word", F.col("copies").cast("int").alias("c"))))
        .alias("_parts"),
        F.sum("copies").alias("_rows"))
    if distinct:
        words = F.transform("_parts", lambda p: p["word"])
        n = F.size("_parts")
    else:
        words = F.flatten(F.transform("_parts", lambda p: F.array_repeat(p["word"], p["c"])))
        n = F.col("_rows").cast("int")
    return grouped.select("signature", words.alias("words"), n.alias("n"))


def anagram_classes(words: DataFrame, col: str = "value", min_size: int = 2,
                    distinct: bool = False) -> DataFrame:
    """Classes of at least ``min_size`` entries: signature, words (sorted), n.

    With ``distinct=False`` every row counts and a word listed twice forms a
    class; with ``distinct=True`` only different words count. Ordered by n
    descending, then signature.
    """
    if distinct:
        classes = _assemble(_per_word(words, col), distinct)
    else:
        classes = (words.select(char_signature(col).alias("signature"), F.col(col).alias("word")).groupBy("signature")
                   .agg(F.sort_array(F.collect_list("word")).alias("words"), F.count("*").cast("int").alias("n")))
    return classes.filter(F.col("n") >= min_size).orderBy(*_order())


def class_sizes(words: DataFrame, col: str = "value", min_size: int = 2) -> DataFrame:
    """(signature, n) for every class of at least ``min_size`` rows, without word lists."""
    sizes = _per_word(words, col).groupBy("signature").agg(F.sum("copies").cast("int").alias("n"))
    return sizes.filter(F.col("n") >= min_size)


def anagram_classes_top(words: DataFrame, k: int = 200, col: str = "value",
                        min_size: int = 2) -> DataFrame:
    """The ``k`` largest classes: rank, signature, words, n.

    Sizes are ranked first; word lists are built only for the ``k`` winners,
    found with a broadcast semi join of at most ``k`` signatures.
    """
    per_word = _per_word(words, col)
    sizes = per_word.groupBy("signature").agg(F.sum("copies").cast("int").alias("n"))
    winners = top_k(sizes.filter(F.col("n") >= min_size), _order(), k)
    lists = _assemble(per_word.join(F.broadcast(winners.select("signature")), "signature",
                                    "left_semi"), distinct=False)
    return (winners.join(lists.select("signature", "words"), "signature")
            .select("rank", "signature", "words", "n").orderBy("rank"))


def anagram_class_size_counts(words: DataFrame, col: str = "value", min_size: int = 2) -> DataFrame:
    """Distribution of class sizes: n, n_classes, n_words = n * n_classes."""
    sizes = class_sizes(words, col, min_size)
    return (sizes.groupBy("n").agg(F.count(F.lit(1)).alias("n_classes"))
            .select("n", "n_classes", (F.col("n") * F.col("n_classes")).cast("long").alias("n_words")))


def prose_anagram_groups(lines: DataFrame, min_size: int = 2) -> DataFrame:
    """Classes among the distinct cleaned tokens of free text (no stop-word removal).

    Grouping by (signature, word) already removes repeated tokens, so no
    separate distinct step (and shuffle) is needed.
    """
    return anagram_classes(clean_tokens(lines), "word", min_size, distinct=True)


# DuckDB statements over a view ``word_list``.
ANAGRAM_GROUPS_SQL = """
SELECT signature, list_sort(list(value)) AS words, count(*)::INTEGER AS n
FROM (SELECT value, array_to_string(list_sort(string_split(value, '')), '') AS signature
      FROM word_list)
GROUP BY signature HAVING count(*) >= 2 ORDER BY n DESC, signature
"""

ANAGRAM_GROUPS_DISTINCT_SQL = """
SELECT signature, list_sort(list(value)) AS words, count(*)::INTEGER AS n
FROM (SELECT DISTINCT value, array_to_string(list_sort(string_split(value, '')), '') AS signature
      FROM word_list)
GROUP BY signature HAVING count(*) >= 2
"""

ANAGRAM_GROUPS_TOP200_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, signature) AS INTEGER) AS rank, signature, words, n
FROM (SELECT signature, list_sort(list(value)) AS words, count(*)::INTEGER AS n
      FROM (SELECT value, array_to_string(list_sort(string_split(value, '')), '') AS signature
            FROM word_list)
      GROUP BY signature HAVING count(*) >= 2)
ORDER BY n DESC, signature LIMIT 200
"""

ANAGRAM_CLASS_SIZE_COUNTS_SQL = """
SELECT n, count(*)::BIGINT AS n_classes, (n * count(*))::BIGINT AS n_words
FROM (SELECT count(*)::INTEGER AS n
      FROM (SELECT array_to_string(list_sort(string_split(value, '')), '') AS signature
            FROM word_list)
      GROUP BY signature HAVING count(*) >= 2)
GROUP BY n
"""
