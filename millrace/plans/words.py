"""Word counting over free text, with stop words removed.

Cleaning: lower-case with the full Unicode mapping, split at every U+0020
space only, strip white space from both ends of each piece, drop empty
pieces. Punctuation stays attached, so ``cat`` and ``cat.`` are two words.
Stop words come from one-line JSON arrays and are compared exactly (they are
not lower-cased, so an upper-case entry never matches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.functions.text import json_string_array, lower_case, space_pieces, strip_whitespace
from millrace.operators.aggregates import count_by
from millrace.operators.joins import exclude_values, frequent_keys, join_lookup, keep_values
from millrace.operators.ordering import sort_by_measure, top_k
from millrace.operators.sketches import approx_distinct, frequent_values
from millrace.session import stored


def stop_word_list(stop_words: DataFrame) -> DataFrame:
    """Distinct strings of every JSON array in ``stop_words.value``: word."""
    return stop_words.select(F.explode(json_string_array("value")).alias("word")).distinct()


def clean_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned tokens of ``lines.value``, one row each: *keep, word.

    Pieces are stripped and filtered inside the array before exploding, so
    each strip runs once (a filter after the explode would be evaluated
    before the projection and strip every piece twice).
    """
    return lines.select(*keep, F.explode(line_words("value")).alias("word"))


def line_words(value: str) -> Column:
    """The cleaned words of one line, in order."""
    pieces = F.split(lower_case(value), " ", -1)
    return F.filter(F.transform(pieces, strip_whitespace), lambda w: F.length(w) > 0)


def raw_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """Pieces of ``col`` split at every space, as written, empty pieces included."""
    return lines.select(F.explode(space_pieces(col)).alias("word"))


def word_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Unordered (word, n) after cleaning and stop-word removal.

    Tokens are counted first (partial aggregation collapses frequent words
    per partition) and stop words are removed from the much smaller counts.
    """
    counts = count_by(clean_tokens(lines), ["word"])
    return exclude_values(counts, stop_word_list(stop_words), "word")


def word_frequencies(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Word frequencies ordered by n descending, then word: word, n."""
    return sort_by_measure(word_counts(lines, stop_words), "n", ["word"])


def word_frequencies_top(lines: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words: rank, word, n."""
    return top_k(word_counts(lines, stop_words), [F.col("n").desc(), F.col("word")], k)


def raw_token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each space-separated piece as written: word, n."""
    return count_by(raw_tokens(lines), ["word"])


def document_keywords(lines: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most characteristic words of every document: doc_id, rank, word, n, score.

    score = n * ln((D + 1) / (df + 1)) to 6 decimals, for D documents of which
    df hold the word; ties go to the smaller word. Documents without words
    have no row.
    """
    counts = stored(document_word_counts(lines, stop_words), "document-word-counts")
    spread = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-spread")
    documents = lines.agg(F.count_distinct("doc_id")).scalar()
    score = F.round(F.col("n") * F.log((documents + 1) / (F.col("df") + 1)), 6)
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    # Very common words stand in most documents; their rows stay where they are.
    counted = join_lookup(counts, spread, "word", frequent_keys(spread, "word", "df"))
    return (counted.withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("doc_id", "rank", "word", "n", "score"))


def document_word_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned, non-stop-word tokens per document: doc_id, word, n."""
    counts = count_by(clean_tokens(lines, keep=("doc_id",)), ["doc_id", "word"])
    return exclude_values(counts, stop_word_list(stop_words), "word").select("doc_id", "word", "n")


def word_collocations(lines: DataFrame, stop_words: DataFrame, min_count: int = 5) -> DataFrame:
    """Pairs of neighbouring words that recur, with their lift over chance: first_word, second_word, n, lift.

    Neighbours stand next to each other in one line, and neither is a stop word.
    lift = n * N / (a * b): of N pairs in all, a begin with the first word and b
    end with the second; names and set phrases reach high values. Pairs are
    counted before stop words are removed, so text is shuffled as counts only.
    """
    words = lines.select(line_words("value").alias("words"))
    neighbours = F.zip_with("words", F.slice("words", 2, F.size("words")),
                            lambda first, second: F.struct(first.alias("first_word"), second.alias("second_word")))
    counts = count_by(words.select(F.inline(neighbours)).filter("second_word IS NOT NULL"), ["first_word", "second_word"])
    stops = stop_word_list(stop_words)
    for side in ("first_word", "second_word"):
        counts = exclude_values(counts, stops.withColumnRenamed("word", side), side)
    counts = stored(counts, "word-pairs")
    pairs = counts.filter(F.col("n") >= min_count)
    for side in ("first_word", "second_word"):
        total = f"n_{side}"
        totals = stored(counts.groupBy(side).agg(F.sum("n").alias(total)), "word-pair-totals")
        pairs = join_lookup(pairs, totals, side, frequent_keys(totals, side, total))
    all_pairs = counts.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("n") * all_pairs / (F.col("n_first_word").cast("double") * F.col("n_second_word"))
    return pairs.select("first_word", "second_word", "n", lift.alias("lift"))


def vocabulary_size(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Distinct words and total words after cleaning: n_words, n_tokens."""
    return word_counts(lines, stop_words).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))


def remaining_tokens(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Every cleaned token that is not a stop word, one row each: word."""
    return exclude_values(clean_tokens(lines), stop_word_list(stop_words), "word")


def vocabulary_size_approx(lines: DataFrame, stop_words: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned words, no shuffle of words: n_words."""
    return approx_distinct(remaining_tokens(lines, stop_words), "word", lg_config_k, out="n_words")


def word_frequencies_approx_top(lines: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words found with bounded-memory counters: word, n_est.

    Estimates lie between the true count and that plus a thousandth of all words.
    """
    return frequent_values(remaining_tokens(lines, stop_words), "word", k)


def stop_word_occurrences(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How often each stop word occurs among cleaned tokens (0 if never): word, n."""
    stops = stop_word_list(stop_words)
    found = count_by(keep_values(clean_tokens(lines), stops, "word"), ["word"])
    return (stops.join(found, "word", "left")
            .select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


# DuckDB statements over views ``prose_lines`` and ``stop_words``. Final
# sigma and dotted capital I are mapped before lower() because DuckDB lower-
# cases code point by code point; a letter-free follower stands in for the
# full Final_Sigma context rule.
_DUCK_LOWER = ("lower(regexp_replace(replace(value, 'İ', 'i' || chr(775)), "
               "'(\\p{L}[\\p{Mn}]*)Σ([^\\p{L}\\p{Mn}]|$)', '\\1ς\\2', 'g'))")
_DUCK_WS = ("[\\x09-\\x0d\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
            "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
_DUCK_TOKENS = f"""
tokens AS (
  SELECT doc_id, regexp_replace(piece, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g') AS word
  FROM (SELECT doc_id, unnest(string_split({_DUCK_LOWER}, ' ')) AS piece FROM prose_lines)
),
stops AS (
  SELECT DISTINCT unnest(CAST(json(value) AS VARCHAR[])) AS word FROM stop_words
),
kept AS (
  SELECT doc_id, word FROM tokens WHERE length(word) > 0
)"""

WORD_FREQUENCIES_SQL = f"""
WITH {_DUCK_TOKENS}
SELECT word, count(*)::BIGINT AS n FROM kept
WHERE word NOT IN (SELECT word FROM stops) GROUP BY word ORDER BY n DESC, word
"""

WORD_FREQUENCIES_TOP20_SQL = f"""
WITH {_DUCK_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*)::BIGINT AS n FROM kept
      WHERE word NOT IN (SELECT word FROM stops) GROUP BY word)
ORDER BY n DESC, word LIMIT 20
"""

DOCUMENT_WORD_COUNTS_SQL = f"""
WITH {_DUCK_TOKENS}
SELECT doc_id, word, count(*)::BIGINT AS n FROM kept
WHERE word NOT IN (SELECT word FROM stops) GROUP BY doc_id, word
"""

VOCABULARY_SIZE_SQL = f"""
WITH {_DUCK_TOKENS}
SELECT count(DISTINCT word)::BIGINT AS n_words, count(*)::BIGINT AS n_tokens FROM kept
WHERE word NOT IN (SELECT word FROM stops)
"""

STOP_WORD_OCCURRENCES_SQL = f"""
WITH {_DUCK_TOKENS}
SELECT s.word, count(k.word)::BIGINT AS n FROM stops s LEFT JOIN kept k ON k.word = s.word
GROUP BY s.word
"""

STOP_WORD_LIST_SQL = """
SELECT DISTINCT unnest(CAST(json(value) AS VARCHAR[])) AS word FROM stop_words
"""

RAW_TOKEN_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM prose_lines) GROUP BY word
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH {_DUCK_TOKENS},
counts AS (
  SELECT doc_id, word, count(*)::BIGINT AS n FROM kept
  WHERE word NOT IN (SELECT word FROM stops) GROUP BY doc_id, word
),
scored AS (
  SELECT doc_id, word, n, round(n * ln(((SELECT count(DISTINCT doc_id) FROM prose_lines) + 1)
                                       / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score
  FROM counts
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INTEGER AS rank, word, n, score
FROM scored QUALIFY rank <= 5
"""

WORD_COLLOCATIONS_SQL = f"""
WITH lines AS (
  SELECT list_filter(list_transform(string_split({_DUCK_LOWER}, ' '),
                                    lambda w: regexp_replace(w, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')),
                     lambda w: length(w) > 0) AS w
  FROM prose_lines
),
stops AS (SELECT unnest(CAST(json(value) AS VARCHAR[])) AS word FROM stop_words),
pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM lines WHERE len(w) > 1),
counts AS (
  SELECT first_word, second_word, count(*)::BIGINT AS n FROM pairs
  WHERE first_word NOT IN (SELECT word FROM stops) AND second_word NOT IN (SELECT word FROM stops) GROUP BY ALL
)
SELECT first_word, second_word, n,
       n * (SELECT sum(n) FROM counts)::DOUBLE / (sum(n) OVER (PARTITION BY first_word)::DOUBLE
                                                  * sum(n) OVER (PARTITION BY second_word)::DOUBLE) AS lift
FROM counts QUALIFY n >= 5
"""
