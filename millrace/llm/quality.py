"""Quality rules whose thresholds follow each language and source.

Every text is measured by numpy over whole slices of rows. Instead of fixed
cutoffs, the limits of each measure come from KLL quantile sketches per
language and source, which merge across partitions and cost a few kilobytes a
group. Documents are then joined to the quartiles of their group, and those far
outside them go.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.components import stored
from millrace.llm.text_arrays import Texts, map_texts, mix, range_hashes, sequence_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of every text: words, characters in words, symbols, repeated lines, words in repeated windows."""
    rows, data = len(texts), texts.data
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    sums = texts.prefix_sums()
    # Characters in words: all code points but the white space between words.
    letters = (data & 0xC0) != 0x80
    in_words = np.zeros(len(data) + 1, np.int64)
    np.cumsum(letters, out=in_words[1:])
    spans = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(in_words[ends] - in_words[starts], out=spans[1:])
    salt = mix(np.arange(1, rows + 1, dtype=np.uint64))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_rows = np.searchsorted(texts.bounds, line_starts, side="right") - 1
    closed = data[line_ends - 1] == 10 if len(line_ends) else np.zeros(0, bool)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[filled], (line_ends - closed)[filled], line_rows[filled]
    keys = range_hashes(sums, line_starts, line_ends) ^ salt[line_rows]
    fresh = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(line_rows, minlength=rows)
    n_dup_lines = n_lines - np.bincount(line_rows[fresh], minlength=rows)

    windows = sequence_hashes(range_hashes(sums, starts, ends), REPEAT_WINDOW)
    word_rows = np.repeat(np.arange(rows), n_words)
    at = np.flatnonzero(word_rows[:len(windows)] == word_rows[REPEAT_WINDOW - 1:])
    keys = windows[at] ^ salt[word_rows[at]]
    order = np.argsort(keys)
    equal = np.zeros(len(at) + 1, bool)
    equal[1:-1] = keys[order][1:] == keys[order][:-1]
    repeated = at[order[equal[1:] | equal[:-1]]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.subtract.at(cover, repeated + REPEAT_WINDOW, 1)
    return {"n_words": n_words.astype(np.int64), "word_chars": spans[first[1:]] - spans[first[:-1]],
            "n_symbols": _per_row(_SYMBOL[data], texts.bounds), "n_dup_lines": n_dup_lines.astype(np.int64),
            "n_repeat_words": _per_row(np.cumsum(cover)[:-1] > 0, first)}


def measure_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts that the quality rules use to every row; null texts count as empty."""
    return map_texts(docs, text, measure, MEASURED, keep)


#: Measures under adaptive limits, each with the distance from the group's median that is always allowed.
ALLOWANCES = {"word_length": 0.0, "symbol_share": 0.02, "duplicate_line_rate": 0.03}
#: Distance from median to quartile to expect of a measure before a group has many documents.
EXPECTED_SPREAD = {"word_length": 0.3}
#: Measures that can also be too low.
TWO_SIDED = {"word_length"}
#: Distances from the median to the quartile within which a text is ordinary.
SPREADS = 4.0
#: The number of documents at which a group counts as much as the wider one it belongs to.
HALF_WEIGHT = 100
#: Words at which chance adds as much to a text's mean word length as texts differ themselves.
SHORT_TEXT = 200


def _measures() -> dict[str, Column]:
    return {"word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "duplicate_line_rate": F.col("n_dup_lines") / F.greatest("n_words", F.lit(1))}


def _quartiles(sketch: Column | str) -> Column:
    return F.array(*(F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.5, 0.75)))


def adaptive_limits(measured: DataFrame, lang: str = "lang", source: str = "source", min_words: int = 20) -> DataFrame:
    """Quartiles of every measure per language and source.

    Sketches of all documents with at least ``min_words`` words are built per
    group and merged per language and over all. A group's quartiles are blended
    with those of its language, and these with those of all documents, by
    weights that rise smoothly with the number of documents; so does the trust in
    how little the documents of a group differ. Null languages and
    sources form groups of their own.
    """
    measures = _measures()
    groups = stored(measured.filter(F.col("n_words") >= min_words)
                    .groupBy(F.col(lang).alias("group_lang"), F.col(source).alias("group_source"))
                    .agg(F.count("*").alias("docs"),
                         *(F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in measures.items())),
                    "quality-sketches")
    merged = [F.sum("docs").alias("wide_docs"), *(F.kll_merge_agg_double(name).alias(f"wide_{name}") for name in measures)]
    languages = groups.groupBy(F.col("group_lang").alias("wide_lang")).agg(*merged)
    # Three numbers per measure.
    overall = groups.groupBy(F.lit("all")).agg(*merged).select(*(_quartiles(f"wide_{name}").alias(name) for name in measures)).first()

    def blended(narrow: Column, wide: Column, docs: str) -> Column:
        weight = F.col(docs) / (F.col(docs) + HALF_WEIGHT)
        return F.zip_with(narrow, wide, lambda one, other: weight * one + (1 - weight) * other)

    def limits(name: str) -> Column:
        everywhere = F.array(*(F.lit(value) for value in (overall[name] if overall else [None] * 3))).cast("array<double>")
        found = blended(_quartiles(name), blended(_quartiles(f"wide_{name}"), everywhere, "wide_docs"), "docs")
        spread = EXPECTED_SPREAD.get(name, 0.0)
        return blended(found, F.transform(F.array(F.lit(-spread), F.lit(0.0), F.lit(spread)), lambda step: found[1] + step), "docs")

    return groups.join(languages, F.col("group_lang").eqNullSafe(F.col("wide_lang"))).select(
        "group_lang", "group_source", *(limits(name).alias(f"{name}_quartiles") for name in measures))


def _is_ordinary(name: str, value: Column) -> Column:
    """Whether a measure lies within ``SPREADS`` quartile distances of its group's median, or within the allowance."""
    low, middle, high = (F.col(f"{name}_quartiles")[n] for n in range(3))
    width = F.sqrt(1 + SHORT_TEXT / F.greatest("n_words", F.lit(1))) if name == "word_length" else F.lit(1.0)
    fits = value <= middle + F.greatest(SPREADS * width * (high - middle), F.lit(ALLOWANCES[name]))
    if name in TWO_SIDED:
        fits &= value >= middle - F.greatest(SPREADS * width * (middle - low), F.lit(ALLOWANCES[name]))
    # A group without quartiles has no document long enough to pass the base rule.
    return F.coalesce(fits, F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_words: int = 20, max_repeat_percent: int = 30, keep: list[str] | None = None) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every document.

    A document fails the base rule with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of its words in repeated windows.
    It is kept if it passes that rule and its word length, share of symbols and
    rate of repeated lines are ordinary for its language and source. Null and empty texts fail. No row is dropped or
    merged; input columns named like new ones are replaced.
    """
    kept = docs.columns if keep is None else keep
    limits = adaptive_limits(measure_quality(docs, text, [lang, source]), lang, source, min_words)
    measured = measure_quality(docs, text, list(dict.fromkeys([*kept, lang, source])))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    within = reduce(lambda one, other: one & other, (_is_ordinary(name, value) for name, value in _measures().items()))
    joined = measured.join(limits, measured[lang].eqNullSafe(limits["group_lang"])
                           & measured[source].eqNullSafe(limits["group_source"]), "left")
    new = [*COUNTS, "base_failed", "kept"]
    return joined.select(*(measured[name] for name in kept if name not in new), *COUNTS,
                         failed.alias("base_failed"), (~failed & within).alias("kept"))
