"""Toxicity scores from a weighted lexicon, resistant to simple disguises.

Texts are folded first: accents, look-alike letters of other scripts and digits
used as letters become plain Latin letters, one character for one. An
Aho-Corasick automaton then finds all lexicon terms and exception phrases in
one pass. A term counts if no letter adjoins it and no exception phrase covers
it. The matched weight, as such and per length of text, gives the score.

The lexicon and the two weights of the score are learned from labelled texts.
A term needs few texts to enter it, so that those of small languages and rare
ones can, but must stand in toxic texts more often than chance explains.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.text_arrays import map_strings

# Letters of other scripts that look like the Latin letters below them.
LOOK_ALIKES = ("авеорсухікмнтјѕԁɡαεικνορτυχß",
               "abeopcyxikmhtjsdgaeiknoptuxb")
# Digits and signs used as letters.
SUBSTITUTES = ("013457@$", "oieastas")
#: Phrases in which a lexicon term is harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash bag", "pond scum")
TRAINING_TEXTS = 20_000
#: Parts of the training texts; each is scored by a lexicon of the others to fit the score.
FOLDS = 5
#: Texts of average toxicity added to those of a term, so that few texts give a small weight.
PRIOR_TEXTS = 4.0

_INVISIBLE = re.compile("[­​-‍⁠﻿]")
_TERM = re.compile("[a-z]{3,}")


def _folding() -> dict[int, str]:
    table = {}
    for code in (*range(0x41, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D7CC)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base.isascii() and base.isalpha():
            table[code] = base
    for others, latin in (LOOK_ALIKES, SUBSTITUTES):
        table |= {ord(c): plain for c, plain in zip(others, latin)}
        table |= {ord(c.upper()): plain for c, plain in zip(others, latin) if len(c.upper()) == 1 and not c.isascii()}
    return table


FOLDING = _folding()


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, exception phrases, and the intercept and weights of the logistic score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -6.0
    amount: float = 1.0
    density: float = 2.5

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase.translate(FOLDING), (len(phrase), 0.0))
        if len(automaton):
            automaton.make_automaton()
        return automaton


def matched_weight(text: str, matcher: ahocorasick.Automaton) -> float:
    """Sum of the weights of all terms that stand alone and outside exception phrases."""
    if not text or not len(matcher):
        return 0.0
    if not text.isascii():
        text = _INVISIBLE.sub("", text)
    hits, excused = [], []
    for last, (length, weight) in matcher.iter(text.translate(FOLDING)):
        start, end = last + 1 - length, last + 1
        if (start and text[start - 1].isalpha()) or (end < len(text) and text[end].isalpha()):
            continue
        if weight:
            hits.append((start, end, weight))
        else:
            excused.append((start, end))
    return sum(weight for start, end, weight in hits if not any(a <= start and end <= b for a, b in excused))


def _features(texts: list[str], matcher: ahocorasick.Automaton) -> np.ndarray:
    """Amount and density of matched weight on logarithmic scales, one row per text."""
    weights = np.array([matched_weight(text, matcher) for text in texts])
    lengths = np.array([len(text) for text in texts])
    return np.column_stack([np.log1p(weights), np.log1p(1000 * weights / np.maximum(lengths, 100))])


def _fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Intercept and non-negative weights of a ridge-penalised logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge = penalty * np.diag([0.01, 1, 1])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ w)
        w -= np.clip(step, -4, 4)
        w[1:] = np.maximum(w[1:], 0)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _lexicon(terms: np.ndarray, toxic: np.ndarray, other: np.ndarray, totals: tuple[int, int], min_texts: int,
             min_evidence: float) -> dict[str, float]:
    """Weights of the terms that toxic texts hold more often than chance explains.

    The evidence is the likelihood-ratio statistic of a term's presence against
    the label. A weight is the rise in log-odds of toxicity that the term brings.
    """
    texts, share = sum(totals), totals[0] / max(1, sum(totals))
    if not 0 < share < 1:
        return {}
    held = toxic + other
    evidence = np.zeros(len(terms))
    for found, expected in ((toxic, held * share), (other, held * (1 - share)),
                            (totals[0] - toxic, (texts - held) * share), (totals[1] - other, (texts - held) * (1 - share))):
        evidence += 2 * found * np.log(np.maximum(found, 1) / np.where(found > 0, expected, 1))
    rate = (toxic + PRIOR_TEXTS * share) / (held + PRIOR_TEXTS)
    weights = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
    chosen = (toxic >= min_texts) & (weights > 0) & (evidence >= min_evidence)
    return dict(zip(terms[chosen].tolist(), weights[chosen].tolist()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", training_texts: int = TRAINING_TEXTS, min_texts: int = 3,
                   min_evidence: float = 12.0) -> ToxicityModel:
    """Learn term weights and the score from labelled texts.

    ``labels`` holds ids and 0/1 labels; at most ``training_texts`` of them are
    used, chosen by a hash of the id, so that the label list may be broadcast.
    A term enters the lexicon if at least ``min_texts`` toxic texts hold it and
    its likelihood-ratio statistic reaches ``min_evidence`` (12: one term in
    2,000 by chance). The score is fitted on texts that had no part in the
    lexicon that rates them, so chance terms do not look reliable. With no such
    term every text gets the same low score. Rows without id or label are
    ignored.
    """
    chosen = (labels.select(labels[doc_id].alias("id"), labels[toxic].cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(training_texts))
    sample = (docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).join(F.broadcast(chosen), "id")
              .select("text", "label", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                folded = _INVISIBLE.sub("", batch.column(0)[row].as_py() or "").translate(FOLDING)
                found = list({*_TERM.findall(folded), ""})
                yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([batch.column(n)[row].as_py()] * len(found), pa.int32())
                                                                     for n in (1, 2))], names=["term", "label", "fold"])

    kinds = {"toxic": F.col("label") == 1, "other": F.col("label") != 1}
    counts = sample.mapInArrow(terms, "term string, label int, fold int").groupBy("term").agg(*(
        F.count_if(kind & (F.col("fold") == fold)).alias(f"{name}{fold}") for name, kind in kinds.items() for fold in range(FOLDS)))
    enough = sum((F.col(f"toxic{fold}") for fold in range(FOLDS)), F.lit(0)) >= min_texts
    found = counts.filter(enough | (F.col("term") == "")).orderBy("term").toPandas()
    # The empty term stands in every text.
    if not len(found) or not found.filter(like="toxic").iloc[0].sum():
        return ToxicityModel({})
    by_fold = [found.filter(like=name).to_numpy(np.int64) for name in kinds]
    words = found["term"].to_numpy(object)[1:]

    def lexicon(without: int | None = None) -> dict[str, float]:
        used = [fold for fold in range(FOLDS) if fold != without]
        n_toxic, n_other = (part[:, used].sum(axis=1) for part in by_fold)
        return _lexicon(words, n_toxic[1:], n_other[1:], (int(n_toxic[0]), int(n_other[0])), min_texts, min_evidence)

    lexicons = [lexicon(without) for without in range(FOLDS)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [ToxicityModel(one).matcher() for one in lexicons]
        for batch in batches:
            rows = [_features([text or ""], matchers[fold])[0] for text, fold in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(pa.array([row[n] for row in rows], pa.float64()) for n in (0, 1)), batch.column(1)],
                                             names=["amount", "density", "label"])

    data = np.array([(r.amount, r.density, r.label == 1) for r in
                     sample.mapInArrow(rate, "amount double, density double, label int").collect()], float)
    intercept, amount, density = _fit_logistic(data[:, :2], data[:, 2])
    return ToxicityModel(lexicon(), EXCEPTIONS, float(intercept), float(amount), float(density))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5) to every row.

    Scores depend on the whole text and on nothing else. Null and empty texts
    get the score of a text without matches. Rows are neither merged nor
    dropped; input columns named like the new ones are replaced.
    """
    weights = np.array([model.amount, model.density])

    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        score = 1 / (1 + np.exp(-(model.intercept + _features(texts.to_pylist(), matcher()) @ weights)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    built: list[ahocorasick.Automaton] = []

    def matcher() -> ahocorasick.Automaton:
        if not built:
            built.append(model.matcher())
        return built[0]

    return map_strings(docs, text, run, T.StructType([T.StructField("score", T.DoubleType()),
                                                      T.StructField("predicted", T.IntegerType())]), keep)
