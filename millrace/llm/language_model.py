"""Log-likelihood of documents under a gated recurrent language model.

Word counts of the whole training corpus are kept as a table. The most frequent
words form a shortlist that the network predicts one by one; all others share
one symbol, and each is then weighted by its count. The output is factored:
first the class of a word, then the word within its class. The network learns
from every training text by truncated backpropagation: in each round, tasks
train copies on their own texts, and the average of the copies starts the next
round. Scoring carries the state across windows from the first to the last word
of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import stored
from millrace.llm.text_arrays import Texts, as_texts, range_hashes

CLASSES, CLASS_WORDS = 32, 64
SHORTLIST = CLASSES * CLASS_WORDS
RARE = SHORTLIST
HIDDEN, WINDOW = 24, 32
#: Counts of so many words travel with the tasks; the others are joined.
FREQUENT_WORDS = 250_000
#: Each round trains on its own share of every task's texts.
ROUNDS = 4
#: Symbols that a task holds at once while it trains.
STREAM_SYMBOLS = 1_000_000
#: Streams of up to half as many symbols are read more than once.
SHORT_STREAM = 200_000
END = np.uint64(0)


def token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, every text closed by ``END``, and the first token of every text."""
    starts, ends, first = texts.words()
    hashes = range_hashes(texts.prefix_sums(fold_case=True), starts, ends)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


class GatedModel:
    """A gated recurrent unit over shortlist symbols with a class-factored softmax."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        shapes = {"input": (SHORTLIST + 2, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, CLASSES + 1),
                  "class_bias": (CLASSES + 1,), "word": (CLASSES, HIDDEN, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS)}
        self.moments, self.updates = None, 0
        self.weights = weights or {name: (random.normal(0, 0.1, shape) * ("bias" not in name)).astype(np.float32)
                                   for name, shape in shapes.items()}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state after reading one symbol per row, with the gates."""
        given, kept = self.weights["input"][symbols], state @ self.weights["state"]
        gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])))
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
        return new + update * (state - new), update, reset, new, kept[:, 2 * HIDDEN:]

    def _softmax(self, states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        scores = states @ weights + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target; with ``gradients``, also the loss's slope by state."""
        w, rows, classes = self.weights, np.arange(len(targets)), targets // CLASS_WORDS
        chance = self._softmax(states, w["class"], w["class_bias"])
        logs = np.log(chance[rows, classes])
        slope = None
        if gradients is not None:
            chance[rows, classes] -= 1
            slope = chance @ w["class"].T
            gradients["class"] += states.T @ chance
            gradients["class_bias"] += chance.sum(axis=0)
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for group in range(CLASSES):
            at = order[cuts[group]:cuts[group + 1]]
            if not len(at):
                continue
            chance = self._softmax(states[at], w["word"][group], w["word_bias"][group])
            word = targets[at] % CLASS_WORDS
            logs[at] += np.log(chance[np.arange(len(at)), word])
            if gradients is not None:
                chance[np.arange(len(at)), word] -= 1
                slope[at] += chance @ w["word"][group].T
                gradients["word"][group] += states[at].T @ chance
                gradients["word_bias"][group] += chance.sum(axis=0)
        return logs, slope

    def train_window(self, before: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict, float]:
        """Gradients of one window (steps by rows), truncated at its start, and the state after it."""
        gradients = {name: np.zeros_like(value) for name, value in self.weights.items()}
        trace, inputs = [], []
        for symbols in before:
            new, *gates = self.step(symbols, state)
            trace.append((state, *gates))
            state = new
        states = np.stack([*(entry[0] for entry in trace[1:]), state])
        logs, slopes = self.predict(states.reshape(-1, HIDDEN), targets.reshape(-1), gradients)
        slopes, back = slopes.reshape(states.shape), np.zeros_like(state)
        for at in range(len(before) - 1, -1, -1):
            old, update, reset, new, kept = trace[at]
            back = back + slopes[at]
            d_new = back * (1 - update) * (1 - new * new)
            d_given = np.concatenate([back * (old - new) * update * (1 - update),
                                      d_new * kept * reset * (1 - reset), d_new], axis=1)
            d_kept = d_given.copy()
            d_kept[:, 2 * HIDDEN:] *= reset
            inputs.append(d_given)
            gradients["state"] += old.T @ d_kept
            back = back * update + d_kept @ self.weights["state"].T
        symbols = before[::-1].reshape(-1)
        order = np.argsort(symbols, kind="stable")
        found, first = np.unique(symbols[order], return_index=True)
        gradients["input"][found] = np.add.reduceat(np.concatenate(inputs)[order], first)
        return state, gradients, float(logs.mean())

    def train(self, stream: np.ndarray, updates: int = 250, rate: float = 0.01) -> None:
        """Learn from all of one stream of symbols; a short one is read in several passes of ``updates`` steps in all.

        The stream is read as up to 256 parallel parts, fewer if it is short.
        """
        rows = min(256, max(1, len(stream) // (WINDOW * 50)))
        steps = -(-(len(stream) - 1) // rows)
        # The last part is filled up from the start of the stream.
        stream = np.resize(stream, rows * steps + 1)
        before, after = stream[:-1].reshape(rows, steps).T, np.minimum(stream[1:], RARE).reshape(rows, steps).T
        if self.moments is None:
            self.moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in self.weights.items()}
        for _ in range(max(1, min(updates * WINDOW // steps, SHORT_STREAM // len(stream)))):
            state = np.zeros((rows, HIDDEN), np.float32)
            for low in range(0, steps, WINDOW):
                targets = after[low:low + WINDOW]
                state, gradients, _ = self.train_window(before[low:low + WINDOW], targets, state)
                self.updates += 1
                for name, gradient in gradients.items():
                    gradient /= targets.size
                    mean, square = self.moments[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    self.weights[name] -= rate / (1 - 0.9 ** self.updates) * mean / (
                        np.sqrt(square / (1 - 0.99 ** self.updates)) + 1e-6)

    def log_likelihoods(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of every document's symbols, from an empty state."""
        order = np.argsort([-len(d) for d in documents], kind="stable")
        lengths = np.array([len(documents[n]) for n in order])
        totals, state = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        last = np.full(len(order), SHORTLIST + 1)
        for low in range(0, int(lengths.max(initial=0)), WINDOW):
            states, targets, rows = [], [], []
            for at in range(low, min(low + WINDOW, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -at))
                state = self.step(last[:active], state[:active])[0]
                symbols = np.fromiter((documents[n][at] for n in order[:active]), np.int64, active) if active < 64 else \
                    self._column(documents, order, active, low, at)
                states.append(state)
                targets.append(symbols)
                rows.append(np.arange(active))
                last = symbols
            logs, _ = self.predict(np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(np.concatenate(rows), logs, len(totals))
        found = np.empty(len(order))
        found[order] = totals
        return found

    def _column(self, documents: list[np.ndarray], order: np.ndarray, active: int, low: int, at: int) -> np.ndarray:
        """Symbols at one position, cut out of the documents one window at a time."""
        if at == low:
            self._window = np.zeros((active, WINDOW), np.int64)
            for row, n in enumerate(order[:active]):
                part = documents[n][low:low + WINDOW]
                self._window[row, :len(part)] = part
        return self._window[:active, at - low]


@dataclass(frozen=True)
class CorpusModel:
    """Counts of frequent words (sorted by hash), the network and the totals of the training corpus."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    weights: dict[str, np.ndarray]
    tokens: int
    distinct: int
    rare_mass: float

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not among the frequent words) and symbol of every token."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), RARE)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.symbols[at], RARE)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every token hash in a single column of texts, added up within tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, part in as_texts(batch.column(0)):
                found, n = np.unique(token_hashes(part)[0], return_counts=True)
                words, place = np.unique(np.concatenate([words, found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(words)).astype(np.int64)
                if len(words) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])
                    words, counts = words[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pack(weights: dict[str, np.ndarray], symbols: int) -> pa.RecordBatch:
    flat = np.concatenate([value.reshape(-1) for value in weights.values()]).astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([symbols], pa.int64())],
                                      names=["weights", "symbols"])


def _average(rows: Iterator[tuple[bytes, int]]) -> tuple[dict[str, np.ndarray], int] | None:
    """Mean of packed weights by the number of symbols behind each, and the sum of these numbers."""
    total, symbols = 0.0, 0
    for packed, n in rows:
        total, symbols = total + np.frombuffer(packed, np.float32) * float(n), symbols + n
    if not symbols:
        return None
    shapes = {name: value.shape for name, value in GatedModel().weights.items()}
    parts = np.split((total / symbols).astype(np.float32), np.cumsum([np.prod(shape) for shape in shapes.values()])[:-1])
    return {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)}, symbols


def train_network(texts: DataFrame, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Weights learned from all ``texts``, a table of ``round`` (from 0) and ``symbols`` (16-bit, binary)."""
    weights = GatedModel().weights
    for done in range(rounds):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, waiting, held, seen = GatedModel({name: value.copy() for name, value in weights.items()}), [], 0, 0
            for batch in batches:
                for packed in batch.column(0):
                    # The start of a text follows its own symbol, as in scoring.
                    waiting += [np.array([SHORTLIST + 1], np.int16), np.frombuffer(packed.as_py(), np.int16)]
                    held += len(waiting[-1]) + 1
                    if held >= STREAM_SYMBOLS:
                        network.train(np.concatenate(waiting).astype(np.int64), rate=0.01 / (1 + done))
                        waiting, held, seen = [], 0, seen + held
            if held:
                network.train(np.concatenate(waiting).astype(np.int64), rate=0.01 / (1 + done))
            if seen + held:
                yield _pack(network.weights, seen + held)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _average((w.as_py(), n.as_py()) for batch in batches for w, n in zip(*batch.columns))
            if found:
                yield _pack(*found)

        part, schema = texts.filter(F.col("round") == done).select("symbols"), "weights binary, symbols long"
        # Tasks average in groups first, so that the driver receives few copies.
        groups = max(1, int(part.rdd.getNumPartitions() ** 0.5))
        found = _average((row.weights, row.symbols) for row in
                         part.mapInArrow(train, schema).repartition(groups).mapInArrow(merge, schema).collect())
        weights = found[0] if found else weights
    return weights


def most_frequent(counts: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The ``limit`` words with the highest count, ties to the smaller hash, from one row per word.

    A plain top-k sends up to ``limit`` rows of every partition to one task. Here
    a histogram of the counts, rounded down to seven bits, first shows where the
    list ends, and one over slices of the hash does so among words of equal
    count, so little more than the list itself is sent.
    """
    rounded = F.expr("n - n % shiftleft(1L, greatest(length(bin(n)) - 7, 0))")
    part = F.shiftright("word", 52)
    taken, kept = 0, F.lit(True)
    # At most 64 rows for each power of two.
    for least, words in counts.groupBy(rounded.alias("least")).agg(F.count("*")).orderBy(F.desc("least")).collect():
        if taken + words >= limit:
            kept = F.col("n") >= least
            if least < 128:
                # All these words have the same count; at most 4096 slices.
                for last, size in counts.filter(F.col("n") == least).groupBy(part.alias("part")).agg(F.count("*")).orderBy("part").collect():
                    taken += size
                    if taken >= limit:
                        kept = (F.col("n") > least) | (F.col("n") == least) & (part <= last)
                        break
            break
        taken += words
    return counts.filter(kept).orderBy(F.desc("n"), "word").limit(limit)


def learn_language(training: DataFrame, counts: DataFrame, text: str = "text") -> CorpusModel:
    """Fit the network, the counts and the vocabulary on all training texts."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    top = most_frequent(counts).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    symbols = np.where(np.arange(len(words)) < SHORTLIST, np.arange(len(words)), RARE)
    order = np.argsort(words)
    rare = (total.tokens or 0) - int(n[:SHORTLIST].sum())
    rare_mass = rare + 0.1 * (max(0, total.distinct - SHORTLIST) + 1)
    # Training needs the symbols of the shortlist only.
    listed = np.sort(words[:SHORTLIST])
    short = CorpusModel(listed, np.ones(len(listed), np.int64), np.argsort(words[:SHORTLIST]), {}, 0, 0, 0.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for _, _, part in as_texts(batch.column(0)):
                hashes, first = token_hashes(part)
                found = short.look_up(hashes)[1].astype(np.int16)
                rounds = np.arange(row, row + len(part)) % ROUNDS
                row += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(rounds.astype(np.int32)), pa.array(
                    [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], names=["round", "symbols"])

    texts = stored(training.select(text).mapInArrow(read, "round int, symbols binary"), "training-symbols")
    return CorpusModel(words[order], n[order], symbols[order], train_network(texts), total.tokens or 0, total.distinct, rare_mass)


def score_language(docs: DataFrame, in_training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``in_training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 of smoothed word
    frequencies) and ``score`` (log10 probability under the model). Null and
    empty texts consist of the end alone. Rows with equal ids are scored one by
    one. Without any training text all words are unknown.
    """
    training = docs.filter(in_training)
    counts = stored(count_words(training.select(text)), "word-counts")
    model = docs.sparkSession.sparkContext.broadcast(learn_language(training, counts, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        network = GatedModel(known.weights)
        for batch in batches:
            symbols, sums, tails = [], [], []
            for _, _, part in as_texts(batch.column(1)):
                hashes, first = token_hashes(part)
                n, symbol = known.look_up(hashes)
                logs = np.where(n > 0, np.log10(n + 0.1), 0)
                for a, b in zip(first[:-1], first[1:]):
                    symbols.append(symbol[a:b].astype(np.int16))
                    rare = symbol[a:b] == RARE
                    tails.append(hashes[a:b][n[a:b] == 0].view(np.int64))
                    sums.append((b - a, rare.sum(), logs[a:b].sum(), logs[a:b][rare].sum()))
            likely = network.log_likelihoods(symbols) / np.log(10)
            tokens, rare, logs, rare_logs = (np.array(column) for column in zip(*sums)) if sums else [np.zeros(0)] * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(tokens.astype(np.int64)),
                pa.array(logs - tokens * np.log10(known.tokens + 0.1 * (known.distinct + 1))),
                pa.array(likely + rare_logs - rare * np.log10(known.rare_mass)), pa.array(tails, pa.list_(pa.int64()))],
                names=["id", "n_tokens", "base", "model", "tail"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = stored(docs.select(doc_id, text).mapInArrow(
        run, f"id {kind}, n_tokens long, base double, model double, tail array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "language-scores")
    # Words beyond the frequent ones get their counts from the table.
    tail = (scored.select("row", F.explode("tail").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts, "word", "left").groupBy("row").agg(
                F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown"),
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(tail, "row", "left").select(
        F.col("id").alias(doc_id), "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.value.tokens).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"))
