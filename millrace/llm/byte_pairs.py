"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a prefix ends in exactly one token. That token is found among
the vocabulary's tokens that end there, which an automaton reports for every
position, by testing whether it can follow the last token of the prefix before
it. Following those last tokens backwards gives the ids.

Two neighbouring tokens are compatible when replaying their merges never lets
a pair across their boundary merge first: a symbol stands at the boundary from
its own merge until the merge that absorbs it.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.text_arrays import map_strings
from millrace.llm.vocabularies import SPECIAL, SYMBOLS, Remembered, Vocabulary, load_vocabulary, share_vocabulary

ENCODED = T.StructType([T.StructField("token_ids", T.BinaryType())])
ID = np.dtype("<u4")


class PrefixEncoder:
    """Encodes pieces with a vocabulary that has no end-of-word marks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.word_end:
            raise ValueError("vocabularies with end-of-word marks are not supported")
        self.vocabulary = vocabulary
        self.ranks = {pair: n for n, pair in enumerate(vocabulary.merges)}
        self._halves = {left + right: (left, right) for left, right in self.ranks}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._sound: dict[str, bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._matches = ahocorasick.Automaton()
        for token in vocabulary.ids:
            if token not in vocabulary.special:
                self._matches.add_word(token, token)
        self._matches.make_automaton()

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Symbols that stand at one side of ``token`` over time, with the rank that ends each."""
        if (token, side) not in self._edges:
            symbols, end, symbol = [], float("inf"), token
            while symbol:
                symbols.append((symbol, end))
                halves = self._halves.get(symbol)
                end, symbol = (self.ranks[halves], halves[side]) if halves else (end, "")
            self._edges[token, side] = symbols
        return self._edges[token, side]

    def _crossed(self, left: str, right: str, until: float) -> bool:
        """Whether a pair across the boundary merges before rank ``until``."""
        for a, a_end in self._edge(left, 1):
            for b, b_end in self._edge(right, 0):
                rank = self.ranks.get((a, b))
                # Equal ranks merge from the left, so a merge further left wins a tie.
                if rank is not None and rank < until and rank < a_end and rank <= b_end:
                    return True
        return False

    def sound(self, token: str) -> bool:
        """Whether the bytes of ``token`` alone are encoded as that token."""
        if token not in self._sound:
            halves = self._halves.get(token)
            self._sound[token] = len(token) == 1 or halves is not None and (
                self.sound(halves[0]) and self.sound(halves[1])
                and not self._crossed(*halves, self.ranks[halves]))
        return self._sound[token]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        pair = (left, right)
        if pair not in self._compatible:
            if len(self._compatible) > 500_000:
                self._compatible.clear()
            self._compatible[pair] = not self._crossed(left, right, float("inf"))
        return self._compatible[pair]

    def encode(self, piece: str) -> list[int]:
        """Ids of one piece of byte symbols."""
        ids = self.vocabulary.ids
        if piece in ids and self.sound(piece):
            return [ids[piece]]
        last: list[str] = [""] * (len(piece) + 1)
        for end, token in self._matches.iter(piece):
            start = end + 1 - len(token)
            if last[end + 1] or start and not last[start] or not self.sound(token):
                continue
            if not start or self.compatible(last[start], token):
                last[end + 1] = token
        found, at = [], len(piece)
        while at:
            found.append(ids[last[at]])
            at -= len(last[at])
        return found[::-1]

    def packed(self, piece: str) -> bytes:
        """Ids of a piece as little-endian unsigned 32-bit integers."""
        special = piece[0] == SPECIAL
        return np.array([self.vocabulary.special[piece[1:]]] if special
                        else self.encode(self.vocabulary.symbols(piece)), ID).tobytes()


@lru_cache(maxsize=2)
def _packed(text: str) -> Remembered:
    return Remembered(PrefixEncoder(load_vocabulary(text)).packed, 500_000)


@lru_cache(maxsize=2)
def _token_bytes(text: str) -> list[bytes]:
    vocabulary = load_vocabulary(text)
    symbols = {symbol: byte for byte, symbol in SYMBOLS.items()}
    table = [b""] * (1 + max([*vocabulary.ids.values(), *vocabulary.special.values()]))
    for token, number in vocabulary.ids.items():
        table[number] = bytes(symbols[c] for c in token) if token not in vocabulary.special else b""
    for token, number in vocabulary.special.items():
        table[number] = token.encode()
    return table


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Ids are those of the tokenizers library without added begin or end tokens;
    special strings inside a text become their special ids. Null and empty
    texts give no ids. Repeated rows stay; an input column named ``token_ids``
    is replaced.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        packed, cut = _packed(shared.value), load_vocabulary(shared.value).pieces
        return {"token_ids": pa.array([b"".join(map(packed.__getitem__, cut(t))) for t in texts.to_pylist()], pa.binary())}

    return map_strings(docs, text, run, ENCODED, keep)


def decode_ids(token_ids: bytes, table: list[bytes]) -> str:
    """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(table.__getitem__, np.frombuffer(token_ids, ID).tolist())).decode("utf-8", "replace")


def decode_texts(encoded: DataFrame, vocabulary_path: str, token_ids: str = "token_ids", keep: list[str] | None = None,
                 digests: bool = False) -> DataFrame:
    """Add ``decoded``: the text of packed ids, special tokens included; null ids give an empty text.

    With ``digests`` the texts and ids are replaced by their sizes and SHA-256
    sums: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)
    fields = ([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
               T.StructField("decoded_sha256", T.StringType())] if digests
              else [T.StructField("decoded", T.StringType())])

    def run(ids: pa.Array) -> dict[str, pa.Array]:
        table = _token_bytes(shared.value)
        packed = [i or b"" for i in ids.to_pylist()]
        decoded = [decode_ids(i, table) for i in packed]
        if not digests:
            return {"decoded": pa.array(decoded, pa.string())}
        return {"n_tokens": pa.array([len(i) // ID.itemsize for i in packed], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in packed], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())}

    return map_strings(encoded, token_ids, run, T.StructType(fields), keep)
