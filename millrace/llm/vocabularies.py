"""Byte-pair vocabularies read from public tokenizer files.

A vocabulary file is small and of fixed size, so its text is read once where
the job is planned and broadcast to the tasks; executors need no local copy.
Texts are cut into pre-tokens, which no token crosses, and what is known about a
piece is remembered for the next time it occurs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

REMEMBERED_PIECES = 900_000

# The split that byte-level vocabularies use unless they state another one.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the text of a vocabulary file."""
    with open(path, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


SYMBOLS = byte_symbols()
LATIN = re.compile("[\t\n\r\x20-\x7e\xa1-\u024f]*")
# White space starts a chunk: no pre-token holds white space after another character.
SPACED_CHUNKS = re.compile(r"\s*\S+|\s+")
# White space to Python but not to the pre-tokenizers; a text that holds one stays whole.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Marks ahead of pieces that are not plain text; neither can occur in plain Latin text.
SPECIAL, SYMBOLIC = "\x00", "\x01"


class Vocabulary:
    """Merges, pieces and special tokens of a byte-pair vocabulary.

    Only files whose special tokens take no neighbouring white space and whose
    texts are cut by a pre-tokenizer are supported; others raise ValueError.
    """

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("unk_token") or not spec["pre_tokenizer"]:
            raise ValueError("a byte-pair vocabulary with byte symbols and a pre-tokenizer is needed")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take neighbouring text are not supported")
        spec["truncation"] = spec["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._lower = "Lowercase" in json.dumps(spec["normalizer"])
        split = re.search(r'"Split", "pattern": {"Regex": ("(?:[^"\\]|\\.)*")', json.dumps(spec["pre_tokenizer"]))
        self._split = regex.compile(json.loads(split[1]) if split else BYTE_LEVEL_SPLIT)
        #: Pairs of symbols that merge, the first of them first.
        self.merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]

    @cached_property
    def _special_pattern(self) -> re.Pattern[str] | None:
        names = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _library_pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        plain = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text; a special token stands as one piece, marked by ``SPECIAL``.

        Latin texts need no normalisation besides lower case, and all pattern
        engines agree on them: their pieces are plain text. Parts in other
        scripts go through the library, and their pieces start with ``SYMBOLIC``
        and consist of byte symbols.
        """
        if LATIN.fullmatch(text):
            if "<|" not in text:
                return self._split.findall(text.lower() if self._lower else text)
            return [piece for part, special in self._parts(text)
                    for piece in ([SPECIAL + part] if special else self._split.findall(part.lower() if self._lower else part))]
        found: list[str] = []
        for part, special in self._parts(text):
            if special:
                found.append(SPECIAL + part)
                continue
            for chunk in [part] if SEPARATORS.search(part) else SPACED_CHUNKS.findall(part):
                if LATIN.fullmatch(chunk):
                    found += self._split.findall(chunk.lower() if self._lower else chunk)
                else:
                    found += [SYMBOLIC + piece for piece in self._library_pieces(chunk)]
        return found

    def _parts(self, text: str) -> list[tuple[str, bool]]:
        """Cut out special tokens; each part comes with whether it is one."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        return [(part, part in self.special) for part in parts if part]

    def symbols(self, piece: str) -> str:
        """Byte symbols of a piece that is no special token."""
        if piece[0] == SYMBOLIC:
            return piece[1:]
        return piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(SYMBOLS)


@lru_cache(maxsize=2)
def load_vocabulary(text: str) -> Vocabulary:
    """Parse a vocabulary once per Python worker."""
    return Vocabulary(text)


class Remembered(dict):
    """What ``compute`` gives for a key, remembered for the first ``size`` keys.

    Keys beyond that number are computed at every occurrence; frequent ones
    occur early, so memory stays bounded and the results are the same.
    """

    def __init__(self, compute: Callable, size: int = REMEMBERED_PIECES) -> None:
        super().__init__()
        self._compute = compute
        self._size = size

    def __missing__(self, key: str):
        value = self._compute(key)
        if len(self) < self._size:
            self[key] = value
        return value
