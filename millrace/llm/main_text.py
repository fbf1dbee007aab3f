"""Main text of web pages by classifying flat text blocks.

A page is cut into blocks of text wherever a block-level tag stands. Every
block is described by its number of words and link density, by those of its
neighbours, and by whether an enclosing element is marked as navigation,
advert, comment or the like, or as the article. A decision tree, grown from the
small labelled table below, tells content from the rest.
"""

from __future__ import annotations

import html as entities
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.text_arrays import map_strings

FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after",
            "marked as page furniture", "inside the article")
# Blocks seen on typical pages: the features in the order above, then 1 for content.
LABELLED_BLOCKS = """
  1 1.0  0 0.0  1 1.0 1 0 0 |  1 1.0  1 1.0  1 1.0 1 0 0 |  2 1.0  1 1.0 12 0.0 1 0 0 | 12 0.0  2 1.0  9 0.0 1 0 0
 85 0.0 50 0.0 45 0.0 1 0 0 | 60 0.1  9 0.0  4 0.0 1 0 0 | 30 0.0 40 0.0 50 0.0 1 0 0 | 99 0.0 30 0.0 10 0.0 1 0 0
 55 0.0 60 0.0 35 0.0 1 0 0 | 70 0.0 12 0.0 90 0.0 1 0 0 |  6 0.0 70 0.0 85 0.0 1 0 0 | 15 0.3 99 0.0 60 0.0 1 0 0
 40 0.0  3 1.0 55 0.0 1 0 0 | 25 0.1 60 0.0  4 0.5 1 1 0 | 60 0.0 20 0.0 30 0.0 1 1 0 |  9 0.2 80 0.0  0 0.0 1 0 0
  8 0.0 12 0.0 45 0.0 0 1 1 |  1 0.0 50 0.0 70 0.0 0 1 1 | 45 0.0  8 0.0 90 0.0 0 1 1 | 90 0.1 45 0.0  2 0.0 0 1 1
  5 0.0  3 1.0  2 1.0 0 1 1 | 45 0.0 30 0.0  3 1.0 0 1 1 | 12 0.0  1 1.0  1 0.0 0 1 1 |  4 0.0 26 0.0  6 1.0 0 1 1
  3 0.0 90 0.0  5 0.2 0 1 1 | 30 0.9 40 0.0 35 0.0 0 1 1 |  2 1.0 70 0.0 60 0.0 0 1 1 |  6 0.0  0 0.0  0 0.0 0 1 1
  4 1.0  5 1.0  6 1.0 0 1 0 |  7 1.0 60 0.0  5 1.0 0 1 0 |  3 1.0  4 1.0 45 0.0 0 1 0 |  5 0.8  6 1.0  0 0.0 0 1 0
 35 0.0  4 0.0 60 0.0 0 0 1 | 70 0.1 35 0.0 50 0.0 0 0 1 | 50 0.0 70 0.1  3 0.7 0 0 1 | 22 0.0 50 0.0 40 0.0 0 0 1
  7 0.0 60 0.0 55 0.0 0 0 1 |  5 0.0 45 0.0 80 0.0 0 0 1 |  9 0.0  2 1.0 48 0.0 0 0 1 | 18 0.1 33 0.0 29 0.0 0 0 1
 60 0.0  5 0.0  3 1.0 0 0 1 | 80 0.0  2 1.0  0 0.0 0 0 1 | 45 0.0  0 0.0  0 0.0 0 0 1 | 95 0.1  6 1.0  5 0.4 0 0 1
  3 1.0  2 1.0  4 1.0 0 0 0 |  5 0.8 60 0.0  3 1.0 0 0 0 | 24 0.9  3 1.0 40 0.0 0 0 0 | 30 0.7 50 0.0  2 1.0 0 0 0
  4 0.0 45 0.0  3 1.0 0 0 0 |  6 0.1 12 0.0  2 1.0 0 0 0 | 10 0.0  9 0.0  8 0.0 0 0 0 |  7 0.0  8 1.0  9 0.0 0 0 0
  4 0.0  3 1.0  2 1.0 0 0 0 |  6 0.0  5 0.8  4 0.0 0 0 0 |  3 0.0  0 0.0  5 0.9 0 0 0 |  8 0.0  4 0.0  0 0.0 0 0 0
"""

# Elements whose content is no text of the page.
SILENT = "script|style|noscript|template|iframe|object|svg|math|canvas|audio|video|textarea|select|button|title"
_SILENT = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*(?:/>|>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>?""")
# Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
SPACING = frozenset("br img wbr input".split())
# Elements that hold page furniture, and what a class, id or role that marks it is about.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "copyright disqus footer login menu modal nav navbar navigation newsletter notice popup promo related "
                  "search share sharing sidebar signup social sponsor sponsored subscribe widget complementary contentinfo "
                  "alert dialog masthead pagination pager tags".split())
# Endings that say how a marked part looks or where it stands: "comment-list" is about comments.
HOLDERS = frozenset("area articles bar block body bottom box button buttons container content fixed inner item items left link "
                    "links list main panel posts primary right secondary section small stories top wrap wrapper".split())
# Beginnings of names that describe a whole page: "with-sidebar" is no sidebar.
DESCRIBING = frozenset("has with without no is layout page template grid".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_UNMARKED = frozenset("html body h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base col embed hr link meta param source track".split())
# Elements whose end tag is often left out; the next of a kind ends them.
_OPEN_ENDED = frozenset("p li dt dd tr td th option thead tbody tfoot".split())


@lru_cache(maxsize=100_000)
def _subjects(attributes: str) -> frozenset[str]:
    """What the class names, id and role of an element are about, one word each."""
    found = set()
    for name in " ".join(value.strip("\"'") for value in _NAMED.findall(attributes)).lower().split():
        parts = re.findall("[a-z]+", name)
        while parts and parts[-1] in HOLDERS:
            parts.pop()
        if parts and (len(parts) == 1 or parts[0] not in DESCRIBING):
            found.add(parts[-1])
    return frozenset(found)


def _furniture(name: str, attributes: str, inherited: int, in_article: bool) -> int:
    """Whether an element is page furniture: 2 by its kind, 1 by its names, or as inherited."""
    if name in FURNITURE or name == "header" and not in_article:
        return 2
    if name in ("article", "main"):
        if attributes and not _subjects(attributes).isdisjoint(("comment", "comments")):
            return 2
        # The names of a wrapper say nothing about the article in it.
        return inherited if in_article or inherited == 2 else 0
    if attributes and name not in _UNMARKED:
        if _HIDDEN.search(attributes):
            return 2
        if not _subjects(attributes).isdisjoint(MARKS):
            return max(inherited, 1)
    return inherited


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks of a page in order: text, words, words in links, furniture, article."""
    page = _SILENT.sub("", page)
    blocks: list[tuple[str, int, int, bool, bool]] = []
    stack: list[tuple[str, int, bool]] = []
    furniture, article = 0, False
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        words = entities.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), furniture > 0, article))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(text := page[at:tag.start()])
            if in_link:
                linked += len(text.split())
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in SPACING:
            parts.append(" ")
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            if name != "span" or not attributes and not closing:
                continue
            if not closing and _furniture(name, attributes, 0, article) == 0:
                continue
            if closing and not any(entry[0] == name for entry in stack):
                continue
        close_block()
        if closing:
            depth = next((n for n in range(len(stack) - 1, -1, -1) if stack[n][0] == name), None)
            if depth is not None:
                _, furniture, article = stack[depth]
                del stack[depth:]
        elif name not in _VOID and not attributes.endswith("/"):
            if name in _OPEN_ENDED and stack and stack[-1][0] == name or stack and stack[-1][0] == "p":
                _, furniture, article = stack.pop()
            stack.append((name, furniture, article))
            furniture = _furniture(name, attributes, furniture, article)
            article = article or name in ("article", "main")
    parts.append(page[at:])
    close_block()
    return blocks


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | int:
    """A decision tree by Gini impurity: (feature, limit, tree up to the limit, tree above) or a class."""
    if len(set(y.tolist())) == 1:
        return int(y[0])
    best = None
    for feature in reversed(range(x.shape[1])):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return int(y.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


@lru_cache(maxsize=4)
def block_tree(labelled: str = LABELLED_BLOCKS) -> tuple | int:
    """The decision tree of a labelled table."""
    table = np.array([row.split() for row in labelled.replace("|", "\n").strip().split("\n")], float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str, tree: tuple | int) -> str:
    """The blocks that the tree takes for content, joined by line feeds."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    kept = []
    for n, (text, _, _, furniture, article) in enumerate(blocks, 1):
        features = (*shape[n], *shape[n - 1], *shape[n + 1], furniture, article)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html", labelled: str = LABELLED_BLOCKS,
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` (the article of every page) and ``n_chars`` (its code points).

    Character references are decoded and white space within a block becomes one
    space. Null, empty and textless pages give an empty text. Broken markup is
    read as far as it goes. Rows are neither merged nor dropped; input columns
    named like the new ones are replaced.
    """
    def run(column: pa.Array) -> dict[str, pa.Array]:
        texts = pa.array([main_text(page, block_tree(labelled)) for page in column.to_pylist()], pa.string())
        return {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}

    return map_strings(pages, html, run, T.StructType([T.StructField("text", T.StringType()),
                                                       T.StructField("n_chars", T.LongType())]), keep)
