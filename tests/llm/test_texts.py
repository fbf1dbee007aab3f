"""Text operators against brute-force versions on small rows made up for the tests."""

import collections
import random
import re
import tracemalloc
from html.parser import HTMLParser

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import (byte_pairs, language_model, main_text, near_duplicates, packing, quality, repeated_passages,
                          text_arrays, token_counts, toxicity)
from millrace.llm.vocabularies import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_tokens string"


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, shared passages, odd characters and special strings."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(rng.randint(30, 160))) for _ in range(12)]
    near = [text.replace(text.split()[9], "changed", 1) for text in base[:6] for _ in range(2)]
    mixed = [base[0][:450] + " own " + base[7], base[3] + "\n" + base[3], " ".join(base) * 3]
    odd = [None, "", " \n\t", "one", "four words are here", "<|endoftext|>x<|endoftext|>", "中文 text　😀 ʼn İ \x1c ß", "a" * 900, base[1].upper()]
    return base + near + mixed + odd + base[:3]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "en" if n % 3 else None, f"s{n % 2}", "own") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_equal_the_library(docs, texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer_path(name))
        got = by_id(token_counts.count_tokens(docs, tokenizer_path(name), limit=100))
        for n, text in enumerate(texts):
            expected = len(library.encode(text or "", add_special_tokens=False).ids)
            assert (got[n].n_tokens, got[n].n_bytes, got[n].over_limit) == (expected, len((text or "").encode()), expected > 100)


def test_byte_pair_ids_and_round_trip(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = byte_pairs.encode_texts(docs, path)
    got = by_id(byte_pairs.decode_texts(encoded, path))
    for n, text in enumerate(texts):
        assert np.frombuffer(got[n].token_ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[n].decoded == (text or "")


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[n:n + 5]) for n in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    group[a] = min(group[a], group[b])
    got = by_id(near_duplicates.find_near_duplicates(docs))
    assert [got[n].component_id for n in range(len(texts))] == group
    assert [got[n].n_shingles for n in range(len(texts))] == [len(s) for s in sets]
    assert all(got[n].kept == (group[n] == n) for n in range(len(texts)))


@pytest.mark.parametrize("group_spans", [400, 1])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, group_spans):
    monkeypatch.setattr(repeated_passages, "GROUP_SPANS", group_spans)
    raw = [(text or "").encode() for text in texts]
    places = collections.Counter(r[n:n + 400] for r in raw for n in range(len(r) - 399))
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    for n, data in enumerate(raw):
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 399):
            if places[data[at:at + 400]] > 1:
                gone[at:at + 400] = True
        assert got[n].kept_text == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[n].n_removed, got[n].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_suffix_order():
    rng = random.Random(1)
    for letters in (b"ab", b"abcdefgh", b"a\xff"):
        for _ in range(40):
            data = bytes(rng.choice(letters) for _ in range(rng.randint(1, 150)))
            order = repeated_passages.suffix_order(np.frombuffer(data, np.uint8), 200)
            assert order.tolist() == sorted(range(len(data)), key=lambda at: data[at:])


def test_packing_keeps_every_token_once(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64, group_tokens=900).collect()
    documents, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        documents[piece.doc_id][piece.start] = ids
        sequences[piece.sequence_id][piece.offset] = piece.length
    for n, text in enumerate(texts):
        found = [token for start in sorted(documents[n]) for token in documents[n][start]]
        assert found == library.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        assert [sum(parts[o] for o in parts if o < offset) for offset in sorted(parts)] == sorted(parts)
        size = sum(parts.values())
        assert size <= 64 and size & (size - 1) == 0


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = by_id(quality.judge_quality(docs))
    for n, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[n]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    noisy = [(n, " ".join(f"word{n}x{k}" + ("%%%" if n % 10 == 0 else "") for k in range(60)), "en", "s", "") for n in range(100)]
    verdicts = by_id(quality.judge_quality(spark.createDataFrame(noisy, DOCS)))
    assert all(verdicts[n].kept == (n % 10 != 0) for n in range(100))


def test_toxicity_sees_through_disguises(spark):
    # Invented texts with mild insults.
    plain = [(n, f"the weather in place{n} is fine today and calm", 0) for n in range(60)]
    rude = [(100 + n, f"you {w} should leave place{n} now", 1) for n, w in enumerate(["idiot", "moron"] * 10)]
    docs = spark.createDataFrame([r[:2] for r in plain + rude], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in plain + rude], "doc_id long, toxic int"))
    assert {"idiot", "moron"} <= set(model.terms)
    held = ["What an 1d10t!", "such a mоrоn he is", "idiotic", "a calm day", None, ""]
    scored = by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string"), model))
    assert [scored[n].predicted for n in range(6)] == [1, 1, 0, 0, 0, 0]
    excused = toxicity.ToxicityModel({"clown": 3.0}).matcher()
    assert toxicity.matched_weight("a clown fish", excused) == 0 < toxicity.matched_weight("a clown", excused)


def test_toxicity_learns_rare_terms_of_small_languages(spark):
    # Made-up words: one insult in most toxic texts, another in six texts of a small language.
    rows = [(n, f"calm words about place{n} and chance{n % 40}", 0) for n in range(600)]
    rows += [(1000 + n, f"you idiot of place{n}", 1) for n in range(94)] + [(2000 + n, f"ein blodmann aus ort{n}", 1) for n in range(6)]
    rows += [(3000 + n, f"ein netter mann aus ort{n}", 0) for n in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    assert {"idiot", "blodmann"} <= set(model.terms) and not {"ein", "aus"} & set(model.terms)
    held = ["so ein blodmann", "ein mann aus ort", "chance3 and calm words"]
    scored = by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string"), model))
    assert [scored[n].predicted for n in range(3)] == [1, 0, 0]


@pytest.mark.parametrize("limit", [1, 40, 700, 1999, 2000, 5000])
def test_most_frequent_words_equal_a_full_sort(spark, limit):
    # Made-up counts with many ties, some of them large.
    draw = np.random.default_rng(3)
    words = draw.integers(-2**63, 2**63 - 1, 2000)
    n = np.where(draw.random(2000) < 0.4, 2, draw.choice([1, 5, 127, 128, 129, 70_000, 70_001, 2**40], 2000))
    counts = spark.createDataFrame(list(zip(words.tolist(), n.tolist())), "word long, n long")
    got = [tuple(row) for row in language_model.most_frequent(counts, limit).collect()]
    assert got == sorted(zip(words.tolist(), n.tolist()), key=lambda row: (-row[1], row[0]))[:limit]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    # Two made-up languages: knowing one word tells which words follow.
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choice(["ba", "be", "bi", "bo"] if n % 2 else ["ka", "ke", "ki", "ko"]) for _ in range(80)))
            for n in range(300)] + [(300, None), (301, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(language_model.score_language(docs, F.col("doc_id") < 250))
    held = [got[n] for n in range(250, 300)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.8
    assert (got[300].n_tokens, got[301].n_tokens, got[301].n_known) == (1, 3, 1)
    total = 250 * 81
    assert got[300].train_tokens == total
    assert got[300].base_score == pytest.approx(np.log10(250.1 / (total + 0.1 * 10)))


def test_network_learns_from_every_training_text(spark, monkeypatch):
    average, learned = language_model._average, []

    def noted(rows):
        found = average(rows)
        learned.append(found[1])
        return found

    monkeypatch.setattr(language_model, "_average", noted)
    docs = spark.range(2500).selectExpr("concat('word ', id) AS text")
    language_model.learn_language(docs, language_model.count_words(docs))
    # Two words, a start and an end of each text.
    assert sum(learned) == 2500 * 4


def made_up(seed, words):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(3, 8))) for _ in range(words))


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Real &amp; title</h1><p>First <b>bold</b>&nbsp;part<br>goes on.
<p>Second one.</p><div class="ad">Buy now</div><section id=comments><p>I liked it</p></section></article>
<aside>Other</aside><footer>(c) us</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<article><p>cut &am"), (5, "<nav>x</nav>")], "page_id long, html string")
    got = {row.page_id: row for row in main_text.extract_main_text(pages).collect()}
    assert got[1].text == "Real & title\nFirst bold part goes on.\nSecond one."
    assert [got[n].text for n in (2, 3, 4, 5)] == ["", "", "cut &am", ""]
    assert got[1].n_chars == len(got[1].text)


PARAGRAPHS = "<p>" + "It rained for hours and nobody went out. " * 6 + "</p><p>" + "Then people began to clean up. " * 7 + "</p>"


@pytest.mark.parametrize("names", ["layout with-sidebar", "page has-banner", "search-result-page", "post tags-travel", "sidebar"])
def test_names_of_wrappers_do_not_hide_an_article(names):
    page = f'<div class="{names}"><article><h1>Rain</h1>{PARAGRAPHS}<div class="share-buttons">Tell all your friends</div></article></div>'
    blocks = main_text.main_text(page, main_text.block_tree()).split("\n")
    assert len(blocks) == 3 and blocks[0] == "Rain"


def test_word_counts_and_links_decide_where_nothing_is_marked():
    """A page without article markup, and a list of links inside an article."""
    tree = main_text.block_tree()
    plain = f"<div><a>Home</a></div><div><a>News</a></div><h1>A storm came over the city</h1>{PARAGRAPHS}<div><a>Imprint</a> <a>Terms</a></div>"
    blocks = main_text.main_text(plain, tree).split("\n")
    assert len(blocks) == 3 and blocks[0] == "A storm came over the city"
    listed = f"<article>{PARAGRAPHS}<ul><li><a>More about rain</a><li><a>More about wind</a><li><a>More</a></ul></article>"
    assert len(main_text.main_text(listed, tree).split("\n")) == 2


def test_pages_equal_the_text_of_their_article(data_root):
    """The generated pages hold one article each, whose blocks an HTML parser finds."""
    class Blocks(HTMLParser):
        def __init__(self):
            super().__init__()
            self.blocks = [[]]

        def handle_starttag(self, tag, attrs):
            if tag in ("p", "h1", "h2", "h3", "ul", "li", "div", "blockquote"):
                self.blocks.append([])
            elif tag == "br":
                self.blocks[-1].append(" ")

        def handle_endtag(self, tag):
            self.handle_starttag(tag if tag != "br" else "", None)

        def handle_data(self, data):
            self.blocks[-1].append(data)

    for page in pq.read_table(f"{data_root}/sf0.01/pages.parquet")["html"].to_pylist():
        parser = Blocks()
        parser.feed(page[page.index("<article>"):page.index("</article>")])
        parser.close()
        expected = [" ".join("".join(block).split()) for block in parser.blocks]
        assert main_text.main_text(page, main_text.block_tree()) == "\n".join(filter(None, expected))


def test_pairs_at_the_limit_are_never_skipped():
    """Sets that share exactly three quarters of their union, of many sizes."""
    random_ = np.random.default_rng(5)
    for union in (16, 24, 48, 100, 400):
        for _ in range(600):
            hashes = random_.integers(0, 2**64, union, dtype=np.uint64)
            common, own = union * 3 // 4, union // 8
            sets = [np.sort(hashes[:common + own]), np.sort(np.concatenate([hashes[:common], hashes[common + own:]]))]
            found = near_duplicates.joining_pairs(np.array([len(s) for s in sets]), np.array([near_duplicates.registers_of(s) for s in sets]),
                                                  np.zeros(2), 0.75)
            assert list(found) == [(0, 1)]


def test_rows_without_ids_keep_their_own_text(spark):
    """Only the two rows that share a passage lose it."""
    shared = made_up("shared", 90)
    texts = [f"{made_up('a', 80)} {shared}", f"{made_up('b', 80)} {shared}", made_up("c", 200), None, made_up("d", 10)]
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed >= 400) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got == sorted((len(text or ""), n < 2) for n, text in enumerate(texts))


def test_one_text_is_judged_by_the_standards_of_its_source(spark):
    """Two made-up sources: one writes short words, the other long ones."""
    def text(seed, length):
        chance = random.Random(seed)
        return " ".join("x" * chance.randint(length - 1, length + 1) + str(chance.randrange(10_000)) for _ in range(80))

    rows = [(n, text(n, 3 if n % 2 else 12), "en", "short" if n % 2 else "long") for n in range(600)]
    rows += [(1000, text(1000, 12), "en", "short"), (1001, text(1000, 12), "en", "long")]
    got = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert (got[1000].kept, got[1001].kept) == (False, True)
    assert sum(row.kept for row in got.values()) >= 595


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    path = tokenizer_path("word_bpe_49k.json")
    for result in (near_duplicates.find_near_duplicates(empty), repeated_passages.remove_repeated_passages(empty),
                   quality.judge_quality(empty), packing.pack_documents(empty, path), token_counts.count_tokens(empty, path),
                   language_model.score_language(empty, F.lit(True)),
                   toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert result.count() == 0


def test_packing_remembers_rare_words_within_bounds():
    """Words made up for the test, all different, as names and misspellings are in large corpora."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as vocabulary:
        known = packing._piece_ids(vocabulary.read())
    letters = "abcdefghijklmnop"
    tracemalloc.start()
    try:
        for n in range(400_000):
            known["".join(letters[n >> shift & 15] for shift in (0, 4, 8, 12, 16))]
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
        known.clear()
    assert held < 40_000_000
    assert len(known["again"]) % 4 == 0


def test_hash_tables_fit_a_slice():
    texts = text_arrays.Texts(np.full(text_arrays.SLICE_BYTES, 97, np.uint8), np.array([0, text_arrays.SLICE_BYTES]))
    text_arrays._powers.cache_clear()
    sums = texts.prefix_sums()
    ends = np.array([5, text_arrays.SLICE_BYTES])
    assert len(set(text_arrays.range_hashes(sums, ends - 5, ends).tolist())) == 1
    assert text_arrays._table(text_arrays._MULTIPLIER, 1).base.nbytes <= 8 * (text_arrays.SLICE_BYTES + 1)
