"""Removal of repeated words and bytes against brute force, and the suffix arrays below it."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsmith.llm import suffix_dedup
from reelsmith.llm.substring_dedup import remove_repeated_words
from reelsmith.llm.suffix_dedup import remove_repeated_bytes
from reelsmith.llm.suffix_sorting import common_prefixes, suffix_array


def brute(docs, width, within_document):
    """For tokens per id: the kept tokens, judged window by window."""
    first = {}
    for doc_id, tokens in sorted(docs):
        for i in range(len(tokens) - width + 1):
            first.setdefault(tuple(tokens[i:i + width]), (doc_id, i))
    out = {}
    for doc_id, tokens in docs:
        gone = [False] * len(tokens)
        for i in range(len(tokens) - width + 1):
            place = first[tuple(tokens[i:i + width])]
            if place < (doc_id, i) if within_document else place[0] < doc_id:
                gone[i:i + width] = [True] * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = ([t for t, g in zip(tokens, gone, strict=True) if not g], sum(gone), runs)
    return out


def made_up_texts(seed, alphabet, n_docs=60):
    """Texts that share, repeat and slightly change passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6)))
    passages = [[word() for _ in range(rng.randint(5, 90))] for _ in range(8)]
    texts = []
    for _ in range(n_docs):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages)) if rng.random() < 0.7 else [word() for _ in range(40)]
            if part and rng.random() < 0.4:
                part[rng.randrange(len(part))] = word()
            words += part
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return [*texts, None, "", "a" * 900, "a" * 900 + "b", "ab" * 300, "é" * 200, texts[0]]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgé "])
def test_repeated_words(spark, alphabet):
    texts = made_up_texts(1, alphabet)
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    out = remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string, spans string"), width=12, gram=3)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in out.collect()}
    docs = [(i, (t or "").encode().split()) for i, t, _ in rows]
    want = {i: (b" ".join(kept).decode(), len(dict(docs)[i]), n) for i, (kept, n, _) in brute(docs, 12, False).items()}
    assert got == want


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgé "])
def test_repeated_bytes(spark, alphabet):
    texts = made_up_texts(3, alphabet)
    rows = [(i * 3 - 50, t, 1) for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    out = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, anchor int"), width=40, gram=8)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in out.collect()}
    docs = [(i, (t or "").encode()) for i, t, _ in rows]
    assert got == {i: (bytes(kept), n, runs) for i, (kept, n, runs) in brute(docs, 40, True).items()}


def test_long_repeats_of_two_byte_letters(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("абвгдежзиклмнопрстуф") for _ in range(n))
    passages = [text(90) for _ in range(12)]
    docs = []
    for i in range(240):  # passages break off at different places on both sides
        passage = rng.choice(passages)
        a, b = rng.randint(0, 20), rng.randint(60, 90)
        docs.append((i, text(rng.randint(0, 30)) + passage[a:b] + text(rng.randint(0, 30))))
    out = remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string"))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in out.collect()}
    want = brute([(i, t.encode()) for i, t in docs], 100, True)
    assert got == {i: (bytes(kept), n, runs) for i, (kept, n, runs) in want.items()}


def test_common_short_line_is_spread_over_shards(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, long_line, ends = text(70), text(130), [text(40) for _ in range(30)]
    docs = [(i, text(50) + rng.choice(ends) + rng.choice([line, long_line]) + rng.choice(ends) + text(50)) for i in range(600)]
    docs += docs[:5]
    largest = []
    sort_shards = suffix_dedup._sort_shards

    def measured(pieces, width):
        sizes = pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("size"))
        largest.append(sizes.agg(F.max("size")).first()[0])
        return sort_shards(pieces, width)

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "_sort_shards", measured)
    out = remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string"))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in out.collect()}
    want = brute([(i, t.encode()) for i, t in docs], 100, True)
    assert got == {i: (bytes(kept), n, runs) for i, (kept, n, runs) in want.items()}
    assert (largest[0] or 0) <= 20_000


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgé "])
def test_repeated_bytes_string_by_string(spark, monkeypatch, alphabet):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 0)
    test_repeated_bytes(spark, alphabet)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
    text = " ".join(str(i) for i in range(200))
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_words(twice).collect()] == [0, 0]
    assert [r.n_removed for r in remove_repeated_bytes(twice).collect()] == [0, 0]


@pytest.mark.parametrize("letters", [2, 4, 60])
def test_suffix_array_and_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    for n in (1, 2, 5, 300):
        text = np.append(rng.integers(1, letters + 1, n), 0).astype(np.uint16)
        order = suffix_array(text, letters + 1)
        plain = sorted(range(n + 1), key=lambda i: text[i:].tolist())
        assert order.tolist() == plain
        shared = common_prefixes(text, order, np.zeros(n + 1, dtype=bool), n + 1)
        for before, here in zip(plain, plain[1:], strict=False):
            same = 0
            while text[before + same] == text[here + same]:
                same += 1
            assert shared[here] == same
