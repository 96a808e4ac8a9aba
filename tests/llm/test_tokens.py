"""Encoding against the tokenizers library, token totals and shards against brute force."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelsmith.llm.bpe import decode_ids, default_vocabulary, encode_texts
from reelsmith.llm.sharding import balanced_shards
from reelsmith.llm.token_counts import length_histogram


def test_ids_are_those_of_whole_texts(spark):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "'s", "'ll", "a", "The", "é", "ñ", "12", "#", ".", "-", "ß",
             "日本", "😀", "<|endoftext|>", "\x00", "Ġ", "à", "ing", "don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    texts += [None, "", " ", "x" * 5000, " " * 3000, "word " * 3000, " lead", "trail  "]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for row in decode_ids(encode_texts(rows)).collect():
        text = texts[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, repr(text)
        assert row.n_tokens == len(ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False) == text


def test_length_histogram(spark):
    rng = random.Random(2)
    lengths = [None, 0, 0] + [rng.randint(0, 40) for _ in range(300)]
    out = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    plain = [n or 0 for n in lengths]
    assert sorted(r.n_tokens for r in out) == sorted(set(plain))
    for r in out:
        assert r.documents == plain.count(r.n_tokens)
        assert r.shorter_documents == sum(n < r.n_tokens for n in plain)
        assert r.longer_documents == sum(n > r.n_tokens for n in plain)
        assert r.tokens_to_limit == sum(n for n in plain if n <= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in plain)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in plain) / len(plain))
    assert length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(3)
    texts = [None, "", "é" * 40] + ["x" * rng.randint(0, 300) for _ in range(500)]
    rows = [(i * 5 - 100, t, "s") for i, t in enumerate(texts)] + [(0, "again", "s"), (0, "again", "s")]
    rng.shuffle(rows)
    out = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect()
    assert len(out) == len(rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in out) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    sizes = [sum(r.size for r in out if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 301
    for s in range(8):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))
    in_order = sorted(out, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in in_order] == sorted(r.doc_id for r in out)
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
