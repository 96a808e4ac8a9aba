"""Groups of the n-gram join against comparing all pairs."""

import random

import numpy as np
import pytest

from reelsmith.llm import hot_keys, ngram_join
from reelsmith.llm.ngram_join import GramOrder, ngram_groups, parity


def by_all_pairs(docs, percent):
    """Size and smallest reachable id of every document."""
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    low = {i: i for i in sets}
    for _ in sets:
        before = dict(low)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    return {i: (len(sets[i]), low[i]) for i in sets}


def drifting_texts(rng, groups, copies, words):
    """Copies that drift from their model, so that some are linked only through others."""
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    shared = " ".join(word() for _ in range(40))
    texts = []
    for _ in range(groups):
        model = [word() for _ in range(rng.randint(*words))]
        for _ in range(copies):
            text = list(model)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.4:
                model = text
            texts.append(" ".join(text) + (f" {shared}" if rng.random() < 0.3 else ""))
    return texts


@pytest.mark.parametrize(("percent", "few_rows", "block"), [(80, 100, 5000), (80, 0, 4), (60, 0, 7)])
def test_groups_match_all_pairs(spark, monkeypatch, percent, few_rows, block):
    monkeypatch.setattr(hot_keys, "FEW_ROWS", few_rows / 1000)
    monkeypatch.setattr(hot_keys, "SHARE", 50)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    texts = [None, "", " \n", "One two", "one TWO", "two one", "a b c d e", "A b c\td e", "x " * 3000]
    texts += drifting_texts(random.Random(percent + block), 7, 14, (60, 200))
    docs = [(i * 7 % 1000 - 20, t) for i, t in enumerate(texts)]
    rows = [(i, t, 1, "x") for i, t in docs]
    table = spark.createDataFrame([*rows, rows[20], rows[20]], "doc_id long, text string, component int, gram string")
    got = ngram_groups(table, percent, cells=4096).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(docs, percent)
    assert len(got) == len(docs) + 2


def test_rows_without_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "alone"), (None, None)]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_groups(spark.createDataFrame(rows, schema), cells=4096).collect()}
    assert got == {(None, 2, 4), (4, 2, 4), (None, 1, None), (None, 0, None)}
    assert ngram_groups(spark.createDataFrame([], schema), cells=4096).count() == 0


def test_order_puts_rare_ngrams_first_and_parity_bounds_differences():
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(0, 1 << 63, 500).astype(np.uint64))
    counts = np.zeros(4096, dtype=np.int64)
    np.add.at(counts, (grams % np.uint64(4096)).astype(np.int64), rng.integers(1, 90, len(grams)))
    order = GramOrder.of_counts(counts)
    met = counts[(order.first(grams, len(grams)) % np.uint64(4096)).astype(np.int64)]
    assert (np.diff(met) >= 0).all()
    fragments = order.fragments(order.first(grams, len(grams)))
    assert (np.diff(fragments) >= 0).all() and set(fragments) == set(range(ngram_join.FRAGMENTS))
    for _ in range(20):
        a, b = (np.sort(rng.choice(grams, 300, replace=False)) for _ in range(2))
        bound = np.bitwise_count((parity(a) ^ parity(b)).view(np.uint64)).sum()
        assert 0 < bound <= len(np.setxor1d(a, b))
