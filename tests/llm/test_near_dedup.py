"""Near-duplicate groups against pairwise comparison, and the distributed components."""

import random

import pytest

from reelsmith.llm import near_dedup
from reelsmith.llm.near_dedup import near_duplicate_groups
from reelsmith.operators.components import connected_components


def reachable(nodes, links):
    """Smallest node reachable from each, by repeated merging."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def brute(docs, percent):
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), low) for i, low in reachable(ids, links).items()}


@pytest.mark.parametrize(("block", "percent"), [(2_000_000, 85), (700, 85), (700, 80)])
def test_groups_match_pairwise_comparison(spark, monkeypatch, block, percent):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [None, "", " \n", "One two", "one TWO", "two one", "a b c d e"]
    for _ in range(6):
        base = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(12):  # copies drift, so that some are linked only through others
            if rng.random() < 0.7:
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    docs = [(i * 7 % 1000 - 20, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows, percent).collect()}
    assert got == brute(docs, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 180), rng.randrange(100, 180)) for _ in range(60)]
    low = reachable({n for link in links for n in link}, links)
    out = connected_components(spark.createDataFrame(links, "node long, low long"))
    assert {r.node: r.component for r in out.collect()} == {n: c for n, c in low.items() if n != c}
