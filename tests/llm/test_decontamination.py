"""Benchmark hits against a plain search for every window in every document."""

import random
import re

import pytest

from reelsmith.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, width):
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item_text in items:
            item = words_of(item_text)
            n = min(width, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == item[i:i + n]:
                        hit.update(range(at, at + n))
                        found.add(item_id)
        out[doc_id] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    return out


def nearly(docs, items, width):
    """Items with a window that a document holds with up to three words in place of one."""
    out = {}
    for doc_id, text in docs:
        words, found = words_of(text), set()
        holds = lambda part, at: words[at:at + len(part)] == part
        for item_id, item_text in items:
            item = words_of(item_text)
            n = min(width, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                window = item[i:i + n]
                exact = any(holds(window, at) for at in range(len(words) - n + 1))
                if exact or n >= 5 and any(
                        holds(window[:cut], at) and holds(window[cut + 1:], at + cut + gap)
                        for cut in range(n) for gap in range(4) for at in range(-cut - gap, len(words) + 1)
                        if (at >= 0 or cut == 0) and at + cut + gap >= 0):
                    found.add(item_id)
        out[doc_id] = sorted(str(f) for f in found if f is not None)
    return out


@pytest.mark.parametrize("vocabulary", [3, 40])
def test_hits_match_plain_search(spark, vocabulary):
    rng = random.Random(vocabulary)
    word = lambda: rng.choice(["A", "b", "É", "12", "x", "Ñu"]) + str(rng.randrange(vocabulary))
    passage = lambda n: [word() for _ in range(n)]
    items = [(i, passage(rng.choice([1, 2, 4, 5, 6, 12, 20]))) for i in range(14)]
    docs = []
    for i in range(80):
        words = passage(rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            own = list(rng.choice(items)[1])
            if rng.random() < 0.4:
                own[rng.randrange(len(own))] = "changed"
            words += own[rng.randint(0, 2):] + passage(rng.randint(0, 10))
        docs.append((i - 9, rng.choice([" ", ", ", "\n-"]).join(words)))
    docs += [(900, None), (901, ""), (902, "... !")]
    items = [(i, " ".join(own)) for i, own in items]
    items += [items[3], (77, None), (78, "?!"), (None, items[5][1])]
    got = benchmark_hits(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                         spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), width=5)
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in rows.items()} == brute(docs, items, 5)
    assert {i: r.near_item_ids for i, r in rows.items()} == nearly(docs, items, 5)


def test_one_changed_word_is_near_and_two_stray_words_are_not(spark):
    item = "when did the first steam engine pull a train between two towns"
    docs = [(1, f"so {item.replace('steam', 'diesel')} then"), (2, "when did you arrive"), (3, item.replace("steam", "big old coal"))]
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert {r.doc_id: (r.item_ids, r.near_item_ids) for r in got.collect()} == {1: ([], ["q"]), 2: ([], []), 3: ([], ["q"])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(docs, items.limit(0)).collect()] == [0]
    assert benchmark_hits(docs.limit(0), items).count() == 0
