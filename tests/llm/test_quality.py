"""Text statistics against plain counting, and the forest's verdicts on held-out rows."""

import random
from collections import Counter

import numpy as np

from reelsmith.llm.isolation_forest import grow_forest
from reelsmith.llm.quality import QualityModel, fit_quality, judge_quality, keep_good_documents


def plain(text):
    text = text or ""
    words = text.encode().split()
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit))


def test_statistics(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "\x1c", "日", "<"]) for _ in range(rng.randint(0, 400)))
             for _ in range(200)] + [None, "", "a a a a", "word " * 80, "one\ntwo\none\n \n "]
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    for r in judge_quality(rows, QualityModel()).collect():
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)


def made_up_document(rng, junk):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
    return " ".join(w + "$%&" * (junk and rng.random() < 0.5) for w in words)


def test_held_out_junk_is_rejected(spark):
    rng = random.Random(2)
    kinds = [rng.random() < 0.1 for _ in range(800)]
    docs = spark.createDataFrame([(i, made_up_document(rng, k), "s") for i, k in enumerate(kinds)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(not k)) for i, k in enumerate(kinds[:400])] + [(5, None), (9999, 0)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    kept = {r.doc_id for r in keep_good_documents(docs, model).collect()}
    held_out = range(400, 800)
    assert all((i in kept) != kinds[i] for i in held_out if kinds[i])
    assert np.mean([i in kept for i in held_out if not kinds[i]]) > 0.98
    assert keep_good_documents(docs, model).columns == docs.columns


def test_without_labels_only_the_rules_hold(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(docs, labels) == QualityModel()
    assert judge_quality(docs.limit(0), QualityModel()).count() == 0
    assert keep_good_documents(docs.limit(0), QualityModel()).count() == 0


def test_lonely_rows_score_highest():
    rows = np.random.default_rng(0).normal(size=(500, 2))
    scores = grow_forest(np.vstack([rows, [[9, 9]]])).scores(np.array([[9.0, 9.0], [0.0, 0.0]]))
    assert scores[0] > 0.6 > 0.5 > scores[1]
