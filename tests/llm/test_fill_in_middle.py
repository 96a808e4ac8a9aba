"""Fill-in-the-middle outputs against a plain rearrangement, and the way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from reelsmith.llm.fill_in_middle import BLOCK_UNITS, fill_in_middle, restored


def plain(doc_id, text, seed=1, plain_percent=10, suffix_first_percent=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain_percent:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first_percent:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def outcome(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    made = fill_in_middle(docs, **options).withColumn("back", restored(F.col("output"), F.col("form")))
    return made.collect()


def test_matches_plain_rearrangement(spark):
    rng = random.Random(8)
    parts = ["a", "Word", "é", "\n", "\r\n", " ", "  ", "$1", "\\", "<", "<P", "S>", "😀", "́", "12", "\x00", " ", "ß"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", " ", "a", "<P>", "a<M>b", "x" * 70_000, "é" * 70_000, "ab " * BLOCK_UNITS, "a " * BLOCK_UNITS * 3 + "tail"]
    rows = list(enumerate(texts, -5)) + [(7, "again"), (7, "again"), (None, "no id here"), (None, None)]
    for options in ({}, {"seed": 4, "plain_percent": 0, "suffix_first_percent": 50}):
        got = outcome(spark, rows, **options)
        as_rows = [(r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in got]
        expected = [(i, *plain(i, t, **options)) for i, t in rows]
        assert sorted(as_rows, key=repr) == sorted(expected, key=repr)
        assert sorted((repr(r.doc_id), r.back) for r in got) == sorted((repr(i), t or "") for i, t in rows)


def test_very_long_text_and_empty_table(spark):
    text = "word, " * 1_000_000 + "x" * 1_000_000
    (row,) = outcome(spark, [(3, text)], plain_percent=0)
    assert (row.n, row.back) == (3_000_001, text)
    assert outcome(spark, []) == []
