"""Property tests: random texts against the plain-Python rules, and operator invariants."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_model as pm
from reelsmith.functions import dates, durations, money
from reelsmith.operators import aggregate, relational
from reelsmith.plans import ratings

MONEY_TOKENS = ["$", "US$", " ", " ", "1", "12", "3", "200", ".5", ",000", ".250", ",5", " million", " millon",
                " Billion", " MILLION", "–", "-", "—", "(", ")", "[3]", " est.", "£", "re-release", "x"]
DATE_TOKENS = ["July", "March", "june", " ", ", ", "4", "11", "30", "1990", "2005", "-", "/", "07", "13", "(US)", "TBA"]
DURATION_TOKENS = ["1", "90", "102", " ", "h", "hour", "hours", "hr", "m", "min", "minutes", "Minutes", ",", "–", ".5"]


def texts(tokens):
    return st.lists(st.lists(st.sampled_from(tokens), max_size=9).map("".join), min_size=1, max_size=40)


def _evaluate(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return [r[0] for r in df.select(expression(F.col("text"))).collect()]


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b)))


@settings(max_examples=15, deadline=None)
@given(texts(MONEY_TOKENS))
def test_money_matches_plain_rules(spark, values):
    got = _evaluate(spark, values, lambda c: money.dollars(money.collapse_ranges(c)))
    for text, value in zip(values, got):
        assert _close(value, pm.dollars(pm.collapse(text))), text


@settings(max_examples=15, deadline=None)
@given(texts(DATE_TOKENS))
def test_dates_match_plain_rules(spark, values):
    got = _evaluate(spark, values, dates.release_date)
    for text, value in zip(values, got):
        assert value == pm.release_date(text), text


@settings(max_examples=15, deadline=None)
@given(texts(DURATION_TOKENS))
def test_durations_match_plain_rules(spark, values):
    got = _evaluate(spark, values, durations.minutes)
    for text, value in zip(values, got):
        assert value == pm.minutes(text), text


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=60), st.integers(1, 7))
def test_first_per_key_ignores_partitioning(spark, keys, partitions):
    rows = [(i * 7 % 101 + i * 101, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "pos bigint, k string").repartition(partitions)
    kept = sorted(r.pos for r in relational.first_per_key(df, "k", "pos").collect())
    expected = sorted(min(p for p, k2 in rows if k2 == k) for k in set(k for _, k in rows))
    assert kept == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([0.5, 1.0, 4.5, None]),
                          st.sampled_from([10, None])), min_size=1, max_size=80))
def test_pivot_cells_sum_to_counted_ratings(spark, rows):
    df = spark.createDataFrame(rows, "movieId bigint, rating double, userId bigint")
    pivot = ratings.pivot(df)
    got = {r.movieId: r for r in pivot.collect()}
    present = Counter((m, v) for m, v, _ in rows if v is not None)
    counted = Counter((m, v) for m, v, u in rows if v is not None and u is not None)
    assert set(got) == {m for m, _ in present}
    for m, row in got.items():
        for v, name in [(0.5, "rating_0_5"), (1.0, "rating_1_0"), (4.5, "rating_4_5")]:
            assert row[name] == (counted[(m, v)] if (m, v) in present else None)


FIELD_KEYS = ["Written by", "Story by", "Screenplay by", "Writer(s)", "Released", "Release Date", "Release date",
              "Original release", "Producer", "Produced by", "Producer(s)", "Productioncompany ",
              "Productioncompanies ", "Directed by", "Director", "Length", "Running time", "Arabic", "Polish",
              "McCune–Reischauer", "title", "Budget"]
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "", "x y"]), st.lists(st.sampled_from(["p", "q"]), max_size=2),
                   st.integers(0, 9))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(FIELD_KEYS), VALUES, max_size=8), min_size=1, max_size=25))
def test_unified_fields_match_plain_renames(spark, records):
    import json

    from reelsmith.plans import wiki

    df = wiki.parse(spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "rec_pos bigint, body string"))
    got = Counter(tuple(r) for r in wiki.flattened_fields(df).collect())
    want = Counter()
    for i, record in enumerate(records):
        for key, value in pm.unify(record).items():
            if value is not None:
                want[(i, key, pm.flat(value))] += 1
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0]), st.floats(-5, 5)), max_size=60))
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(tuple(r) for r in aggregate.equal_width_histogram(df, "x").collect())
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
        return
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 10
    expected = []
    for k in range(1, 11):
        lower, upper = lo + (k - 1) * w, lo + k * w
        n = sum(1 for v in present if lower <= v and (v < upper or (k == 10 and v <= hi)))
        expected.append((k, lower, upper, n))
    assert got == expected


def _plain_quantile(values, q):
    """Linear interpolation between the two nearest ranks at (n - 1) * q, as in SQL's continuous percentile."""
    ordered = sorted(values)
    position = (len(ordered) - 1) * q
    low = int(position)
    high = min(low + 1, len(ordered) - 1)
    return ordered[low] if low == high else (high - position) * ordered[low] + (position - low) * ordered[high]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.0, 2.5, 7.0]), st.floats(-1e6, 1e6)), max_size=80),
       st.sampled_from([2, 10, 1024]))
def test_exact_quantiles_match_sorting(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    n, got = aggregate.exact_quantiles(df, ["x"], probabilities, bins)["x"]
    present = [v for v in values if v is not None]
    assert n == len(present)
    for q, value in zip(probabilities, got):
        if not present:
            assert value is None
        else:
            assert _close(value, _plain_quantile(present, q)), (q, value)


def test_driver_gets_one_row_per_wanted_rank(spark, monkeypatch):
    sizes = []
    narrowed = aggregate._narrowed
    monkeypatch.setattr(aggregate, "_narrowed", lambda *a: sizes.append(len(rows := narrowed(*a))) or rows)
    df = spark.range(200_000).select((F.col("id") * 1.1).alias("x"), F.exp(F.col("id") / 1000).alias("y"))
    n, got = aggregate.exact_quantiles(df, ["x", "y"], [0.25, 0.5])["x"]
    assert n == 200_000 and _close(got[1], 99_999.5 * 1.1)
    assert sizes and max(sizes) <= 2 * 2 * 2


def test_describe_handles_empty_and_tied_columns(spark):
    rows = [(1.0, None, 2), (1.0, None, 2), (3.0, None, 2), (None, None, 2)]
    df = spark.createDataFrame(rows, "a double, b double, c int")
    got = {r["column"]: r for r in aggregate.describe_numeric(df, ["a", "b", "c"]).collect()}
    assert (got["a"]["count"], got["a"]["q25"], got["a"]["q50"], got["a"]["q75"]) == (3, 1.0, 1.0, 2.0)
    assert got["b"]["count"] == 0 and got["b"]["q50"] is None and got["b"]["mean"] is None
    assert (got["c"]["count"], got["c"]["min"], got["c"]["q50"], got["c"]["max"], got["c"]["std"]) == (4, 2.0, 2.0, 2.0, 0.0)
