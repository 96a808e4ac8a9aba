"""Slices and samples: exact sizes, source order, repeatability."""

from collections import Counter

from pyspark.sql import functions as F

from reelsmith.operators import sampling
from reelsmith.plans import queries as q
from reelsmith.sources.tables import FilmTables


def test_head_tail_and_all_but_last(spark):
    df = spark.createDataFrame([(i, str(i)) for i in [5, 3, 9, 1, 7, 2, 8]], "k bigint, v string").repartition(3)
    assert [r.k for r in sampling.head(df, "k", 3).collect()] == [1, 2, 3]
    assert [r.k for r in sampling.tail(df, "k", 2).collect()] == [9, 8]
    assert sorted(r.k for r in sampling.all_but_last(df, "k", 5).collect()) == [1, 2]
    assert sampling.all_but_last(df.limit(4), "k", 5).count() == 0


def test_sample_is_exact_repeatable_and_drawn_from_input(spark, data_root):
    folder = f"{data_root}/odd"
    first = [tuple(r) for r in q.ratings_sample(spark, folder).collect()]
    assert len(first) == 5
    assert first == [tuple(r) for r in q.ratings_sample(spark, folder).collect()]
    everything = Counter(tuple(r) for r in FilmTables(spark, folder).film_ratings().collect())
    assert all(everything[row] >= n for row, n in Counter(first).items())
    other = [tuple(r) for r in q.ratings_sample(spark, folder, seed=7).collect()]
    assert other != first


def test_sample_counts_repeated_rows_separately(spark):
    df = spark.createDataFrame([(1,)] * 4 + [(2,)], "x bigint")
    picked = sampling.sample_rows(df, 5, 1, [F.monotonically_increasing_id()]).collect()
    assert sorted(r.x for r in picked) == [1, 1, 1, 1, 2]


def test_sample_smaller_than_n(spark):
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    assert sampling.sample_rows(df, 5, 3, [F.col("x")]).count() == 2


def test_approximate_quantiles_meet_the_rank_bound(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        values = sorted(r.rating for r in FilmTables(spark, folder).film_ratings().collect() if r.rating is not None)
        n = len(values)
        got = [(r.q, r.value) for r in q.rating_quantiles_approx(spark, folder).orderBy("q").collect()]
        assert [p for p, _ in got] == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
        assert [v for _, v in got] == sorted(v for _, v in got)
        for p, value in got:
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            nearest = min(max(p * n, first), last)
            assert abs(nearest - p * n) <= 0.01 * n


def test_sample_does_not_depend_on_split_size(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = [tuple(r) for r in q.ratings_sample(spark, folder).collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = [tuple(r) for r in q.ratings_sample(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again
