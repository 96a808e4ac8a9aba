"""Physical-plan properties: no Python evaluation, partitioned windows, pushed filters, pruned scans."""

import re

import pytest

from reelsmith.plans import queries as q

WRITING = {"movies_etl", "movies_table_append", "ratings_bulk_load", "load_audit", "ratings_stream_load",
           "rating_counts_stream", "low_budget_hit_model"}
READING = sorted(
    name for name in dir(q)
    if not name.startswith("_") and callable(getattr(q, name)) and getattr(q, name).__module__ == q.__name__
    and name not in WRITING
)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="extended")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READING)
def test_no_python_and_no_unpartitioned_window(spark, data_root, name, capsys):
    plan = _plan(getattr(q, name)(spark, f"{data_root}/sf0.001"), capsys)
    physical = plan.split("== Physical Plan ==")[1]
    assert "EvalPython" not in physical and "PythonUDF" not in physical
    assert not re.search(r"Window \[.*\], \[\], \[", physical)


def test_dedup_trims_groups_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(q.wiki_dedup_films(spark, f"{data_root}/sf0.001"), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_each_record_is_parsed_once(spark, data_root, capsys):
    physical = _plan(q.build_movies(spark, f"{data_root}/sf0.001"), capsys).split("== Physical Plan ==")[1]
    assert physical.count("parseJson(body") == 1


def test_adult_filter_reaches_the_scan(spark, data_root, capsys):
    plan = _plan(q.catalogue_clean(spark, f"{data_root}/sf0.001"), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(adult,False\)", plan)


def test_rating_counts_read_only_needed_columns(spark, data_root, capsys):
    plan = _plan(q.rating_counts(spark, f"{data_root}/sf0.001"), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "timestamp" not in schema and "movieId" in schema
    assert "partial_count" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_null_id_group_is_split_and_exact(spark):
    import json

    from reelsmith.plans import wiki

    saved = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        # Made-up film records: a third have a link without an id (one hot null group).
        rows = []
        for i in range(3000):
            link = "none" if i % 3 == 0 else f"https://db/title/tt{i % 700:07d}/"
            rows.append((i, json.dumps({"Director": f"d{i}", "imdb_link": link})))
        df = spark.createDataFrame(rows, "rec_pos bigint, body string").repartition(8)
        copies = wiki.duplicate_records(wiki.add_ids(wiki.select_films(wiki.parse(df))))
        got = sorted((r.rec_pos, r.kept_rec_pos) for r in copies.collect())
        plan = copies._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    first = {}
    for i in range(3000):
        key = None if i % 3 == 0 else i % 700
        first.setdefault(key, i)
    expected = sorted((i, first[None if i % 3 == 0 else i % 700]) for i in range(3000)
                      if first[None if i % 3 == 0 else i % 700] != i)
    assert got == expected
    assert "SortMergeJoin(skew=true)" in plan


def test_ratings_are_counted_before_films_are_matched(spark, data_root, capsys):
    plan = _plan(q.ratings_without_film(spark, f"{data_root}/sf0.001"), capsys)
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.index("Join") < optimized.index("Aggregate [movieId")
