"""Record operators on small records built here (film names and links are made up)."""

import json

from pyspark.sql import functions as F

from reelsmith.operators import records as rec
from reelsmith.operators import relational
from reelsmith.plans import film_rules as rules
from reelsmith.plans import wiki


def _records(spark, bodies):
    rows = [(i, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return wiki.parse(spark.createDataFrame(rows, "rec_pos bigint, body string"))


def test_repeated_key_keeps_last_value_and_json_null_is_a_value(spark):
    df = _records(spark, ['{"a": 1, "a": 2, "n": null}', "[1, 2]", "not json", "{}"])
    cells = rec.explode_fields(df, ["rec_pos"]).select("rec_pos", "key", F.to_json("value").alias("v")).collect()
    assert sorted(tuple(r) for r in cells) == [(0, "a", "2"), (0, "n", "null")]


def test_film_filter_counts_presence_only(spark):
    bodies = [
        {"Director": None, "imdb_link": "x"},
        {"Directed by": "A", "imdb_link": "x", "No. of episodes": None},
        {"director": "A", "imdb_link": "x"},
        {"Director": "A"},
        {"Directed by": "A", "imdb_link": None},
    ]
    df = _records(spark, bodies)
    kept = [r.rec_pos for r in wiki.select_films(df).collect()]
    assert sorted(kept) == [0, 4]
    reasons = {r.rec_pos: r.reason for r in wiki.rejected(df).collect()}
    assert reasons == {1: "series", 2: "no_director", 3: "no_imdb_link"}


def test_alias_priorities_follow_rename_order():
    sources = rec.alias_priorities(rules.FIELD_RENAMES)
    assert sources["Writer(s)"] == ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"]
    assert sources["Release date"] == ["Released", "Release Date", "Original release", "Release date"]
    assert sources["Production company(s)"] == ["Productioncompany ", "Productioncompanies ", "Production company(s)"]
    assert "Release Date" not in sources and "Directed by" not in sources


def test_alias_resolution_and_alt_titles(spark):
    bodies = [
        {"Screenplay by": "A", "Story by": "B", "Arabic": "x", "Polish": None},
        {"Released": "A", "Release Date": "B", "Release date": "C"},
        {"Directed by": None, "Director": "A"},
        {"Writer(s)": "own"},
    ]
    unified = wiki.unify(_records(spark, bodies))
    rows = unified.select(
        "rec_pos",
        F.to_json(F.col("fields")).alias("fields"),
        F.to_json(F.col("alt_titles")).alias("alt"),
    ).orderBy("rec_pos").collect()
    fields = [json.loads(r.fields) for r in rows]
    assert fields[0] == {"Writer(s)": "B"}
    assert json.loads(rows[0].alt) == {"Arabic": "x", "Polish": None}
    assert fields[1] == {"Release date": "A"}
    assert fields[2] == {"Director": None}
    assert fields[3] == {"Writer(s)": "own"}
    assert rows[1].alt is None


def test_dedup_keeps_first_per_id_with_nulls_as_one_group(spark):
    df = spark.createDataFrame([(0, "x"), (1, "x"), (2, None), (3, None), (4, "y")], "rec_pos bigint, imdb_id string")
    kept = sorted(r.rec_pos for r in relational.first_per_key(df, "imdb_id", "rec_pos").collect())
    assert kept == [0, 2, 4]
    again = sorted(r.rec_pos for r in relational.first_per_key(df.repartition(3), "imdb_id", "rec_pos").collect())
    assert again == kept


def test_later_copies_point_at_the_kept_row(spark):
    df = spark.createDataFrame([(5, "x"), (1, "x"), (2, None), (3, None)], "rec_pos bigint, imdb_id string")
    copies = sorted(tuple(r) for r in relational.later_copies(df, "imdb_id", "rec_pos").collect())
    assert copies == [(3, None, 2), (5, "x", 1)]


def test_flattened_text_of_lists_and_other_values(spark):
    bodies = [{"a": "s", "b": ["x", 1, None, "y"], "c": [], "d": 5, "e": {"k": 1}, "f": None}]
    texts = {r.field: r.text for r in wiki.flattened_fields(_records(spark, bodies)).collect()}
    assert texts == {"a": "s", "b": "x 1 null y", "c": "", "d": None, "e": None}


def test_records_to_table_keeps_case_clashes_apart(spark):
    df = _records(spark, [{"Name": "a"}, {"name": "b", "x": [1]}])
    table = rec.records_to_table(df, ["rec_pos"])
    assert table.columns == ["rec_pos", "Name", "name__2", "x"]
    rows = {r.rec_pos: r for r in table.collect()}
    assert rows[0]["Name"] == '"a"' and rows[0]["name__2"] is None and rows[1]["x"] == "[1]"


def test_keys_in_lookup_exact_and_folded(spark):
    df = _records(spark, [{"French": "x", "german": "y", "Title": "t"}])
    lookup = spark.createDataFrame([("fr", "French"), ("de", "German")], "code string, name string")
    exact = sorted(tuple(r) for r in rec.keys_in_lookup(df, lookup, "name").select("field", "code").collect())
    assert exact == [("French", "fr")]
    folded = sorted(tuple(r) for r in rec.keys_in_lookup(df, lookup, "name", fold_case=True).select("field", "code").collect())
    assert folded == [("French", "fr"), ("german", "de")]


def test_prune_sparse_columns_drops_exactly_ninety_percent_null(spark):
    from reelsmith.operators import profile

    rows = [(i, "a" if i < 2 else None, "b" if i < 1 else None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, two string, one string, none string")
    assert profile.prune_sparse_columns(df).columns == ["id", "two"]
    assert profile.prune_sparse_columns(df, keep=["none"]).columns == ["id", "two", "none"]


def test_flag_and_null_filters(spark):
    df = spark.createDataFrame([("False", 1), ("True", 2), (None, 3), ("false", None)], "adult string, v int")
    assert [r.v for r in relational.keep_flag_value(df, "adult", "False").collect()] == [1]
    assert sorted(r.v for r in relational.drop_null_rows(df, "v").collect()) == [1, 2, 3]


def test_unified_entries_equal_the_unified_map(spark):
    bodies = [
        {"Screenplay by": "A", "Story by": None, "Arabic": "x", "Polish": None, "Released": "r", "Release date": "d"},
        {"Produced by": "p", "Producer(s)": "own", "Hangul": 1, "title": "t"},
        {"Directed by": None, "Director": "A", "Length": "9 min"},
    ]
    df = _records(spark, bodies)
    unified = wiki.unify(df)
    from_map = set()
    for row in unified.select("rec_pos", F.to_json("fields").alias("f"), F.col("alt_titles").isNotNull().alias("a")).collect():
        from_map |= {(row.rec_pos, k, json.dumps(v)) for k, v in json.loads(row.f).items()}
        if row.a:
            from_map.add((row.rec_pos, "alt_titles", None))
    entries = wiki.unified_entries(df).select("rec_pos", "field", F.to_json("value").alias("v")).collect()
    from_entries = {(r.rec_pos, r.field, None if r.v is None else json.dumps(json.loads(r.v))) for r in entries}
    assert from_entries == from_map
