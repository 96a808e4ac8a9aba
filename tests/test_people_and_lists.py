"""Track records, list texts, unlinked films, recommendations, charts and table updates on made-up rows."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelsmith.plans import catalogue_lists, matching, people, recommendations
from reelsmith.sources import files, versions
from reelsmith.sources.tables import CATALOGUE_SCHEMA, RATINGS_SCHEMA


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_track_records_count_each_film_once(spark):
    empty = ", ".join(f"cast(null as array<string>) {role}" for role in people.ROLES if role != "director")
    movies = spark.createDataFrame(
        [("tt1", 1, ["Ann ", "Ann", " "]), ("tt1", 1, ["Ann"]), ("tt2", 2, ["Ann", "Bo"]), ("tt3", None, None)],
        "imdb_id string, kaggle_id bigint, director array<string>").selectExpr("*", *empty.split(", "))
    ratings = spark.createDataFrame([(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 1, 1.0, 0), (2, 2, None, 0), (3, 9, 5.0, 0)], RATINGS_SCHEMA)
    assert rows(people.track_records(movies, ratings)) == [
        ("director", "Ann", 2, 3, 3.0, 2 / 3), ("director", "Bo", 1, 0, None, None)]


@pytest.mark.parametrize("text, expected", [
    ("[]", []),
    ("{'id': 5, 'name': \"Bo's {a}, [b]\"}", [("5", "Bo's {a}, [b]")]),
    (r"[{'iso_3166_1': 'US', 'name': 'A\'b'}, {'id': None, 'iso_639_1': 'en'}, {}]", [("US", "A'b"), (None, None), (None, None)]),
    ("", None), ("[1]", None), ("[{'id': 5}", None), (r"[{'name': '\ud800'}]", None), ("f(1)", None),
])
def test_list_texts_read_as_python_reads_them(text, expected):
    assert catalogue_lists.read_entries(text) == expected


def test_unreadable_lists_are_set_aside(spark):
    lines = spark.createDataFrame([(1, "[{'id': 18, 'name': 'Drama'}]"), (2, "oops"), (3, None)], "line_no bigint, genres string")
    lines = lines.select("*", *[F.lit(None).cast("string").alias(c) for c in catalogue_lists.LIST_COLUMNS if c != "genres"])
    assert rows(catalogue_lists.listed_entries(lines)) == [(1, "genres", 1, "18", "Drama", None), (2, "genres", None, None, None, "oops")]


def test_unlinked_films_pair_only_when_unambiguous(spark):
    def body(**fields):
        return json.dumps({"Director": "X"} | fields)

    records = spark.createDataFrame([
        (0, body(title="The  Red Door", year=1990)),
        (1, body(title="Twice", year=1990)), (2, body(title="twice ", year=1992)),
        (3, body(title="Two Films", year=1990)),
        (4, body(title="Linked", year=1990, imdb_link="https://example.org/title/tt0000009/")),
        (5, body(title="Text Year", year="1990")), (6, body(title="Series", year=1990) [:-1] + ', "No. of episodes": null}'),
    ], "rec_pos bigint, body string")
    lines = [("red door", "1991-05-01", "10", None), ("Red Door", "1991-05-01", "10", "0"), ("Twice", "1991-01-01", "11", None),
             ("Two Films", "1990-01-01", "12", None), ("Two Films", "1989-01-01", "13", None), ("Linked", "1990-01-01", "14", "tt0000009"),
             ("Text Year", "1990-01-01", "15", None), ("Series", "1990-01-01", "16", None)]
    catalogue = spark.createDataFrame(
        [(i, "False", *line) for i, line in enumerate(lines)], "line_no bigint, adult string, title string, release_date string, id string, imdb_id string")
    assert rows(matching.unlinked_film_matches(records, catalogue)) == [(0, "10", "The  Red Door")]


def test_recommendations_leave_out_rated_films_and_the_future(spark):
    # Even viewers like even films, odd viewers odd ones; each has yet to rate a quarter of them.
    seen = [(u, m, 5.0 if (u + m) % 2 == 0 else 1.0, 10) for u in range(40) for m in range(24) if (u // 2 + m // 2) % 4]
    future = [(0, 99, 5.0, 50), (77, 1, 5.0, 50), (None, 1, 5.0, 10)]
    ratings = spark.createDataFrame(seen + future, RATINGS_SCHEMA)
    found = recommendations.recommend(ratings, moment=20, films=3).collect()
    known = {row[:2] for row in seen}
    assert len(found) == 40 * 3 and {r["userId"] for r in found} == set(range(40))
    assert not known & {(r["userId"], r["movieId"]) for r in found} and max(r["movieId"] for r in found) < 24
    assert all((r["userId"] + r["movieId"]) % 2 == 0 for r in found)
    assert recommendations.recommend(ratings, moment=0).count() == 0


@pytest.mark.parametrize(("block", "step"), [(100_000, 1000), (16, 5)])
def test_best_unrated_films_are_those_of_all_films(spark, monkeypatch, block, step):
    monkeypatch.setattr(recommendations, "BLOCK_FILMS", block)
    monkeypatch.setattr(recommendations, "STEP_FILMS", step)
    rng = np.random.default_rng(2)
    viewers, films = rng.normal(size=(30, 3)) + 1, rng.normal(size=(90, 3)) * rng.uniform(0.1, 2, size=(90, 1))
    rated = {(u, int(i)) for u in range(30) for i in rng.choice(90, 3 * u + 1, replace=False)}  # the last ones have few films left
    vectors = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, features array<float>") for m in (viewers, films)]
    found = recommendations.best_unrated(*vectors, spark.createDataFrame(sorted(rated), "viewer int, item int"), 4).collect()
    products = viewers @ films.T
    expected = {(u, i) for u in range(30) for i in sorted((i for i in range(90) if (u, i) not in rated), key=lambda i: -products[u, i])[:4]}
    assert len(found) == len(expected) and {(r["viewer"], r["item"]) for r in found} == expected
    assert all(r["predicted"] == pytest.approx(products[r["viewer"], r["item"]], abs=1e-4) for r in found)


def test_table_update_reports_changes_once(spark, tmp_path):
    table, schema = str(tmp_path / "films"), "id bigint, title string, cast array<string>"
    versions.create_table(spark.createDataFrame([(1, "a", None), (2, "b", ["x"]), (2, "b", ["x"]), (3, "c", []), (None, None, None)], schema), table)
    new = spark.createDataFrame([(1, "a", None), (2, "b", ["x"]), (4, "d", []), (None, None, None)], schema)
    assert rows(versions.sync_table(new, table, "id")) == [(2, "changed", 2, 1), (3, "removed", 1, 0), (4, "added", 0, 1)]
    assert rows(versions.read_current(spark, table)) == rows(new)
    assert versions.sync_table(new, table, "id").count() == 0


def test_failed_update_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "films")
    old = spark.createDataFrame([(1,)], "id bigint")
    versions.create_table(old, table)
    with pytest.raises(Exception, match="broken"):
        versions.sync_table(old.select(F.raise_error(F.lit("broken")).cast("bigint").alias("id")), table, "id")
    assert rows(versions.read_current(spark, table)) == [(1,)]


def test_catalogue_csv_marks_of_missing_values(spark, tmp_path):
    names = CATALOGUE_SCHEMA.fieldNames()
    line = ["7", "NA", '"n/a"', " NA", "Null", '""'] + ["x\\"] * (len(names) - 6)
    path = tmp_path / "lines.csv"
    path.write_text(",".join(names) + "\n" + ",".join(line) + "\n")
    row = files.read_catalogue_csv(spark, str(path), numbered=True).first()
    assert tuple(row)[:7] == (7, None, None, " NA", "Null", None, "x\\")
    path.write_text(",".join(names) + "\n" + ",".join(line + ["more"]) + "\n")
    with pytest.raises(Exception):
        files.read_catalogue_csv(spark, str(path), numbered=True).select("line_no").collect()
