"""Catalogue typing: corrupt lines (made up here) are set aside, validated and reported."""

import pytest

from reelsmith.plans import catalogue as cat
from reelsmith.sources.tables import CATALOGUE_SCHEMA


def _lines(spark, rows):
    full = []
    for i, row in enumerate(rows):
        values = {name: None for name in CATALOGUE_SCHEMA.fieldNames()}
        values.update({"line_no": i, "adult": "False", "budget": "0", "id": str(i)})
        values.update(row)
        full.append(tuple(values[name] for name in CATALOGUE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, CATALOGUE_SCHEMA)


def test_adult_filter_splits_every_line_once(spark):
    df = _lines(spark, [{"adult": "False"}, {"adult": "True"}, {"adult": " - Written by X"}, {"adult": None},
                        {"adult": "false"}, {"adult": "False "}])
    kept = [r.line_no for r in cat.clean(df).collect()]
    rejected = sorted(r.line_no for r in cat.rejected_lines(df).collect())
    assert kept == [0] and rejected == [1, 2, 3, 4, 5]


def test_violations_are_listed_and_fail_the_typing(spark):
    df = _lines(spark, [
        {"budget": None}, {"budget": "/x.jpg"}, {"id": "1988-10-02"}, {"popularity": "A sentence."},
        {"release_date": "1990-02-30"}, {"release_date": None, "popularity": None}, {"budget": " 5"},
        {"adult": "True", "budget": "bad"},
    ])
    found = sorted(tuple(r) for r in cat.cast_violations(df).collect())
    assert found == [
        (0, "budget", None), (1, "budget", "/x.jpg"), (2, "id", "1988-10-02"), (3, "popularity", "A sentence."),
        (4, "release_date", "1990-02-30"), (6, "budget", " 5"),
    ]
    with pytest.raises(cat.CatalogueTypingError):
        cat.clean(df)


def test_typed_values(spark):
    df = _lines(spark, [{"budget": "-5", "id": "12", "popularity": "1e-3", "release_date": "1990-07-11",
                         "revenue": "1234.0", "runtime": "x", "vote_count": "3.0", "video": "True"}])
    row = cat.clean(df).collect()[0]
    assert (row.budget, row.id, row.popularity, str(row.release_date)) == (-5, 12, 0.001, "1990-07-11")
    assert (row.revenue, row.runtime, row.vote_count, row.video) == (1234.0, None, None, True)


def test_duplicate_ids_count_lines_and_distinct_ids(spark):
    df = _lines(spark, [{"imdb_id": "tt1", "id": "1"}, {"imdb_id": "tt1", "id": "2"}, {"imdb_id": "tt1", "id": "2"},
                        {"imdb_id": "tt2"}, {"imdb_id": None}, {"imdb_id": None}])
    assert [tuple(r) for r in cat.duplicate_imdb_ids(cat.clean(df)).collect()] == [("tt1", 3, 2)]
