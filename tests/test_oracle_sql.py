"""Catalogue and ratings queries compared with their DuckDB reference SQL."""

import math
from collections import Counter

import duckdb
import pytest

from reelsmith.plans import catalogue as cat
from reelsmith.plans import queries as q
from reelsmith.plans.oracles import ORACLE_SQL

TABLES = ("wiki_records", "film_metadata", "film_ratings", "language_names")
NEEDS_CLEAN_CATALOGUE = {
    "catalogue_clean", "catalogue_describe_numbers", "title_mismatches", "blank_titles",
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def con(request, data_root):
    folder = f"{data_root}/{request.param}"
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    violations = connection.sql(ORACLE_SQL["catalogue_cast_violations"]).fetchall()
    return folder, connection, bool(violations)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, con, name):
    folder, connection, catalogue_broken = con
    if catalogue_broken and name in NEEDS_CLEAN_CATALOGUE:
        with pytest.raises(cat.CatalogueTypingError):
            getattr(q, name)(spark, folder).collect()
        return
    df = getattr(q, name)(spark, folder)
    relation = connection.sql(ORACLE_SQL[name])
    assert df.columns == relation.columns
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in relation.fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
