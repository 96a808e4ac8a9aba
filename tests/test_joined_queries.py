"""Queries over joined films compared with a plain-Python join of the two sources."""

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import pytest

import plain_model as pm
from reelsmith.plans import film_rules as rules
from reelsmith.plans import queries as q
from reelsmith.plans.oracles import CATALOGUE_CLEAN_SQL, RATING_PIVOT_SQL


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 4)
    if isinstance(value, list):
        return tuple(value)
    return value


def _same(spark, folder, name, expected):
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(q, name)(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    assert got == want, (name, list((got - want).elements())[:2], list((want - got).elements())[:2])


def _text_list(v):
    if isinstance(v, str):
        return [v]
    if isinstance(v, list):
        return [e if isinstance(e, str) else pm.dumps(e) for e in v]
    return None


@pytest.fixture(scope="module")
def model(data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for table in ("wiki_records", "film_metadata", "film_ratings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    w = pm.Wiki(con.sql("SELECT rec_pos, body FROM wiki_records").fetchall())
    clean = con.sql(CATALOGUE_CLEAN_SQL)
    lines = [dict(zip(clean.columns, row)) for row in clean.fetchall()]
    pivot = con.sql(RATING_PIVOT_SQL)
    counts = {row[0]: row[1:] for row in pivot.fetchall()}
    pairs = []
    for p, _, d in w.dedup:
        film_id = pm.imdb_id(d)
        if film_id is None:
            continue
        u = pm.unify(d)
        wiki_values = {
            "rec_pos": p, "imdb_id": film_id,
            "title_wiki": d["title"] if isinstance(d.get("title"), str) else None,
            "release_date_wiki": pm.release_date(pm.flat(u.get("Release date"))),
            "running_time": pm.minutes(pm.flat(u.get("Running time"))),
            "budget_wiki": pm.dollars(pm.collapse(pm.flat(u.get("Budget")))),
            "box_office": pm.dollars(pm.flat(u.get("Box office"))),
            "url": d["url"] if isinstance(d.get("url"), str) else None,
            "imdb_link": pm.imdb_link(d),
            "language": pm.dumps(u["Language"]) if u.get("Language") is not None else None,
            "credits": [_text_list(u.get(name)) for name, _ in rules.CREDIT_COLUMNS],
        }
        for line in lines:
            if line["imdb_id"] == film_id:
                pairs.append((wiki_values, line))
    return folder, pairs, counts, pivot.columns[1:]


def _outlier(wv, line):
    return (wv["release_date_wiki"] is not None and line["release_date"] is not None
            and wv["release_date_wiki"] > dt.date(2005, 1, 1) and line["release_date"] < dt.date(1955, 1, 1))


def _fill(k, w):
    return w if k == 0 else k


def _movie(wv, line):
    return (
        wv["imdb_id"], line["id"], line["title"], line["original_title"], line["tagline"], line["belongs_to_collection"],
        wv["url"], wv["imdb_link"], _fill(line["runtime"], wv["running_time"]),
        _fill(None if line["budget"] is None else float(line["budget"]), wv["budget_wiki"]),
        _fill(line["revenue"], wv["box_office"]), line["release_date"], line["popularity"], line["vote_average"],
        line["vote_count"], line["genres"], line["original_language"], line["overview"], line["spoken_languages"],
        wv["credits"][0], line["production_companies"], line["production_countries"], *wv["credits"][1:],
    )


def test_join_and_its_reports(spark, model):
    folder, pairs, _, _ = model
    join = [(wv["imdb_id"], wv["rec_pos"], ln["line_no"], ln["id"], wv["title_wiki"], ln["title"], wv["release_date_wiki"],
             ln["release_date"], wv["running_time"], ln["runtime"], wv["budget_wiki"], ln["budget"], wv["box_office"],
             ln["revenue"]) for wv, ln in pairs]
    _same(spark, folder, "wiki_catalogue_join", join)
    outliers = [(wv["rec_pos"], ln["line_no"], wv["imdb_id"], wv["release_date_wiki"], ln["release_date"])
                for wv, ln in pairs if _outlier(wv, ln)]
    _same(spark, folder, "release_date_outliers", outliers)
    mismatched = [(wv["rec_pos"], ln["line_no"], wv["title_wiki"], ln["title"]) for wv, ln in pairs
                  if wv["title_wiki"] is None or ln["title"] is None or wv["title_wiki"] != ln["title"]]
    _same(spark, folder, "title_mismatches", mismatched)
    blank = [(wv["rec_pos"], ln["line_no"], wv["title_wiki"]) for wv, ln in pairs if ln["title"] in (None, "")]
    _same(spark, folder, "blank_titles", blank)


def test_reconciled_and_film_table(spark, model):
    folder, pairs, counts, count_columns = model
    kept = [(wv, ln) for wv, ln in pairs if not _outlier(wv, ln)]
    amounts = [(wv["rec_pos"], ln["line_no"], _fill(ln["runtime"], wv["running_time"]),
                _fill(None if ln["budget"] is None else float(ln["budget"]), wv["budget_wiki"]),
                _fill(ln["revenue"], wv["box_office"])) for wv, ln in kept]
    _same(spark, folder, "reconciled_amounts", amounts)
    movies = [_movie(wv, ln) for wv, ln in kept]
    _same(spark, folder, "build_movies", movies)
    with_counts = [m + tuple(c or 0 for c in counts.get(m[1], (0,) * len(count_columns))) for m in movies]
    _same(spark, folder, "movies_with_ratings", with_counts)
    languages = Counter(wv["language"] for wv, _ in kept)
    _same(spark, folder, "wiki_language_value_counts", list(languages.items()))


def test_comparisons(spark, model):
    folder, pairs, _, _ = model

    def zero(v):
        return 0.0 if v is None else float(v)

    runtime = Counter((math.floor(zero(wv["running_time"]) / 10), math.floor(zero(ln["runtime"]) / 10)) for wv, ln in pairs)
    _same(spark, folder, "runtime_comparison", [(x, y, n) for (x, y), n in runtime.items()])
    budget = Counter((math.floor(zero(wv["budget_wiki"]) / 1e7), math.floor(zero(ln["budget"]) / 1e7)) for wv, ln in pairs)
    _same(spark, folder, "budget_comparison", [(x, y, n) for (x, y), n in budget.items()])
    box = Counter((math.floor(wv["box_office"] / 1e7), math.floor(zero(ln["revenue"]) / 1e7))
                  for wv, ln in pairs if wv["box_office"] is not None and wv["box_office"] < 1e9)
    _same(spark, folder, "box_office_comparison", [(x, y, n) for (x, y), n in box.items()])
    years = Counter((wv["release_date_wiki"].year, ln["release_date"].year) for wv, ln in pairs
                    if wv["release_date_wiki"] is not None and ln["release_date"] is not None)
    _same(spark, folder, "release_date_comparison", [(x, y, n) for (x, y), n in years.items()])


def test_constant_columns(spark, model):
    folder, pairs, _, _ = model
    kept = [(wv, ln) for wv, ln in pairs if not _outlier(wv, ln)]
    rows = [_movie(wv, ln) + (ln["video"],) for wv, ln in kept]
    names = list(rules.MOVIE_COLUMNS) + ["video"]
    constant = [(names[i],) for i in range(len(names)) if rows and len({json.dumps(r[i], default=str) for r in rows}) == 1]
    _same(spark, folder, "movies_constant_columns", constant)


def test_title_pair_sample_is_one_joined_pair(spark, model):
    folder, pairs, _, _ = model
    first = [tuple(r) for r in q.title_pair_sample(spark, folder).collect()]
    again = [tuple(r) for r in q.title_pair_sample(spark, folder).collect()]
    assert len(first) == 1 and first == again
    all_pairs = {(wv["rec_pos"], ln["line_no"], wv["title_wiki"], ln["title"]) for wv, ln in pairs}
    assert first[0] in all_pairs


def test_title_difference_kinds(spark):
    from pyspark.sql import functions as F

    from reelsmith.plans import movies as mov

    # Made-up title pairs.
    pairs = [("Echo", "Echo"), ("Echo", None), ("Echo", ""), ("Echo", "ECHO"), ("Echo  Bay ", "echo bay"),
             ("The Echo", "Echo"), ("Echo", "Other")]
    df = spark.createDataFrame(pairs, "a string, b string")
    kinds = [r.k for r in df.select(mov.title_difference(F.col("a"), F.col("b")).alias("k")).collect()]
    assert kinds == [None, "missing", "empty", "case", "blanks", "article", "other"]


def test_title_mismatch_kinds_cover_the_mismatches(spark, model):
    folder, pairs, _, _ = model
    got = {(r.rec_pos, r.line_no) for r in q.title_mismatch_kinds(spark, folder).collect()}
    mismatched = {(r.rec_pos, r.line_no) for r in q.title_mismatches(spark, folder).collect()}
    assert got == mismatched
