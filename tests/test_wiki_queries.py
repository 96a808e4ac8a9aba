"""Every encyclopedia query compared with a plain-Python model of the same rules."""

from collections import Counter

import duckdb
import pytest

import plain_model as pm
from reelsmith.plans import queries as q

FOLDERS = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def _same(spark, folder, name, expected):
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(q, name)(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    assert got == want, (name, list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = duckdb.sql(f"SELECT rec_pos, body FROM '{folder}/wiki_records.parquet'").fetchall()
    return folder, pm.Wiki(rows)


TARGETS = ["Writer(s)", "Release date", "Composer(s)", "Producer(s)", "Production company(s)", "Country", "Director",
           "Distributor", "Editor(s)", "Running time"]


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "list"
    if isinstance(v, dict):
        return "object"
    return "number"


def test_record_stages(spark, case):
    folder, w = case
    _same(spark, folder, "read_wiki_records", [(p, k, pm.dumps(v)) for p, _, d in w.records for k, v in d.items()])
    _same(spark, folder, "wiki_film_records", [(p, b) for p, b, _ in w.films])
    _same(spark, folder, "wiki_rejected_records", [(p, pm.reason(d), b) for p, b, d in w.records if not pm.is_film(d)])
    _same(spark, folder, "wiki_imdb_ids", [(p, pm.imdb_link(d), pm.imdb_id(d)) for p, _, d in w.films])
    _same(spark, folder, "wiki_dedup_films", [(p, pm.imdb_id(d)) for p, _, d in w.dedup])
    canon = {p: pm.dumps(d) for p, _, d in w.films}
    copies = []
    for p, _, d in w.films:
        if p not in w.kept:
            first = w.first_of[pm.imdb_id(d)]
            copies.append((p, pm.imdb_id(d), first, canon[p] == canon[first]))
    _same(spark, folder, "wiki_duplicate_records", copies)


def test_field_unification(spark, case):
    folder, w = case
    alt = [(p, ({k: pm.dumps(d[k]) for k in pm.ALT if k in d} or None)) for p, _, d in w.films]
    _same(spark, folder, "wiki_alt_titles", alt)

    def aliases(p, d):
        u = pm.unify(d)
        return (p, *[(pm.dumps(u[t]) if u.get(t) is not None else None) for t in TARGETS])

    _same(spark, folder, "wiki_alias_fields", [aliases(p, d) for p, _, d in w.films])
    flat = [(p, k, pm.flat(v)) for p, u in w.unified for k, v in u.items() if v is not None]
    _same(spark, folder, "wiki_flattened_text", flat)
    n = len(w.unified)
    filled = Counter()
    for _, u in w.unified:
        for k, v in u.items():
            filled[k] += v is not None
    filled["imdb_id"] = sum(1 for _, _, d in w.dedup if pm.imdb_id(d) is not None)
    _same(spark, folder, "wiki_sparse_columns", [(k, n, c, (n - c) < 0.9 * n) for k, c in filled.items()])


def test_parsed_values(spark, case):
    folder, w = case
    ids = {p: pm.imdb_id(d) for p, _, d in w.dedup}
    u = dict(w.unified)

    def text(p, field):
        return pm.flat(u[p].get(field))

    _same(spark, folder, "wiki_box_office", [(p, ids[p], pm.dollars(text(p, "Box office"))) for p in u])
    _same(spark, folder, "wiki_budget", [(p, ids[p], pm.dollars(pm.collapse(text(p, "Budget")))) for p in u])
    cited = [(p, ids[p], pm.dollars(pm.strip_citations(pm.collapse(text(p, "Budget"))))) for p in u]
    _same(spark, folder, "wiki_budget_citations_stripped", cited)
    _same(spark, folder, "wiki_release_dates", [(p, ids[p], pm.release_date(text(p, "Release date"))) for p in u])
    _same(spark, folder, "wiki_running_times", [(p, ids[p], pm.minutes(text(p, "Running time"))) for p in u])
    failures = []
    for p in u:
        for field, ok in [
            ("Box office", lambda t: pm.dollars(t) is not None),
            ("Budget", lambda t: pm.dollars(pm.collapse(t)) is not None),
            ("Release date", lambda t: pm.release_date(t) is not None),
            ("Running time", lambda t: pm.minutes(t) != 0),
        ]:
            t = text(p, field)
            if t is not None and not ok(t):
                failures.append((p, field, t))
    _same(spark, folder, "wiki_parse_failures", failures)


def test_pattern_coverage(spark, case):
    folder, w = case
    u = dict(w.unified)
    re, I = pm.re, pm.re.IGNORECASE

    def forms(t):
        return bool(re.search(pm.FORM_ONE, t, I)), bool(re.search(pm.FORM_TWO, t, I))

    budgets = [(p, pm.collapse(pm.flat(u[p].get("Budget")))) for p in u]
    _same(spark, folder, "budget_pattern_coverage", [(p, t, *forms(t)) for p, t in budgets if t is not None])
    boxes = [(p, pm.flat(u[p].get("Box office"))) for p in u]
    _same(spark, folder, "box_office_pattern_coverage", [(p, t, *forms(t)) for p, t in boxes if t is not None])
    runs = [(p, pm.flat(u[p].get("Running time"))) for p in u]
    expected = [(p, t, bool(re.search(r"^\d*\s*minutes$", t, I)), bool(re.match(r"\d*\s*m", t, I))) for p, t in runs if t is not None]
    _same(spark, folder, "running_time_pattern_coverage", expected)
    released = [(p, pm.flat(u[p].get("Release date"))) for p in u]
    _same(spark, folder, "release_date_pattern_coverage", [(p, t, *pm.date_match(t, I)) for p, t in released if t is not None])


def test_profiles(spark, case):
    folder, w = case
    kinds = Counter((k, _kind(v)) for _, _, d in w.records for k, v in d.items())
    _same(spark, folder, "wiki_key_profile", [(k, t, c) for (k, t), c in kinds.items()])
    cells = [(p, k, _kind(v), pm.dumps(v)) for p, _, d in w.films for k, v in d.items() if _kind(v) not in ("string", "null")]
    _same(spark, folder, "wiki_non_string_cells", cells)
    urls = [(p, d["url"] if isinstance(d.get("url"), str) else None) for p, _, d in w.films if d.get("Arabic") is not None]
    _same(spark, folder, "wiki_urls_with_key", urls)
    counts = (
        len(w.records), len(w.films), sum(1 for _, _, d in w.films if d.get("url") is not None), len(w.dedup),
        sum(1 for _, _, d in w.dedup if pm.imdb_id(d) is not None),
    )
    _same(spark, folder, "wiki_row_counts", [counts])
    names = dict(duckdb.sql(f"SELECT name, code FROM '{folder}/language_names.parquet'").fetchall())
    keys = {k for _, _, d in w.films for k in d}
    _same(spark, folder, "wiki_language_fields", [(k, names[k]) for k in keys if k in names])
