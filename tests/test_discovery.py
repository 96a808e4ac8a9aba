"""Near texts, film identities, field aliases and text templates against plain comparisons."""

import json
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelsmith.operators.similar_texts import pairs_within_edits
from reelsmith.plans import discovery, identities, misspellings, queries
from reelsmith.sources.tables import FilmTables


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def folded(title):
    return re.sub(r"\Athe ", "", " ".join((title or "").lower().split()))


@pytest.mark.parametrize("edits", [1, 2])
def test_near_texts_match_comparing_all(spark, edits):
    rng = random.Random(edits)
    word = lambda: "".join(rng.choice("abé😀") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 9])))
    texts, others = ([(rng.randint(1, 2), word()) for _ in range(150)] for _ in range(2))
    schema = "year int, text string"
    got = pairs_within_edits(spark.createDataFrame([*texts, (1, None)], schema), spark.createDataFrame(others, schema), ["year"], edits)
    expected = {(y, a, b, edit_distance(a, b)) for y, a in texts for z, b in others if y == z and edit_distance(a, b) <= edits}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_misspelt_titles_match_comparing_all(spark, data_root):
    tables = FilmTables(spark, f"{data_root}/sf0.001")
    records = [json.loads(r.body) for r in tables.wiki_records().collect()]
    # Typing errors made up for the test: a character is left out of every third title.
    lines = [(r.adult, r.release_date, r.title[:3] + r.title[4:] if r.title and r.line_no % 3 == 0 else r.title)
             for r in tables.film_metadata().collect() if r.adult == "False"]
    known = [(folded(r.get("title")), r.get("year")) for r in records if isinstance(r.get("title"), str)]
    known = {(t, y if isinstance(y, (int, float)) and not isinstance(y, bool) else None) for t, y in known if t}
    titles, expected, distance = {t for t, _ in known}, Counter(), {}
    for _, date, title in lines:
        title = folded(title)
        if title and title not in titles and re.fullmatch(r"\d{4}-\d\d-\d\d", date or ""):
            near = {t for t, y in known if y is not None and abs(int(date[:4]) - y) <= 1 and abs(len(t) - len(title)) < 3}
            for other in near:
                distance[title, other] = edit_distance(title, other)
                if distance[title, other] <= 2:
                    expected[title, other] += 1
    got = misspellings.misspelt_titles(tables.wiki_records(), spark.createDataFrame(lines, "adult string, release_date string, title string"))
    assert {(r.misspelt, r.title): (r.edits, r.lines) for r in got.collect()} == {p: (distance[p], n) for p, n in expected.items()}
    assert len(expected) > 5


def test_film_identities_follow_chains(spark, data_root):
    tables = FilmTables(spark, f"{data_root}/sf0.001")
    lines = [r for r in tables.film_metadata().collect() if r.adult == "False"]
    keys = defaultdict(set)
    for r in tables.wiki_records().collect():
        body = json.loads(r.body)
        if ("Director" in body or "Directed by" in body) and "No. of episodes" not in body:
            link = body.get("imdb_link")
            found = re.search(r"tt\d{7}", link) if isinstance(link, str) else None
            keys[f"r{r.rec_pos}"] = {found.group()} if found else set()
    for r in lines:
        keys[f"c{r.line_no}"] = {("line", r.id)} | ({r.imdb_id} if re.fullmatch(r"tt\d{7}", r.imdb_id or "") else set())
    for r in queries.unlinked_film_matches(spark, f"{data_root}/sf0.001").collect():
        keys[f"r{r.rec_pos}"].add(("line", r.id))
    film, changed = {m: m for m in keys}, True
    while changed:
        least = {}
        for m, own in keys.items():
            for k in own:
                least[k] = min(least.get(k, film[m]), film[m])
        after = {m: min([film[m], *(least[k] for k in own)]) for m, own in keys.items()}
        changed, film = after != film, after
    got = identities.film_identities(tables.wiki_records(), tables.film_metadata()).collect()
    assert {r.member: r.film for r in got} == film and len(got) == len(film)


def test_alias_candidates(spark, data_root):
    # Made-up records: two names of one field, and two fields that share a text but occur together.
    made_up = [{"Length": "90 min", "Year": "1990"}, {"Running time": ["90 min", 7, "80 min"], "Length": None}, {"Country": "X", "Place": "X"}, {"n": 1}]
    bodies = [r.body for r in FilmTables(spark, f"{data_root}/sf0.001").wiki_records().collect()]
    for rows in ([json.dumps(r) for r in made_up], bodies):
        texts, together = defaultdict(set), set()
        for record in map(json.loads, rows):
            filled = sorted(k for k, v in record.items() if v is not None)
            together |= set(combinations(filled, 2))
            for k in filled:
                texts[k] |= {t for t in (record[k] if isinstance(record[k], list) else [record[k]]) if isinstance(t, str)}
        expected = {(a, b): (len(texts[a] & texts[b]), len(texts[a] & texts[b]) / min(len(texts[a]), len(texts[b])))
                    for a, b in combinations(sorted(texts), 2) if texts[a] & texts[b] and (a, b) not in together}
        table = spark.createDataFrame(list(enumerate(rows)), "rec_pos long, body string")
        got = discovery.alias_candidates(table.unionByName(table)).collect()
        assert {(r.field_a, r.field_b): (r.shared, pytest.approx(r.share)) for r in got} == expected
    assert ("Length", "Running time") in expected


def test_text_templates(spark):
    rng = random.Random(1)
    parts = ["$", "12", "7", " ", "\n", "million", "Rupees", "é", "x", ".", "–", "٣", "#", "@"]
    rows = [(rng.choice("ab"), "".join(rng.choice(parts) for _ in range(rng.randint(0, 5)))) for _ in range(300)]
    holding, sizes = Counter((f, w) for f, t in rows for w in set(re.findall(r"[^\W\d_]+", t))), Counter(f for f, _ in rows)
    expected = defaultdict(list)
    for field, text in rows:
        shape = re.sub(r"[^\W\d_]+", lambda m: m.group() if holding[field, m.group()] * 100 >= 5 * sizes[field] else "@",
                       re.sub("[0-9]+", "#", text))
        expected[field, shape].append(text)
    got = discovery.text_templates(spark.createDataFrame(rows, "field string, text string"), 5).collect()
    assert {(r.field, r.template): (r.texts, r.example) for r in got} == {k: (len(v), min(v)) for k, v in expected.items()}
