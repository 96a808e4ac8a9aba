"""Similar films against a plain comparison of all pairs, over made-up ratings."""

import random

import pytest

from reelsmith.plans import similar_films
from reelsmith.sources.tables import RATINGS_SCHEMA


def plain(rows, films=10):
    fans = {}
    for user, film, rating, _ in rows:
        if user is not None and rating is not None and rating >= 4.0:
            fans.setdefault(film, set()).add(user)
    out = set()
    for film, own in fans.items():
        found = []
        for other, theirs in fans.items():
            shared = len(own & theirs)
            if other != film and shared >= 2:
                found.append((-shared / len(own | theirs), -shared, other))
        out |= {(film, place, other, -shared, -similarity) for place, (similarity, shared, other) in enumerate(sorted(found)[:films], 1)}
    return out


@pytest.mark.parametrize(("block", "part"), [(1500, 50_000_000), (7, 200)])
def test_lists_match_comparison_of_all_pairs(spark, monkeypatch, block, part):
    monkeypatch.setattr(similar_films, "BLOCK_FILMS", block)
    monkeypatch.setattr(similar_films, "SLICE_LIKES", part)
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(40)]), int(rng.paretovariate(0.6)) % 50, rng.choice([None, 3.5, 4.0, 5.0]), rng.randrange(3))
            for _ in range(1500)]
    rows += [(99, film, 5.0, 0) for film in range(60)] + rows[:50]  # someone who likes everything, and repeated rows
    got = similar_films.most_similar(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert {tuple(r) for r in got.collect()} == plain(rows)


def test_few_likes_among_many_films_need_no_tiles(spark, monkeypatch):
    def no_tiles(batches):
        raise AssertionError("counted in tiles")

    monkeypatch.setattr(similar_films, "_count_tiles", no_tiles)
    monkeypatch.setattr(similar_films, "TASK_PAIRS", 500)
    rng = random.Random(5)
    rows = [(user, rng.choice([film, film + 1, rng.randrange(12)]), rng.choice([3.0, 4.0, 5.0]), 0)
            for user in range(900) for film in rng.choices(range(0, 9000, 5), k=4)]
    got = similar_films.most_similar(spark.createDataFrame(rows + rows[:50], RATINGS_SCHEMA))
    expected = plain(rows)
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_no_likes(spark):
    rows = spark.createDataFrame([(1, 1, 3.0, 0), (None, 2, 5.0, 0)], RATINGS_SCHEMA)
    assert similar_films.most_similar(rows).count() == 0
