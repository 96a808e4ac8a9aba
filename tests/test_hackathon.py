"""What a hackathon release tells its teams, over made-up films and ratings."""

import hashlib

from reelsmith.plans import hackathon
from reelsmith.sources.tables import RATINGS_SCHEMA


def test_release_holds_back_answers_and_viewers(spark, tmp_path):
    movies = spark.createDataFrame(
        [("tt0000001", 1), ("tt0000001", 2), ("tt0000001", 2), ("tt0000005", 3), ("tt0000010", 4), ("tt0000012", None)],
        "imdb_id string, kaggle_id bigint")
    rows = [
        (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 2, 1.0, 11), (2, 2, 4.0, 99), (2, 2, 5.0, 100), (3, 1, 3.0, 200),
        (1, 3, 2.0, 100), (4, 3, 2.0, 150), (4, 3, 3.0, 160), (None, 3, 5.0, 20), (5, 3, None, 20), (6, 9, 5.0, 20),
    ]
    release = hackathon.write_release(movies, spark.createDataFrame(rows, RATINGS_SCHEMA), 100, str(tmp_path / "release"))
    full = {
        ("tt0000001", 2, 3.0, 2, False), ("tt0000005", 0, None, 2, True), ("tt0000010", 0, None, 0, True), ("tt0000012", 0, None, 0, False),
    }
    assert {tuple(r) for r in hackathon.read_release(spark, release).collect()} == full
    assert {tuple(r) for r in spark.read.parquet(release.films).collect()} == {
        (film, known, mean, None if hidden else later, hidden) for film, known, mean, later, hidden in full}
    assert {tuple(r) for r in spark.read.parquet(release.answers).collect()} == {("tt0000005", 2), ("tt0000010", 0)}
    given = spark.read.parquet(release.ratings).collect()
    early = [r for r in rows if r[3] < 100]
    assert sorted((r.movieId, r.timestamp, str(r.rating)) for r in given) == sorted((r[1], r[3], str(r[2])) for r in early)
    names = {r.userId for r in given}
    assert None in names and len(names) == len({r[0] for r in early})
    assert not names & {hashlib.sha256(str(i).encode()).hexdigest() for i in range(10)}


def test_pseudonyms_differ_between_releases(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 10)], RATINGS_SCHEMA)
    assert hackathon.with_pseudonyms(ratings).first().userId != hackathon.with_pseudonyms(ratings).first().userId
