"""The hit model learns a planted signal on held-out films (all rows made up for the test)."""

from pyspark.sql import functions as F

from reelsmith.plans import film_rules as rules
from reelsmith.plans import popularity, queries


def _films(spark, n=400):
    rows = []
    for i in range(n):
        strong = i % 4 == 0
        budget = float(1_000_000 + (i * 7919) % 50_000_000)
        counts = [0] * len(rules.RATING_VALUES)
        counts[-1] = 50 if strong else 1
        rows.append((f"tt{i:07d}", i, f"Film {i}", budget, 150.0 if strong else 90.0, 6.0, *counts))
    columns = ["imdb_id", "kaggle_id", "title", "budget", "runtime", "vote_average"]
    names = columns + ["rating_" + repr(v).replace(".", "_") for v in rules.RATING_VALUES]
    df = spark.createDataFrame(rows, names)
    extra = {
        "release_date": F.lit(None).cast("date"), "vote_count": F.lit(10).cast("bigint"),
        "popularity": F.lit(1.0), "genres": F.lit("[]"), "belongs_to_collection": F.lit(None).cast("string"),
        "original_language": F.lit("en"), "starring": F.array(F.lit("x")), "writers": F.lit(None).cast("array<string>"),
    }
    return df.withColumns(extra)


def test_planted_signal_is_learned_on_held_out_films(spark):
    model = popularity.fit_and_score(_films(spark))
    assert model.holdout_auc is not None and model.holdout_auc > 0.95
    scores = model.scores.collect()
    assert scores and all(r.budget <= 26_000_000 for r in scores)
    held = [r for r in scores if r.holdout]
    accuracy = sum(r.predicted_hit == r.hit for r in held) / len(held)
    assert accuracy > 0.9


def test_every_low_budget_film_is_scored(spark):
    films = _films(spark)
    scored = popularity.fit_and_score(films).scores
    line = films.select(F.percentile_approx("budget", 0.5, 10000)).first()[0]
    assert scored.count() == films.filter(F.col("budget") <= line).count()


def test_viewer_ratings_can_be_predicted(spark, data_root):
    (row,) = queries.low_budget_hit_model(spark, f"{data_root}/sf0.01").select("holdout_auc").distinct().collect()
    assert row.holdout_auc > 0.65  # chance is 0.5
