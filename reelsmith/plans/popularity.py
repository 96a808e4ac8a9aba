"""Which low-budget films are likely to become popular?

The film table with rating counts is turned into one feature row per film.
A film counts as a *hit* when its number of high ratings (4.0 and up) is
above the 75th percentile over all films (strictly, so ties at the line are not hits). A logistic regression (Spark ML, trained on the
executors) learns hits from what is known when a film is released (votes and
popularity scores come later and are left out) over every film with a known budget; one film in five, chosen by a hash of its ids, is
held out to measure accuracy. The result scores every low-budget film: a known
budget no larger than the median known budget.

The per-film feature table (one row per film) is persisted for the several
passes that fitting and scoring make over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HIGH_RATING_COLUMNS = ("rating_4_0", "rating_4_5", "rating_5_0")
HIT_QUANTILE = 0.75
LOW_BUDGET_QUANTILE = 0.5
HOLDOUT_BUCKETS = 5

FEATURES = (
    "log_budget", "runtime", "release_year", "release_month", "genre_count", "in_collection", "english", "star_count", "writer_count",
)


@dataclass(frozen=True)
class HitModel:
    scores: DataFrame
    holdout_auc: float | None


def features(films: DataFrame) -> DataFrame:
    """One feature row per film row, with ``high_ratings`` and the hit label inputs."""
    rating_columns = [c for c in films.columns if c.startswith("rating_")]
    high = sum((F.col(c) for c in HIGH_RATING_COLUMNS if c in rating_columns), F.lit(0))
    total = sum((F.col(c) for c in rating_columns), F.lit(0))
    return films.select(
        "imdb_id", "kaggle_id", "title", "budget",
        high.cast("bigint").alias("high_ratings"),
        total.cast("bigint").alias("ratings"),
        F.log1p(F.greatest(F.col("budget"), F.lit(0.0))).alias("log_budget"),
        F.coalesce("runtime", F.lit(0.0)).alias("runtime"),
        F.coalesce(F.year("release_date"), F.lit(0)).cast("double").alias("release_year"),
        F.coalesce(F.month("release_date"), F.lit(0)).cast("double").alias("release_month"),
        F.coalesce(F.regexp_count(F.col("genres"), F.lit("'name'")), F.lit(0)).cast("double").alias("genre_count"),
        F.coalesce(F.regexp_extract_all("genres", F.lit(r"'name': '([^']+)'"), F.lit(1)), F.array().cast("array<string>")).alias("genre_names"),
        F.col("belongs_to_collection").isNotNull().cast("double").alias("in_collection"),
        (F.col("original_language") == "en").cast("double").alias("english"),
        F.coalesce(F.size("starring"), F.lit(0)).cast("double").alias("star_count"),
        F.coalesce(F.size("writers"), F.lit(0)).cast("double").alias("writer_count"),
    ).fillna(0.0, subset=["english"])


def common_genres(rows: DataFrame, percent: float = 1.0) -> list[str]:
    """Genres of at least ``percent`` percent of the films; a film has a handful, so there are at most some hundreds."""
    named = rows.select(F.explode(F.array_distinct("genre_names")).alias("genre")).groupBy("genre").count()
    return [r["genre"] for r in named.filter(F.col("count") * 100 >= percent * rows.count()).orderBy("genre").collect()]


def label_and_split(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``hit`` (high ratings above the 75th percentile), ``low_budget`` and ``holdout``."""
    lines = rows.select(
        F.percentile_approx("high_ratings", HIT_QUANTILE, 10000).alias("hit_line"),
        F.percentile_approx(F.when(F.col("budget") > 0, F.col("budget")), LOW_BUDGET_QUANTILE, 10000).alias("budget_line"),
    ).first()
    hit_line = F.lit(lines["hit_line"]).cast("bigint")
    budget_line = F.lit(lines["budget_line"]).cast("double")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "imdb_id", "kaggle_id"), F.lit(HOLDOUT_BUCKETS))
    return rows.select(
        "*",
        (F.col("high_ratings") > hit_line).cast("double").alias("hit"),
        ((F.col("budget") > 0) & (F.col("budget") <= budget_line)).alias("low_budget"),
        (bucket == 0).alias("holdout"),
    )


def fit_and_score(films: DataFrame, seed: int = 7, max_iter: int = 50) -> HitModel:
    """Train on films with a known budget, report held-out AUC, score low-budget films.

    Logistic regression standardises the features while training; scoring then
    applies the fitted weights as ordinary column arithmetic, so it runs inside
    whole-stage code generation with no model object shipped to the executors.
    """
    rows = label_and_split(features(films), seed).persist(StorageLevel.MEMORY_AND_DISK)
    genres = common_genres(rows)
    inputs = [*FEATURES, *[f"genre_{i}" for i in range(len(genres))]]
    known = rows.filter(F.col("budget") > 0).select("*", *[
        F.array_contains("genre_names", name).cast("double").alias(f"genre_{i}") for i, name in enumerate(genres)])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    regression = LogisticRegression(featuresCol="features", labelCol="hit", maxIter=max_iter, regParam=0.01)
    training = known.filter(~F.col("holdout"))
    margin = F.lit(0.0)
    if not training.isEmpty():  # without films there is nothing to learn or to score
        model = regression.fit(assembler.transform(training))
        margin = F.lit(float(model.intercept))
        for weight, name in zip(model.coefficients.toArray(), inputs):
            margin = margin + F.lit(float(weight)) * F.col(name)
    scored = known.withColumn("hit_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    held = scored.filter("holdout").select("hit_probability", "hit")
    auc = None
    if held.select("hit").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="hit_probability", labelCol="hit").evaluate(held)
    result = scored.filter("low_budget").select(
        "imdb_id", "kaggle_id", "title", "budget", "ratings", "high_ratings",
        F.col("hit").cast("boolean").alias("hit"),
        "hit_probability",
        (F.col("hit_probability") > 0.5).alias("predicted_hit"),
        "holdout",
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
    return HitModel(result, auc)
