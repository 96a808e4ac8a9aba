"""Readers for the raw file formats the film data arrives in.

* A headed CSV catalogue whose quoted fields may hold newlines and doubled quotes.
* A headed numeric CSV ratings log.

Ragged JSON records have a reader of their own in ``reelsmith.sources.json_records``.
Each returns the same columns as the Parquet tables in ``reelsmith.sources.tables``,
so the rest of the library does not care which format the data came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.session import prepare_session
from reelsmith.sources.tables import CATALOGUE_SCHEMA, RATINGS_SCHEMA, CATALOGUE_TEXT_COLUMNS


# Fields that mean a missing value, compared as a whole.
NULL_MARKS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "n/a", "nan", "null",
)


def read_catalogue_csv(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the catalogue CSV with every field as text, as in ``film_metadata``.

    Quoted fields may span lines and escape quotes by doubling them, so each
    file is parsed whole by one task. ``NULL_MARKS`` read as null, quoted or not. A line
    whose number of fields differs from the header's fails the read. ``line_no`` is the
    file's first column when ``numbered``, else a unique id increasing with line order
    within each file.
    """
    prepare_session(spark)
    text_schema = CATALOGUE_SCHEMA if numbered else CATALOGUE_SCHEMA[1:]
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # all fields are read, so that every line is checked
        .csv(path)
    )
    line_no = F.col("line_no") if numbered else F.monotonically_increasing_id().alias("line_no")
    return raw.select(line_no, *[F.when(~F.col(name).isin(*NULL_MARKS), F.col(name)).alias(name) for name in CATALOGUE_TEXT_COLUMNS])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the numeric ratings CSV; splittable, one task per file split."""
    prepare_session(spark)
    return spark.read.schema(RATINGS_SCHEMA).option("header", True).csv(path)
