"""How many tokens a collection holds, and how many are left at any context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.bpe import encode_texts
from reelsmith.llm.running_totals import with_running_totals


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per document length, answering every question on totals at that limit.

    ``counts`` has ``n_tokens`` per document; a null counts as 0. Columns:
    n_tokens; documents of just this length; shorter_documents; longer_documents;
    tokens_to_limit (tokens of documents up to this length); truncated_tokens (tokens
    left when every document is cut at this length); quantile (share of documents up
    to this length). No rows in give no rows out.
    """
    lengths = counts.groupBy(F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("documents")).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    summed = with_running_totals(lengths, ["n_tokens"], {"documents": "shorter_documents", "tokens": "shorter_tokens"})
    up_to = F.col("shorter_documents") + F.col("documents")
    longer = F.col("shorter_documents_all") - up_to
    return summed.select(
        "n_tokens", "documents", "shorter_documents", longer.alias("longer_documents"),
        (F.col("shorter_tokens") + F.col("tokens")).alias("tokens_to_limit"),
        (F.col("shorter_tokens") + F.col("tokens") + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (up_to / F.col("shorter_documents_all")).alias("quantile"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of the encoded lengths of all documents in ``folder``."""
    return length_histogram(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")).select("n_tokens"))
