"""Cut a collection into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.running_totals import with_running_totals


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard (from 0) and slot (place in its shard).

    Documents are laid end to end in the order of their ids, and the line is cut at
    equal distances; a document belongs to the shard in which it begins, so shards differ
    by less than the largest document. ``size`` is the text's UTF-8 bytes plus one, for the
    line end that parts documents in a file; a null text has none but that. Rows with
    equal ids follow each other by checksum and size. Other columns are ignored, and
    no rows in give no rows out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("one"))
    placed = with_running_totals(sized, ["doc_id", "text_crc32", "size"], {"size": "begin", "one": "place"})
    placed = placed.withColumn(
        "shard", F.floor(F.col("begin").cast("decimal(38,0)") * shards / F.col("begin_all")).cast("int"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents in ``folder``, balanced by bytes."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
