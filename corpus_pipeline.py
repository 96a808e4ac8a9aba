"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus's other tables, and
returns the documents it keeps, with the columns of ``docs``; the last one returns
token ids. A document without an id passes no stage, as later ones couldn't tell it from others; of
repeated rows with one id, the near-duplicate stage keeps a single one. Between stages the rows are written to shared storage and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.bpe import encode_texts
from reelsmith.llm.decontamination import benchmark_hits, is_contaminated
from reelsmith.llm.near_dedup import near_duplicate_groups
from reelsmith.llm.quality import fit_quality, keep_good_documents
from reelsmith.llm.suffix_dedup import remove_repeated_bytes
from reelsmith.session import stored


def with_ids(docs: DataFrame) -> DataFrame:
    """The documents that have an id."""
    return docs.filter("doc_id IS NOT NULL")


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated on the corpus's labels."""
    docs = with_ids(docs)
    return keep_good_documents(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    docs = with_ids(docs)
    kept = docs.join(near_duplicate_groups(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of a text that an earlier one already holds; every document stays.

    Characters that a cut runs through go as a whole. ``n_chars`` is counted anew.
    """
    docs = with_ids(docs)
    left = remove_repeated_bytes(docs, as_text=True).select("doc_id", F.col("kept").alias("text")).dropDuplicates(["doc_id"])
    return docs.drop("text", "n_chars").join(left, "doc_id").withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark text."""
    docs = with_ids(docs)
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(hits.filter(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode_texts(with_ids(docs), decoded=True)


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
