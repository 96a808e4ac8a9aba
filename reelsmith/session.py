"""Spark session settings the library relies on.

Two settings change results and are applied to any session handed to the
library (``prepare_session``):

* ``spark.sql.session.timeZone=UTC`` -- epoch seconds become UTC wall-clock times.
* ``spark.sql.variant.allowDuplicateKeys=true`` -- a JSON object that repeats a key
  keeps the last occurrence instead of failing the parse.

The rest are performance defaults for ``build_session``: adaptive execution with
skew-join splitting and partition coalescing (with a small minimum partition,
as the per-row work is CPU-bound), and no web UI.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PERFORMANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Parsing text and JSON is CPU-bound per row, so small shuffles keep
    # more, smaller partitions instead of being merged into a few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per film and rating value) lives off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the result-affecting settings to an existing session and return it."""
    for key, value in RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "reelsmith",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in {**RESULT_SETTINGS, **PERFORMANCE_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return prepare_session(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df):
    """Materialise ``df`` once for several later passes.

    With a checkpoint folder configured this is a reliable checkpoint, which
    survives the loss of executors. Without one the rows are persisted to
    memory and disk; lost blocks are then recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for working tables that a job writes and reads back.

    It lies under the shared checkpoint folder. Without one, a local session uses its
    warehouse folder; on a cluster that could be a disk only one machine sees, so the
    call fails and names the setting to make.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share, or name a target")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/reelsmith-{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later passes read the files instead of computing the rows again, also after
    an executor is lost.
    """
    path = scratch_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
