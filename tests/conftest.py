import os

import pytest

from reelsmith.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="reelsmith-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "6g", "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def column_values(spark, values, expression, schema="text string"):
    """Evaluate ``expression`` (a function of the column) over one-column rows built here."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], schema)
    name = df.columns[0]
    rows = df.select(expression(F.col(name)).alias("out")).collect()
    return [row["out"] for row in rows]
