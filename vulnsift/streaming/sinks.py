"""Output tables written one committed folder per micro-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.sources import fs


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch to a fresh folder; Spark's ``_SUCCESS`` marks it committed.

    A batch replayed after a failure lands in another folder; readers take one folder of each
    batch, so replays never double-count.
    """
    df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists") \
        .parquet(f"{table_dir}/b{batch_id:012d}_{uuid.uuid4().hex[:8]}")


def read_committed(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """One committed folder of each micro-batch (an empty frame when there are none)."""
    committed = {n.partition("_")[0]: f"{table_dir}/{n}" for n in fs.list_children(spark, table_dir)
                 if n.startswith("b") and fs.exists(spark, f"{table_dir}/{n}/_SUCCESS")}
    folders = list(committed.values())
    full = f"{schema}, _batch_id BIGINT"
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*folders)
