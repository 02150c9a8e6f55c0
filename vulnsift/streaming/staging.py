"""Applying the staging log as a stream to the current-files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.sources import keyed_table
from vulnsift.sources.tables import stream_table

TABLE_COLUMNS = ["repo_url", "abs_path", "file_id", "staged_at", "size_bytes", "read_error"]


def run_staged_file_ingest(spark: SparkSession, source: DataFrame, out_dir: str) -> str:
    """Upsert every micro-batch of staging records into the current-files table.

    The upsert keeps the record with the greatest (staged_at, file_id) per path and tracks
    distinct file ids, so late, repeated and replayed records leave the table correct.
    """
    table = f"{out_dir}/current_files"

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(spark, table, batch.select(*TABLE_COLUMNS),
                           keys=["repo_url", "abs_path"], order=["staged_at", "file_id"],
                           id_col="file_id", count_col="n_versions")

    (source.select(*TABLE_COLUMNS).writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{out_dir}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return table


def stream_staged_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.fresh_path(spark, "streams/staged_file_ingest")
    table = run_staged_file_ingest(spark, stream_table(spark, base_dir, "source_files"), out)
    current = keyed_table.read(spark, table, count_col="n_versions")
    return current.select(*TABLE_COLUMNS, F.col("n_versions").cast("bigint"))
