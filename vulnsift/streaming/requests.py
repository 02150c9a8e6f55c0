"""Streaming validation, snippet scanning and per-minute volumes over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.operators import model as forest
from vulnsift.plans import requests as batch_requests
from vulnsift.plans import training
from vulnsift.sources.tables import read_table, stream_table
from vulnsift.streaming.sinks import append_batch, read_committed

VALIDATED_SCHEMA = ("request_id BIGINT, endpoint STRING, status STRING, reject_reason STRING, "
                    "code STRING, url STRING")
ANSWER_SCHEMA = ("request_id BIGINT, status STRING, reject_reason STRING, target STRING, "
                 "files_scanned BIGINT, vulnerabilities ARRAY<STRUCT<file: STRING, "
                 "vulnerability: STRING, confidence: DOUBLE>>")
VOLUME_SCHEMA = "endpoint STRING, minute TIMESTAMP, n_requests BIGINT, n_rejected BIGINT"


#: Keeps the state of streams on disk, since it holds the id of every request so far.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Drop redelivered requests, whenever they come: ids stay in the stream's state for good."""
    return stream.dropDuplicates(["request_id"])


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Work through all that has arrived; a stream keeps the state store that it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def _latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys and c != "_batch_id"]
    rec = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(rec, F.col("_batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def run_request_validation(spark: SparkSession, source: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate the request stream: accepted rows to the scan queue, rejects to quarantine."""
    queue, quarantine = f"{out_dir}/scan_queue", f"{out_dir}/quarantine"
    validated = batch_requests.validate(batch_requests.parse(first_deliveries(source))).select(
        "request_id", "endpoint", "status", "reject_reason", "code", "url")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(batch.filter(F.col("status") == "accepted"), queue, batch_id)
        append_batch(batch.filter(F.col("status") == "rejected"), quarantine, batch_id)
        batch.unpersist()

    _run(spark, validated.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return queue, quarantine


def stream_request_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated requests after consuming the whole request log as a stream."""
    out = out_dir or workspace.fresh_path(spark, "streams/request_validation")
    queue, quarantine = run_request_validation(spark, stream_table(spark, base_dir, "scan_requests"), out)
    both = read_committed(spark, queue, VALIDATED_SCHEMA).unionByName(
        read_committed(spark, quarantine, VALIDATED_SCHEMA))
    return _latest_by_key(both, ["request_id"])


def run_snippet_scans(spark: SparkSession, source: DataFrame, model_path: str, classes: DataFrame,
                      out_dir: str) -> str:
    """Answer pasted-code requests continuously; answers are appended to ``answers``."""
    model = forest.load_model(model_path)
    answers_dir = f"{out_dir}/answers"
    code = first_deliveries(batch_requests.code_requests(source))
    answered = batch_requests.answer_snippets(
        batch_requests.validate(batch_requests.parse(code)), model, classes)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, answers_dir, batch_id)

    _run(spark, answered.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return answers_dir


def stream_snippet_scans(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.fresh_path(spark, "streams/snippet_scans")
    answers = run_snippet_scans(spark, stream_table(spark, base_dir, "scan_requests"),
                                training.saved_model_path(spark, base_dir),
                                read_table(spark, base_dir, "vuln_classes"), out)
    return _latest_by_key(read_committed(spark, answers, ANSWER_SCHEMA), ["request_id"])


def run_request_volume(spark: SparkSession, source: DataFrame, out_dir: str) -> str:
    """Requests and rejections per endpoint and arrival minute, updated every micro-batch.

    Each batch appends the minutes it changed, however long ago they were; a minute's newest row
    is its count so far.
    """
    table = f"{out_dir}/volume"
    v = batch_requests.validate(batch_requests.parse(first_deliveries(source)))
    counts = (v.groupBy("endpoint", F.window("received_at", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_requests"),
                   F.count_if(F.col("status") == "rejected").alias("n_rejected"))
              .select("endpoint", F.col("w.start").alias("minute"), "n_requests", "n_rejected"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)

    _run(spark, counts.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/_checkpoint")
    return table


def request_volume_per_minute(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.fresh_path(spark, "streams/request_volume")
    table = run_request_volume(spark, stream_table(spark, base_dir, "scan_requests"), out)
    return _latest_by_key(read_committed(spark, table, VOLUME_SCHEMA), ["endpoint", "minute"])
