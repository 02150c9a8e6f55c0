"""Streams resume from their checkpoints and end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from vulnsift.plans import requests as batch
from vulnsift.plans.scanning import current_file_versions
from vulnsift.sources.tables import SCHEMAS, read_table
from vulnsift.streaming import requests as streams
from vulnsift.streaming.sinks import read_committed
from vulnsift.streaming.staging import stream_staged_file_ingest


def _landing(spark, base, folder, n_parts):
    """Split the request log by arrival time into parquet files, the way a landing zone fills."""
    rows = read_table(spark, base, "scan_requests").withColumn(
        "_part", F.ntile(n_parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "request_id")))
    parts = []
    for i in range(1, n_parts + 1):
        path = f"{folder}/part{i}"
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def test_validation_stream_resumes_without_duplicates(spark, sf0001, scratch):
    parts = _landing(spark, sf0001, f"{scratch}/parts", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out = f"{scratch}/out"

    def source():
        return (spark.readStream.schema(SCHEMAS["scan_requests"]).option("maxFilesPerTrigger", 1)
                .parquet(landing))

    for i, p in enumerate(parts):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, f"b{i}-{name}"))
        streams.run_request_validation(spark, source(), out)
    queue = read_committed(spark, f"{out}/scan_queue", streams.VALIDATED_SCHEMA)
    quarantine = read_committed(spark, f"{out}/quarantine", streams.VALIDATED_SCHEMA)
    got = queue.unionByName(quarantine)
    assert got.count() == got.select("request_id").distinct().count()
    expect = batch.validate_requests(spark, sf0001)
    a = sorted(tuple(r) for r in got.select("request_id", "status", "reject_reason").collect())
    b = sorted(tuple(r) for r in expect.select("request_id", "status", "reject_reason").collect())
    assert a == b


def test_volume_stream_equals_batch_counts(spark, sf0001, scratch):
    got = streams.request_volume_per_minute(spark, sf0001, out_dir=f"{scratch}/vol")
    v = batch.validate(batch.parse(batch.unique_requests(spark, sf0001)))
    expect = (v.groupBy("endpoint", F.date_trunc("minute", "received_at").alias("minute"))
              .agg(F.count(F.lit(1)), F.count_if(F.col("status") == "rejected")))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expect.collect())


def test_snippet_stream_equals_batch(spark, sf0001, scratch):
    got = streams.stream_snippet_scans(spark, sf0001, out_dir=f"{scratch}/snip")
    expect = batch.scan_snippet_requests(spark, sf0001)
    norm = lambda df: sorted((r[0], r[1], r[2], r[3], r[4], str(r[5])) for r in df.collect())
    assert norm(got) == norm(expect)


def test_a_request_counts_once_however_late(spark, scratch):
    """Made-up requests: one comes days late, and then again after the stream was stopped."""
    minute = "2026-03-{:02d} 10:00:30"
    batches = [[(1, 20), (2, 20)], [(3, 1), (1, 20)], [(3, 1), (4, 1), (2, 20)], [(3, 1)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(n, "/api/scan/code", "{}", None, minute.format(day)) for n, day in rows],
                                   "request_id bigint, endpoint string, body string, client_sent_at timestamp, at string")
        df.withColumn("received_at", F.to_timestamp("at")).drop("at").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(SCHEMAS["scan_requests"]).parquet(f"{scratch}/in")
        table = streams.run_request_volume(spark, source, f"{scratch}/out")
    got = streams._latest_by_key(read_committed(spark, table, streams.VOLUME_SCHEMA), ["endpoint", "minute"])
    assert sorted((r["minute"].day, r["n_requests"], r["n_rejected"]) for r in got.collect()) == [(1, 2, 2), (20, 2, 2)]


def test_staging_stream_equals_the_batch_table(spark, sf0001, scratch):
    got = stream_staged_file_ingest(spark, sf0001, f"{scratch}/out")
    expect = current_file_versions(spark, sf0001, f"{scratch}/table").select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expect.collect()))
