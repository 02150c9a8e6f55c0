"""Declared schemas of the scanner's input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnsift.sources import fs

SCHEMAS = {
    "source_files": (
        "file_id BIGINT, target_id BIGINT, repo_url STRING, commit_sha STRING, root STRING, "
        "abs_path STRING, content BINARY, size_bytes BIGINT, read_error STRING, "
        "staged_at TIMESTAMP"),
    "scan_targets": (
        "target_id BIGINT, repo_url STRING, submitted_at TIMESTAMP, channel STRING, "
        "submitted_by STRING"),
    "repo_archives": (
        "archive_id BIGINT, target_id BIGINT, fetched_at TIMESTAMP, http_status INT, "
        "archive BINARY"),
    "scan_requests": (
        "request_id BIGINT, endpoint STRING, body STRING, client_sent_at TIMESTAMP, "
        "received_at TIMESTAMP"),
    "labeled_samples": (
        "sample_id BIGINT, rel_path STRING, code STRING, written_at TIMESTAMP"),
    "scan_results": (
        "result_id BIGINT, target STRING, files_scanned BIGINT, "
        "vulnerabilities ARRAY<STRUCT<file: STRING, vulnerability: STRING, "
        "confidence: DOUBLE>>, scanned_at TIMESTAMP, model_version STRING"),
    "archive_responses": (
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, body BINARY"),
    "request_clients": "request_id BIGINT, account STRING",
    "code_templates": "category_name STRING, template_idx INT, template STRING",
    "vuln_classes": (
        "label INT, category_name STRING, verdict STRING, report_name STRING, "
        "recommendation STRING"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``base_dir`` as a file stream, be it a single file or a folder of files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    path = table_path(base_dir, name)
    if not fs.is_folder(spark, path):
        path, reader = base_dir, reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
