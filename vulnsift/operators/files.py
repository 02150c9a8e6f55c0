"""Staged files: current versions, scannable selection, decoding and per-repository facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsift.catalog import UNSCANNABLE
from vulnsift.functions import text

RECORD_COLUMNS = ["file_id", "target_id", "commit_sha", "root", "content", "size_bytes",
                  "read_error", "staged_at"]


def current_file_versions(log: DataFrame) -> DataFrame:
    """One live record per (repo_url, abs_path) from a staging log.

    The record with the greatest ``staged_at`` wins, ties to the greater ``file_id``, so the
    delivery order of late or repeated records does not matter. ``n_versions`` counts
    distinct ``file_id`` values per path. One aggregate keyed by path, with map-side partial
    aggregation, so a hot repository spreads over its many paths. Each column is picked on its
    own: a job that only needs names neither reads nor shuffles file contents.
    """
    order = F.struct("staged_at", "file_id")
    return log.groupBy("repo_url", "abs_path").agg(
        *(F.max_by(c, order).alias(c) for c in RECORD_COLUMNS),
        F.count_distinct("file_id").alias("n_versions"))


def version_rank(staged_at: str = "staged_at", file_id: str = "file_id") -> F.Column:
    """(staged_at, file_id) packed into one exact decimal that orders like the pair.

    A single fixed-width value lets ``max`` run as a hash aggregate instead of a sort-based
    one: microseconds times 10^20 plus the file id shifted to be non-negative.
    """
    micros = F.unix_micros(F.col(staged_at)).cast("decimal(38,0)")
    shifted = F.col(file_id).cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(str(10 ** 20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over the cluster's cores when the input has fewer splits than cores.

    Large inputs already arrive in many splits and are left alone, so the bytes are not
    shuffled; a small input in one file would otherwise be scored by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def current_version_keys(log: DataFrame) -> DataFrame:
    """Per (repo_url, abs_path): the rank of the current record, from narrow columns only."""
    return (log.select("repo_url", "abs_path", version_rank().alias("_rank"))
            .groupBy("repo_url", "abs_path").agg(F.max("_rank").alias("_rank")))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Keep the current row per (repo_url, abs_path) of already-narrow rows (copies collapse)."""
    cols = [c for c in rows.columns if c not in ("repo_url", "abs_path")]
    record = F.struct(*[F.col(c) for c in cols])
    return (rows.groupBy("repo_url", "abs_path").agg(F.max_by(record, version_rank()).alias("_r"))
            .select("repo_url", "abs_path", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def is_python_path(abs_path) -> F.Column:
    """The scanner reads names ending in ``.py`` exactly (case-sensitive)."""
    return F.col(abs_path).endswith(".py") if isinstance(abs_path, str) else abs_path.endswith(".py")


def scannable_files(current: DataFrame) -> DataFrame:
    """Current files the scanner reads, with the repository-relative ``file`` name."""
    return (current.filter(is_python_path("abs_path"))
            .withColumn("file", text.relative_path("abs_path", "root")))


def is_readable() -> F.Column:
    """``readable``: whether a staged record has content, which an empty file has too."""
    return F.col("content").isNotNull().alias("readable")


def with_file_status(files: DataFrame) -> DataFrame:
    """``status`` 'error' for unreadable files (null content), else 'ok'; ``error`` the reason."""
    unreadable = F.col("content").isNull()
    return (files.withColumn("status", F.when(unreadable, "error").otherwise("ok"))
            .withColumn("error", F.when(unreadable, F.col("read_error"))))


def with_clean_code(files: DataFrame) -> DataFrame:
    """Decode readable files and clean them to the one-line snippet the model sees."""
    return (files.withColumn("code", text.decode_source("content"))
            .withColumn("code_snippet", text.clean_code("code")))


def mark_unscannable(files: DataFrame) -> DataFrame:
    """'unscannable' with the sentinel verdict when the snippet is empty, else 'scored'."""
    empty = F.col("code_snippet") == ""
    return (files.withColumn("status", F.when(empty, "unscannable").otherwise("scored"))
            .withColumn("verdict", F.when(empty, F.lit(UNSCANNABLE)))
            .withColumn("confidence", F.when(empty, F.lit(0.0))))


def scan_coverage(current: DataFrame) -> DataFrame:
    """Per repository: files, Python files, skipped, unreadable, empty and readable bytes."""
    py = is_python_path("abs_path")
    readable_py = py & F.col("readable")
    return (current.groupBy("repo_url").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(py).alias("n_py"),
        F.count_if(py & ~F.col("readable")).alias("n_unreadable"),
        F.count_if(py & (F.col("size_bytes") == 0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(readable_py, F.col("size_bytes"))), F.lit(0)).cast("bigint")
        .alias("py_bytes"))
        .select("repo_url", "n_files", "n_py", (F.col("n_files") - F.col("n_py")).alias("n_skipped"),
                "n_unreadable", "n_empty", "py_bytes"))


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Contents held by at least two files: SHA-256, size, file and repository counts.

    ``files`` has the digest as ``content_hash``, so no content is shuffled; the distinct
    repository count is planned as a two-level aggregate, so a very common content does
    not pile up in one task.
    """
    return (files.groupBy("content_hash")
            .agg(F.max("size_bytes").alias("size_bytes"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.count_distinct("repo_url").alias("n_repos"))
            .filter(F.col("n_files") >= 2))
