"""Scanning staged repositories: current files, decoding, cleaning, scoring and results."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.catalog import FINDING_TYPE, SAFE_VERDICT, UNKNOWN_VERDICT, UNSCANNABLE
from vulnsift.functions import rules, text
from vulnsift.operators import files as ops
from vulnsift.operators import model as forest
from vulnsift.plans import training
from vulnsift.sources import keyed_table
from vulnsift.sources.tables import read_table


DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


# ---- scoring core ------------------------------------------------------------------------

def prepare_files(files: DataFrame, content_col: str = "content", decode: bool = True) -> DataFrame:
    """Replace file bytes by ``code_snippet``, the cleaned code; ``readable`` is false without bytes.

    With ``decode`` false the column already holds text and is cleaned as it is.
    """
    readable = F.col(content_col).isNotNull()
    source = text.decode_source(content_col) if decode else F.col(content_col)
    return (files.withColumn("readable", readable)
            .withColumn("code_snippet",
                        F.when(readable, text.clean_code(source)).otherwise(F.lit("")))
            .drop(content_col))


def judge_files(prepared: DataFrame, model: PipelineModel, classes: DataFrame) -> DataFrame:
    """Add ``status``, ``prediction``, ``verdict`` and ``confidence`` to prepared files."""
    scored = forest.predict(model, prepared).drop("probabilities")
    verdicts = classes.select(F.col("label").alias("prediction"), F.col("verdict").alias("_v"))
    status = (F.when(~F.col("readable"), "error")
              .when(F.col("code_snippet") == "", "unscannable").otherwise("scored"))
    out = (scored.join(verdicts, "prediction", "left").withColumn("status", status))
    return (out.withColumn("prediction", F.when(F.col("status") == "scored", F.col("prediction")))
            .withColumn("verdict",
                        F.when(F.col("status") == "scored", F.coalesce("_v", F.lit(UNKNOWN_VERDICT)))
                        .when(F.col("status") == "unscannable", F.lit(UNSCANNABLE)))
            .withColumn("confidence",
                        F.when(F.col("status") == "scored", F.col("confidence"))
                        .when(F.col("status") == "unscannable", F.lit(0.0)))
            .drop("_v"))


def score_files(files: DataFrame, model: PipelineModel, classes: DataFrame,
                content_col: str = "content", decode: bool = True) -> DataFrame:
    """Add ``status``, ``prediction``, ``verdict`` and ``confidence`` to rows of file bytes.

    Unreadable files (null content) get status 'error' and no verdict; files that clean to
    nothing get the unscannable verdict with confidence 0.0 and no prediction; the rest are
    scored by the model. Every row goes through one narrow stage (decode, clean, vectorise,
    predict), and the raw bytes are dropped right after decoding.
    """
    return judge_files(prepare_files(files, content_col, decode), model, classes).drop("readable")


def is_finding(count_unscannable: bool = True) -> F.Column:
    """Every verdict except safe code is a finding; unreadable files never are."""
    cond = F.col("verdict").isNotNull() & (F.col("verdict") != SAFE_VERDICT)
    if not count_unscannable:
        cond = cond & (F.col("verdict") != UNSCANNABLE)
    return cond


def nest_findings(scored: DataFrame, key: str, count_unscannable: bool = True) -> DataFrame:
    """Per key: files scanned and the array of findings ordered by file (never null).

    Findings are collected with partial aggregation; the array of one repository holds only
    its non-safe files, which is the shape of the scan result.
    """
    finding = F.struct(F.col("file"), F.col("verdict").alias("vulnerability"), F.col("confidence"))
    return (scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("files_scanned"),
        F.sort_array(F.collect_list(F.when(is_finding(count_unscannable), finding)))
        .alias("vulnerabilities")))


# ---- current files -----------------------------------------------------------------------

def current_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.current_file_versions(read_table(spark, base_dir, "source_files"))


def scanned_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.scannable_files(current_files(spark, base_dir))


def current_file_versions(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the staging log into the current-files table and return the table.

    The table is keyed by (repo_url, abs_path); re-applying the same log changes nothing.
    ``table_dir`` names a lasting table; without it the log goes to a new one.
    """
    log = read_table(spark, base_dir, "source_files")
    root = table_dir or workspace.fresh_path(spark, "tables/current_files")
    table = keyed_table.upsert(spark, root, log, keys=["repo_url", "abs_path"],
                               order=["staged_at", "file_id"], id_col="file_id",
                               count_col="n_versions")
    return table.select("repo_url", "abs_path", *ops.RECORD_COLUMNS,
                        F.col("n_versions").cast("bigint"))


def filter_scannable_extensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return scanned_files(spark, base_dir).select("file_id", "repo_url", "file")


def relative_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_files(spark, base_dir)
    return cur.select("file_id", "repo_url", text.relative_path("abs_path", "root").alias("file"))


def staged_python(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staged records of files the scanner reads, superseded ones too."""
    return read_table(spark, base_dir, "source_files").filter(ops.is_python_path("abs_path"))


def current_values(log: DataFrame, *values: str | F.Column) -> DataFrame:
    """What each current file of a staging log gives for ``values``.

    Values are worked out where a record is read. Only they cross the network to find each
    path's current record, never file contents.
    """
    return ops.latest_rows(log.select("repo_url", "abs_path", "file_id", "staged_at", *values))


def _current_text(log: DataFrame, code: F.Column, name: str = "code") -> DataFrame:
    """``code`` of each current readable file; it is null where there is no content."""
    return current_values(log, code.alias(name)).filter(F.col(name).isNotNull()).select("file_id", name)


def decode_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current_text(read_table(spark, base_dir, "source_files"), text.decode_source("content"))


def strip_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current_text(staged_python(spark, base_dir), text.strip_comments(text.decode_source("content")))


def strip_triple_quoted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current_text(staged_python(spark, base_dir),
                         text.strip_triple_quoted(text.decode_source("content")))


def flatten_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current_text(staged_python(spark, base_dir), text.flatten_lines(text.decode_source("content")))


def clean_code(spark: SparkSession, base_dir: str) -> DataFrame:
    snippets = _current_text(staged_python(spark, base_dir),
                             text.clean_code(text.decode_source("content")), "code_snippet")
    return snippets.withColumn("is_empty", F.col("code_snippet") == "")


def strict_source_read(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read current files as UTF-8 without repair: text, or the offset where a file breaks.

    The rows are written to ``output_dir`` in one folder for each status, so refused files lie
    apart from text that later jobs may read.
    """
    log = read_table(spark, base_dir, "source_files").withColumn(
        "bad_offset", text.invalid_utf8_offset("content"))
    code = F.when(F.col("bad_offset").isNull(), text.normalize_newlines(F.col("content").cast("string")))
    current = current_values(log, "bad_offset", code.alias("code"))
    status = (F.when(F.col("bad_offset").isNotNull(), "invalid")
              .when(F.col("code").isNull(), "error").otherwise("ok"))
    path = output_dir or workspace.fresh_path(spark, "strict_read")
    (current.select("file_id", "repo_url", status.alias("status"), "code", "bad_offset")
     .write.partitionBy("status").parquet(path))
    schema = "file_id BIGINT, repo_url STRING, status STRING, code STRING, bad_offset BIGINT"
    return spark.read.schema(schema).parquet(path).select("file_id", "repo_url", "status", "code", "bad_offset")


def isolate_file_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    marked = ops.with_file_status(staged_python(spark, base_dir))
    return current_values(marked, "status", "error").select("file_id", "repo_url", "status", "error")


def mark_unscannable_files(spark: SparkSession, base_dir: str) -> DataFrame:
    marked = ops.mark_unscannable(ops.with_clean_code(staged_python(spark, base_dir)))
    current = current_values(marked, "status", "verdict", "confidence", ops.is_readable())
    return current.filter("readable").select("file_id", "repo_url", "status", "verdict", "confidence")


def scan_coverage_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "source_files")
    return ops.scan_coverage(current_values(log, "size_bytes", ops.is_readable()))


def duplicate_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    digest = F.sha2("content", 256).alias("content_hash")
    files = current_values(staged_python(spark, base_dir), "size_bytes", digest)
    return ops.duplicate_contents(files.filter(F.col("content_hash").isNotNull() & (F.col("size_bytes") > 0)))


def unstaged_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions whose target_id never appears in the staging log."""
    staged = read_table(spark, base_dir, "source_files").select("target_id")
    return (read_table(spark, base_dir, "scan_targets")
            .join(staged, "target_id", "left_anti")
            .select("target_id", "repo_url", "submitted_at"))


# ---- scoring jobs ------------------------------------------------------------------------

def model_and_classes(spark: SparkSession, base_dir: str, model_path: str | None = None):
    """The model at ``model_path``, which must exist, or the one kept for this training corpus."""
    model = forest.load_model(model_path or training.saved_model_path(spark, base_dir))
    return model, read_table(spark, base_dir, "vuln_classes")


_SCORED_COLUMNS = ["file_id", "repo_url", "abs_path", "file", "staged_at", "status", "prediction",
                   "verdict", "confidence"]


def _score_log(log: DataFrame, model: PipelineModel, classes: DataFrame, *more: str) -> DataFrame:
    files = ops.spread(log, "file_id").select(
        "file_id", "repo_url", "abs_path", "staged_at", "content", *more,
        text.relative_path("abs_path", "root").alias("file"))
    return score_files(files, model, classes).select(*_SCORED_COLUMNS, *more)


def _scored(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Current Python files with status, prediction, verdict and confidence.

    Scoring is a function of one record, so every staged Python record is scored in the scan
    stage and only the small verdict rows are shuffled to pick each path's current record;
    file contents never cross the network. Superseded records are scored needlessly, which
    costs far less than shuffling their bytes.
    """
    model, classes = model_and_classes(spark, base_dir, model_path)
    log = staged_python(spark, base_dir)
    return ops.latest_rows(_score_log(log, model, classes))


def score_code(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    return _scored(spark, base_dir, model_path).select("file_id", "repo_url", "status", "prediction",
                                           "verdict", "confidence")


def score_file_changes(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every staged version of a Python file with its verdict, and what it changed.

    ``change`` is 'introduced' where a version is vulnerable and the one before is not, 'fixed' in
    the opposite case, 'replaced' when one vulnerability follows another, else 'none'. Versions are
    ordered by staging time, then file_id. All are scored where they are read; only verdicts move.
    """
    model, classes = model_and_classes(spark, base_dir, model_path)
    log = staged_python(spark, base_dir).filter(F.col("content").isNotNull())
    scored = _score_log(log, model, classes, "commit_sha").dropDuplicates(["file_id"])
    order = Window.partitionBy("repo_url", "abs_path").orderBy("staged_at", "file_id")
    rows = scored.withColumns({"previous_file_id": F.lag("file_id").over(order),
                               "previous_verdict": F.lag("verdict").over(order)})

    def vulnerable(verdict: str) -> F.Column:
        return F.coalesce(~F.col(verdict).isin(SAFE_VERDICT, UNSCANNABLE), F.lit(False))

    now, before = vulnerable("verdict"), vulnerable("previous_verdict")
    change = (F.when(now & ~before, "introduced").when(before & ~now, "fixed")
              .when(now & (F.col("verdict") != F.col("previous_verdict")), "replaced").otherwise("none"))
    return rows.select("file_id", "repo_url", "abs_path", "commit_sha", "staged_at", "previous_file_id",
                       "previous_verdict", "verdict", "confidence", change.alias("change"))


def compare_model_verdicts(spark: SparkSession, base_dir: str, current_model: str | None = None,
                           candidate_model: str | None = None) -> DataFrame:
    """Score every current Python file with two saved models and mark where their verdicts differ.

    A path without a model is an error. Without paths, the candidate is fitted on all usable
    samples and the current model on those written before the second quarter of 2026. Files are
    read and cleaned once for both models.
    """
    classes = read_table(spark, base_dir, "vuln_classes")
    current_path = current_model or training.whole_corpus_model_path(spark, base_dir, DEFAULT_CUTOFF)
    candidate_path = candidate_model or training.whole_corpus_model_path(spark, base_dir)
    log = ops.spread(staged_python(spark, base_dir), "file_id")
    judged = prepare_files(log.select("file_id", "repo_url", "abs_path", "staged_at", "content"))
    for name, path in (("current", current_path), ("candidate", candidate_path)):
        judged = judge_files(judged.drop("status"), forest.load_model(path), classes).drop("prediction")
        judged = judged.withColumnsRenamed({"verdict": f"{name}_verdict", "confidence": f"{name}_confidence"})
    verdicts = [f"{name}_{what}" for name in ("current", "candidate") for what in ("verdict", "confidence")]
    changed = ~F.col("current_verdict").eqNullSafe(F.col("candidate_verdict"))
    rows = judged.select("file_id", "repo_url", "abs_path", "staged_at", "status", *verdicts)
    return ops.latest_rows(rows).select("file_id", "repo_url", "status", *verdicts, changed.alias("changed"))


def _repos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_files").select("repo_url").distinct()


def scan_repositories(spark: SparkSession, base_dir: str, count_unscannable: bool = True,
                      model_path: str | None = None) -> DataFrame:
    """One scan result per staged repository: files scanned and findings ordered by file."""
    nested = nest_findings(_scored(spark, base_dir, model_path), "repo_url", count_unscannable)
    empty = F.array().cast(FINDING_TYPE)
    return (_repos(spark, base_dir).join(nested, "repo_url", "left")
            .select(F.col("repo_url").alias("target"),
                    F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"),
                    F.coalesce("vulnerabilities", empty).alias("vulnerabilities")))


def at_risk_repositories(spark: SparkSession, base_dir: str, count_unscannable: bool = True) -> DataFrame:
    """Per staged repository: files scanned, findings, clean files and risk tier.

    Only counts leave the scoring stage, so the hot repository is summed map-side.
    """
    counts = (_scored(spark, base_dir).groupBy("repo_url")
              .agg(F.count(F.lit(1)).alias("files_scanned"),
                   F.count_if(is_finding(count_unscannable)).alias("n_vulnerabilities")))
    joined = _repos(spark, base_dir).join(counts, "repo_url", "left").na.fill(
        0, ["files_scanned", "n_vulnerabilities"])
    return joined.select(
        F.col("repo_url").alias("target"), F.col("files_scanned").cast("bigint"),
        F.col("n_vulnerabilities").cast("bigint"),
        F.greatest(F.col("files_scanned") - F.col("n_vulnerabilities"), F.lit(0)).cast("bigint")
        .alias("clean_files"),
        rules.repository_risk("n_vulnerabilities").alias("risk_level"))


def file_security_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict, two-decimal percentage, risk level and advice for every scanned file."""
    scored = _scored(spark, base_dir)
    advice = read_table(spark, base_dir, "vuln_classes").select(
        F.col("verdict").alias("_verdict"), F.col("recommendation").alias("_rec"))
    with_advice = scored.join(advice, scored["verdict"] == advice["_verdict"], "left")
    return with_advice.select(
        F.col("repo_url").alias("target"), "file", "verdict",
        F.when(F.col("verdict").isNotNull(), rules.percent_text("confidence", 2)).alias("confidence_pct"),
        rules.file_risk("verdict").alias("risk_level"),
        F.when(F.col("verdict") != SAFE_VERDICT, F.col("_rec")).alias("recommendation"))


def rescan_changed_files(spark: SparkSession, base_dir: str,
                         cutoff: dt.datetime = DEFAULT_CUTOFF, table_dir: str | None = None) -> DataFrame:
    """Rescore files restaged on or after ``cutoff`` and merge them into the verdict table.

    A current record staged after the cutoff is itself in the log after the cutoff, so only
    those records are read with their bytes (the staged_at filter reaches the Parquet scan);
    the current-version check uses narrow columns of the whole log. The merge is keyed by
    (repo_url, abs_path) and keeps the newest staging.
    """
    model, classes = model_and_classes(spark, base_dir)
    log = staged_python(spark, base_dir)
    winners = ops.current_version_keys(log)
    recent = (log.filter(F.col("staged_at") >= F.lit(cutoff))
              .withColumn("_rank", ops.version_rank())
              .join(winners, ["repo_url", "abs_path", "_rank"], "left_semi").drop("_rank"))
    scored = ops.latest_rows(_score_log(recent, model, classes)).persist()
    root = table_dir or workspace.state_path(spark, "tables", "file_verdicts", base_dir, scored.columns)
    keyed_table.upsert(spark, root, scored, keys=["repo_url", "abs_path"],
                       order=["staged_at", "file_id"])
    return scored.select("file_id", "repo_url", "staged_at", "status", "verdict", "confidence")


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------------

_CURRENT_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_url, abs_path
                                     ORDER BY staged_at DESC, file_id DESC) AS _rn,
               count(DISTINCT file_id) OVER (PARTITION BY repo_url, abs_path) AS _nv
        FROM source_files) WHERE _rn = 1"""

CURRENT_FILE_VERSIONS_SQL = f"""
SELECT repo_url, abs_path, file_id, target_id, commit_sha, root, content, size_bytes, read_error,
       staged_at::TIMESTAMP AS staged_at, _nv::BIGINT AS n_versions
FROM ({_CURRENT_SQL})"""

RELATIVE_PATHS_SQL = f"""
SELECT file_id, repo_url, ltrim(replace(abs_path, root, ''), '/\\') AS file FROM ({_CURRENT_SQL})"""

FILTER_SCANNABLE_EXTENSIONS_SQL = f"""
SELECT file_id, repo_url, ltrim(replace(abs_path, root, ''), '/\\') AS file
FROM ({_CURRENT_SQL}) WHERE ends_with(abs_path, '.py')"""

ISOLATE_FILE_ERRORS_SQL = f"""
SELECT file_id, repo_url, CASE WHEN content IS NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN content IS NULL THEN read_error END AS error
FROM ({_CURRENT_SQL}) WHERE ends_with(abs_path, '.py')"""

SCAN_COVERAGE_PER_REPO_SQL = f"""
SELECT repo_url, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE ends_with(abs_path, '.py'))::BIGINT AS n_py,
       count(*) FILTER (WHERE NOT ends_with(abs_path, '.py'))::BIGINT AS n_skipped,
       count(*) FILTER (WHERE ends_with(abs_path, '.py') AND content IS NULL)::BIGINT AS n_unreadable,
       count(*) FILTER (WHERE ends_with(abs_path, '.py') AND size_bytes = 0)::BIGINT AS n_empty,
       coalesce(sum(size_bytes) FILTER (WHERE ends_with(abs_path, '.py') AND content IS NOT NULL), 0)::BIGINT AS py_bytes
FROM ({_CURRENT_SQL}) GROUP BY 1"""

DUPLICATE_SOURCE_FILES_SQL = f"""
SELECT sha256(content) AS content_hash, max(size_bytes)::BIGINT AS size_bytes, count(*)::BIGINT AS n_files,
       count(DISTINCT repo_url)::BIGINT AS n_repos
FROM ({_CURRENT_SQL}) WHERE ends_with(abs_path, '.py') AND content IS NOT NULL AND size_bytes > 0
GROUP BY 1 HAVING count(*) >= 2"""

UNSTAGED_SUBMISSIONS_SQL = """
SELECT target_id, repo_url, submitted_at::TIMESTAMP AS submitted_at FROM scan_targets
WHERE target_id NOT IN (SELECT target_id FROM source_files)"""
