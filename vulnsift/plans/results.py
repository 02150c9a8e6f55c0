"""Analytics over the log of past scan results: summaries, latest scans, findings, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.catalog import (COMMAND_VERDICT, FINDING_TYPE, EVAL_VERDICT, GITHUB_PREFIX, PASTED_TARGET,
                              SAFE_VERDICT, SQL_VERDICT, UNSCANNABLE, XSS_VERDICT)
from vulnsift.functions import rules
from vulnsift.operators.sequences import previous_value
from vulnsift.sources import keyed_table
from vulnsift.sources.tables import read_table

def _empty() -> F.Column:
    return F.array().cast(FINDING_TYPE)


def utc_day(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def unique_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per result_id; redelivered copies are identical and count once."""
    return read_table(spark, base_dir, "scan_results").dropDuplicates(["result_id"])


def _with_totals(scans: DataFrame) -> DataFrame:
    files = F.coalesce("files_scanned", F.lit(0)).cast("bigint")
    n = F.size(F.coalesce("vulnerabilities", _empty())).cast("bigint")
    return (scans.withColumn("_files", files).withColumn("n_vulnerabilities", n)
            .withColumn("clean_files", F.greatest(F.col("_files") - F.col("n_vulnerabilities"), F.lit(0)))
            .withColumn("risk_level", rules.repository_risk("n_vulnerabilities")))


def scan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard tiles per scan: files scanned, findings, clean files and risk tier."""
    return _with_totals(unique_scans(spark, base_dir)).select(
        "result_id", "target", "scanned_at", F.col("_files").alias("files_scanned"),
        "n_vulnerabilities", "clean_files", "risk_level")


def latest_scans(scans: DataFrame) -> DataFrame:
    """Newest scan per repository target (ties to the greater result_id), with scan counts.

    Both aggregates combine map-side, so a target with many scans costs one row per task
    before the shuffle; the distinct count is planned as a two-level aggregate.
    """
    repo_scans = scans.filter(F.col("target") != PASTED_TARGET)
    record = F.struct("result_id", "scanned_at", "files_scanned", "vulnerabilities")
    agg = (repo_scans.groupBy("target")
           .agg(F.max_by(record, F.struct("scanned_at", "result_id")).alias("r"),
                F.count_distinct("result_id").alias("n_scans")))
    return agg.select("target", "r.result_id", "r.scanned_at", "r.files_scanned",
                      "r.vulnerabilities",
                      F.size(F.coalesce("r.vulnerabilities", _empty())).cast("bigint").alias("n_vulnerabilities"),
                      "n_scans")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_scans(read_table(spark, base_dir, "scan_results"))


def latest_scan_per_target(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the newest scan of each target into the latest-result table and return it.

    ``table_dir`` names a lasting table; without it the scans go to a new one.
    """
    scans = read_table(spark, base_dir, "scan_results").filter(F.col("target") != PASTED_TARGET)
    updates = scans.select("target", "result_id", "scanned_at", "files_scanned",
                           F.size(F.coalesce("vulnerabilities", _empty())).cast("bigint").alias("n_vulnerabilities"))
    root = table_dir or workspace.fresh_path(spark, "tables/latest_scans")
    table = keyed_table.upsert(spark, root, updates, keys=["target"],
                               order=["scanned_at", "result_id"], id_col="result_id",
                               count_col="n_scans")
    return table.select("target", "result_id", "scanned_at", "files_scanned", "n_vulnerabilities",
                        F.col("n_scans").cast("bigint"))


def class_mix_per_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest findings of each target counted by class, one column per class.

    Counting happens inside each scan's array, so no further shuffle is needed.
    """
    latest = _latest(spark, base_dir)
    arr = F.coalesce("vulnerabilities", _empty())

    def count_of(pred) -> F.Column:
        return F.size(F.filter(arr, pred)).cast("bigint")

    known = [SQL_VERDICT, COMMAND_VERDICT, EVAL_VERDICT, XSS_VERDICT, UNSCANNABLE]
    return latest.select(
        "target",
        count_of(lambda v: v["vulnerability"] == SQL_VERDICT).alias("n_sql"),
        count_of(lambda v: v["vulnerability"] == COMMAND_VERDICT).alias("n_command"),
        count_of(lambda v: v["vulnerability"] == EVAL_VERDICT).alias("n_eval"),
        count_of(lambda v: v["vulnerability"] == XSS_VERDICT).alias("n_xss"),
        count_of(lambda v: v["vulnerability"] == UNSCANNABLE).alias("n_unscannable"),
        count_of(lambda v: v["vulnerability"].isNull() | ~v["vulnerability"].isin(known)).alias("n_other"))


def findings_by_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest findings per (target, top-level directory): count and highest confidence."""
    latest = _latest(spark, base_dir)
    f = latest.select("target", F.explode("vulnerabilities").alias("v")).filter(
        F.col("v.vulnerability").isNull() | (F.col("v.vulnerability") != SAFE_VERDICT))
    directory = F.when(F.col("v.file").contains("/"), F.substring_index("v.file", "/", 1)).otherwise("")
    return (f.groupBy("target", directory.alias("directory"))
            .agg(F.count(F.lit(1)).alias("n_findings"), F.max("v.confidence").alias("max_confidence")))


def riskiest_targets_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k targets with the most findings in their latest scan (a top-k, not a full sort)."""
    order = [F.desc("n_vulnerabilities"), F.desc_nulls_last("files_scanned"), F.asc("target")]
    top = _latest(spark, base_dir).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "target", "n_vulnerabilities", "files_scanned")


def owner_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest scans of GitHub targets rolled up to their owners."""
    latest = _latest(spark, base_dir).filter(F.col("target").startswith(GITHUB_PREFIX))
    risk = rules.repository_risk("n_vulnerabilities")
    return (latest.withColumn("owner", rules.github_owner("target")).groupBy("owner")
            .agg(F.count(F.lit(1)).alias("n_targets"), F.count_if(risk == "HIGH").alias("n_high"),
                 F.sum("n_vulnerabilities").cast("bigint").alias("n_vulnerabilities")))


def model_version_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scans, findings, findings per scan and unscannable share per model version."""
    scans = unique_scans(spark, base_dir)
    arr = F.coalesce("vulnerabilities", _empty())
    agg = scans.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.sum(F.size(arr)).cast("bigint").alias("n_findings"),
        F.sum(F.size(F.filter(arr, lambda v: v["vulnerability"] == UNSCANNABLE))).alias("_u"))
    return agg.select(
        "model_version", "n_scans", "n_findings",
        (F.col("n_findings") / F.col("n_scans")).alias("findings_per_scan"),
        F.coalesce(F.try_divide(F.col("_u").cast("double"), F.col("n_findings")), F.lit(0.0))
        .alias("unscannable_share"))


def findings(scans: DataFrame, count_unscannable: bool = True, keep_safe: bool = False) -> DataFrame:
    """One row per array element with its position; safe verdicts dropped unless kept."""
    flat = scans.select("result_id", "target", "scanned_at",
                        F.posexplode("vulnerabilities").alias("pos", "v"))
    v = F.col("v.vulnerability")
    keep = F.lit(True) if keep_safe else (v.isNull() | (v != SAFE_VERDICT))
    if not count_unscannable:
        keep = keep & (v.isNull() | (v != UNSCANNABLE))
    return flat.filter(keep).select("result_id", "target", "scanned_at", F.col("pos").cast("int"),
                                    "v.file", "v.vulnerability", "v.confidence")


def flatten_findings(spark: SparkSession, base_dir: str, count_unscannable: bool = True) -> DataFrame:
    return findings(unique_scans(spark, base_dir), count_unscannable).drop("scanned_at")


def _finding_order() -> list:
    return [F.desc_nulls_last("confidence"), F.asc("file"), F.asc("vulnerability"), F.asc("pos")]


def rank_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank each scan's findings by confidence; the window reuses the result_id partitioning."""
    f = findings(unique_scans(spark, base_dir))
    w = Window.partitionBy("result_id").orderBy(*_finding_order())
    return f.select("result_id", "pos", F.row_number().over(w).cast("int").alias("rank"),
                    "file", "vulnerability", "confidence")


def format_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk level, one- and two-decimal percentages and advice for each logged finding."""
    f = findings(unique_scans(spark, base_dir))
    advice = read_table(spark, base_dir, "vuln_classes").select(
        F.col("verdict").alias("_verdict"), F.col("recommendation").alias("_rec"))
    joined = f.join(advice, f["vulnerability"] == advice["_verdict"], "left")
    return joined.select(
        "result_id", "pos",
        F.when(F.col("vulnerability") == SAFE_VERDICT, "Low").otherwise("HIGH").alias("risk_level"),
        rules.percent_text("confidence", 1).alias("pct1"),
        rules.percent_text("confidence", 2).alias("pct2"),
        F.when(F.col("vulnerability") != SAFE_VERDICT, F.col("_rec")).alias("recommendation"))


def confidence_band_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    f = findings(unique_scans(spark, base_dir), count_unscannable=False)
    return (f.groupBy("vulnerability", rules.confidence_band("confidence").alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def findings_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    f = findings(unique_scans(spark, base_dir))
    return (f.groupBy(utc_day("scanned_at").alias("day"), "vulnerability")
            .agg(F.count(F.lit(1)).alias("n_findings"),
                 F.count_distinct("result_id").alias("n_scans")))


def findings_per_owner_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scans and findings of each repository owner by week, which begins on Monday in UTC.

    Findings are counted inside each scan's array, so a week without findings keeps its row.
    """
    scans = unique_scans(spark, base_dir).filter(F.col("target").startswith(GITHUB_PREFIX))
    n = F.size(F.filter(F.coalesce("vulnerabilities", _empty()),
                        lambda v: v["vulnerability"].isNull() | (v["vulnerability"] != SAFE_VERDICT)))
    return (scans.groupBy(rules.github_owner("target").alias("owner"),
                          F.trunc(utc_day("scanned_at"), "week").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_scans"), F.sum(n).alias("n_findings")))


def repository_security_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and risk tier per scan, then its findings ranked by confidence.

    A scan without findings keeps one row whose finding columns are null.
    """
    scans = _with_totals(unique_scans(spark, base_dir))
    flat = scans.select("result_id", "target", F.col("_files").alias("files_scanned"),
                        "n_vulnerabilities", "clean_files", "risk_level",
                        F.posexplode_outer("vulnerabilities").alias("pos", "v"))
    flat = flat.select("*", "v.file", "v.vulnerability", "v.confidence").drop("v")
    w = Window.partitionBy("result_id").orderBy(*_finding_order())
    rank = F.when(F.col("pos").isNotNull(), F.row_number().over(w)).cast("int")
    return flat.select(
        "result_id", "target", "files_scanned", "n_vulnerabilities", "clean_files", "risk_level",
        rank.alias("rank"), "file", "vulnerability",
        F.when(F.col("confidence").isNotNull(), rules.percent_text("confidence", 1)).alias("confidence_pct"))


def risk_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scans whose risk tier differs from the target's previous scan.

    The previous scan is found per (target, day) with a carry-over between days, so a
    target with a large share of all scans is not sorted in one task.
    """
    s = scan_summary(spark, base_dir).filter(F.col("target") != PASTED_TARGET)
    prev = previous_value(s, "target", ["scanned_at", "result_id"], "risk_level",
                          utc_day("scanned_at"), out="previous_risk")
    return (prev.filter(F.col("previous_risk").isNotNull() & (F.col("previous_risk") != F.col("risk_level")))
            .select("target", "result_id", "scanned_at", "previous_risk", "risk_level"))


def export_scan_results_json(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one JSON document per scan in the API's result shape and read them back.

    Each line holds ``target``, ``files_scanned`` (null written as 0) and ``vulnerabilities``
    (null written as []), plus the ``result_id`` it came from; null confidences are written
    as JSON null rather than dropped.
    """
    scans = unique_scans(spark, base_dir)
    docs = scans.select("result_id", "target",
                        F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"),
                        F.coalesce("vulnerabilities", _empty()).alias("vulnerabilities"))
    path = output_dir or workspace.fresh_path(spark, "scan_json")
    docs.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
    back = spark.read.schema(
        "result_id BIGINT, target STRING, files_scanned BIGINT, "
        "vulnerabilities ARRAY<STRUCT<file: STRING, vulnerability: STRING, confidence: DOUBLE>>"
    ).json(path)
    return back.select("result_id", "target", "files_scanned",
                       F.size("vulnerabilities").cast("int").alias("n_findings"))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------------

_SCANS_SQL = "SELECT DISTINCT ON (result_id) * FROM scan_results"
_LATEST_SQL = f"""
    SELECT * EXCLUDE (rn, n) FROM (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY scanned_at DESC, result_id DESC) AS rn,
               count(*) OVER (PARTITION BY target) AS n
        FROM ({_SCANS_SQL}) WHERE target <> 'Pasted Code') WHERE rn = 1"""
_LATEST_COUNTS_SQL = f"""
    SELECT * EXCLUDE (rn, n), coalesce(len(vulnerabilities), 0)::BIGINT AS n_vulnerabilities,
           n::BIGINT AS n_scans FROM (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY scanned_at DESC, result_id DESC) AS rn,
               count(*) OVER (PARTITION BY target) AS n
        FROM ({_SCANS_SQL}) WHERE target <> 'Pasted Code') WHERE rn = 1"""
_FLAT_SQL = f"""
    SELECT result_id, target, scanned_at, (i - 1)::INT AS pos, vulnerabilities[i].file AS file,
           vulnerabilities[i].vulnerability AS vulnerability, vulnerabilities[i].confidence AS confidence
    FROM ({_SCANS_SQL}) s, range(1, coalesce(len(s.vulnerabilities), 0) + 1) t(i)
    WHERE vulnerabilities[i].vulnerability IS DISTINCT FROM 'Safe Code'"""

SCAN_SUMMARY_SQL = f"""
SELECT result_id, target, scanned_at::TIMESTAMP AS scanned_at,
       coalesce(files_scanned, 0)::BIGINT AS files_scanned,
       coalesce(len(vulnerabilities), 0)::BIGINT AS n_vulnerabilities,
       greatest(coalesce(files_scanned, 0) - coalesce(len(vulnerabilities), 0), 0)::BIGINT AS clean_files,
       CASE WHEN coalesce(len(vulnerabilities), 0) = 0 THEN 'SAFE'
            WHEN coalesce(len(vulnerabilities), 0) <= 2 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM ({_SCANS_SQL})"""

LATEST_SCAN_PER_TARGET_SQL = f"""
SELECT target, result_id, scanned_at::TIMESTAMP AS scanned_at, files_scanned, n_vulnerabilities, n_scans
FROM ({_LATEST_COUNTS_SQL})"""

CLASS_MIX_PER_TARGET_SQL = f"""
SELECT target,
  len(list_filter(coalesce(vulnerabilities, []), lambda x: x.vulnerability = 'SQL Injection'))::BIGINT AS n_sql,
  len(list_filter(coalesce(vulnerabilities, []), lambda x: x.vulnerability = 'Command Injection'))::BIGINT AS n_command,
  len(list_filter(coalesce(vulnerabilities, []), lambda x: x.vulnerability = 'Unsafe eval() usage'))::BIGINT AS n_eval,
  len(list_filter(coalesce(vulnerabilities, []), lambda x: x.vulnerability = 'Cross-Site Scripting (XSS)'))::BIGINT AS n_xss,
  len(list_filter(coalesce(vulnerabilities, []),
      lambda x: x.vulnerability = 'Unable to scan (Empty file or only contains comments)'))::BIGINT AS n_unscannable,
  len(list_filter(coalesce(vulnerabilities, []), lambda x: x.vulnerability IS NULL OR x.vulnerability NOT IN (
      'SQL Injection', 'Command Injection', 'Unsafe eval() usage', 'Cross-Site Scripting (XSS)',
      'Unable to scan (Empty file or only contains comments)')))::BIGINT AS n_other
FROM ({_LATEST_SQL})"""

FINDINGS_BY_DIRECTORY_SQL = f"""
SELECT target, CASE WHEN v.file LIKE '%/%' THEN split_part(v.file, '/', 1) ELSE '' END AS directory,
       count(*)::BIGINT AS n_findings, max(v.confidence) AS max_confidence
FROM (SELECT target, unnest(vulnerabilities) AS v FROM ({_LATEST_SQL}))
WHERE v.vulnerability IS DISTINCT FROM 'Safe Code'
GROUP BY ALL"""

RISKIEST_TARGETS_TOPK_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_vulnerabilities DESC, files_scanned DESC NULLS LAST, target ASC)::INT AS rank,
         target, n_vulnerabilities, files_scanned
  FROM ({_LATEST_COUNTS_SQL})) WHERE rank <= 10"""

OWNER_RISK_ROLLUP_SQL = f"""
SELECT split_part(substr(target, 20), '/', 1) AS owner, count(*)::BIGINT AS n_targets,
       count(*) FILTER (WHERE n_vulnerabilities > 2)::BIGINT AS n_high,
       sum(n_vulnerabilities)::BIGINT AS n_vulnerabilities
FROM ({_LATEST_COUNTS_SQL}) WHERE starts_with(target, 'https://github.com/') GROUP BY 1"""

MODEL_VERSION_MIX_SQL = f"""
SELECT model_version, count(*)::BIGINT AS n_scans,
       sum(coalesce(len(vulnerabilities), 0))::BIGINT AS n_findings,
       sum(coalesce(len(vulnerabilities), 0)) / count(*) AS findings_per_scan,
       CASE WHEN sum(coalesce(len(vulnerabilities), 0)) = 0 THEN 0.0 ELSE
         sum(coalesce(len(list_filter(vulnerabilities,
             lambda x: x.vulnerability = 'Unable to scan (Empty file or only contains comments)')), 0))
         / sum(coalesce(len(vulnerabilities), 0)) END AS unscannable_share
FROM ({_SCANS_SQL}) GROUP BY 1"""

FLATTEN_FINDINGS_SQL = f"SELECT result_id, target, pos, file, vulnerability, confidence FROM ({_FLAT_SQL})"

RANK_FINDINGS_SQL = f"""
SELECT result_id, pos,
       row_number() OVER (PARTITION BY result_id ORDER BY confidence DESC NULLS LAST,
                          file ASC NULLS FIRST, vulnerability ASC NULLS FIRST, pos)::INT AS rank,
       file, vulnerability, confidence
FROM ({_FLAT_SQL})"""

CONFIDENCE_BAND_HISTOGRAM_SQL = f"""
SELECT vulnerability,
       CASE WHEN confidence IS NOT NULL THEN least(9, floor(round(confidence * 100) / 10))::INT END AS band, count(*)::BIGINT AS n
FROM ({_FLAT_SQL})
WHERE vulnerability IS DISTINCT FROM 'Unable to scan (Empty file or only contains comments)'
GROUP BY ALL"""

FINDINGS_DAILY_TREND_SQL = f"""
SELECT (scanned_at AT TIME ZONE 'UTC')::DATE AS day, vulnerability, count(*)::BIGINT AS n_findings,
       count(DISTINCT result_id)::BIGINT AS n_scans
FROM ({_FLAT_SQL}) GROUP BY ALL"""

FINDINGS_PER_OWNER_TREND_SQL = f"""
SELECT split_part(substr(s.target, 20), '/', 1) AS owner,
       date_trunc('week', (s.scanned_at AT TIME ZONE 'UTC')::DATE)::DATE AS week,
       count(DISTINCT s.result_id)::BIGINT AS n_scans, count(f.pos)::BIGINT AS n_findings
FROM ({_SCANS_SQL}) s LEFT JOIN ({_FLAT_SQL}) f ON f.result_id = s.result_id
WHERE starts_with(s.target, 'https://github.com/') GROUP BY ALL"""

FORMAT_FINDINGS_SQL = f"""
SELECT f.result_id, f.pos, 'HIGH' AS risk_level,
       CASE WHEN confidence IS NULL THEN NULL ELSE printf('%.1f%%', confidence * 100) END AS pct1,
       CASE WHEN confidence IS NULL THEN NULL ELSE printf('%.2f%%', confidence * 100) END AS pct2,
       c.recommendation
FROM ({_FLAT_SQL}) f LEFT JOIN vuln_classes c ON c.verdict = f.vulnerability"""

REPOSITORY_SECURITY_REPORT_SQL = f"""
WITH s AS ({_SCANS_SQL}),
t AS (
  SELECT result_id, target, coalesce(files_scanned, 0)::BIGINT AS files_scanned,
         coalesce(len(vulnerabilities), 0)::BIGINT AS n_vulnerabilities,
         greatest(coalesce(files_scanned, 0) - coalesce(len(vulnerabilities), 0), 0)::BIGINT AS clean_files,
         CASE WHEN coalesce(len(vulnerabilities), 0) = 0 THEN 'SAFE'
              WHEN coalesce(len(vulnerabilities), 0) <= 2 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
         vulnerabilities
  FROM s),
f AS (
  SELECT t.* EXCLUDE (vulnerabilities), (i - 1) AS pos, vulnerabilities[i].file AS file,
         vulnerabilities[i].vulnerability AS vulnerability, vulnerabilities[i].confidence AS confidence
  FROM t, range(1, n_vulnerabilities + 1) r(i))
SELECT result_id, target, files_scanned, n_vulnerabilities, clean_files, risk_level,
       row_number() OVER (PARTITION BY result_id ORDER BY confidence DESC NULLS LAST,
                          file ASC NULLS FIRST, vulnerability ASC NULLS FIRST, pos)::INT AS rank,
       file, vulnerability,
       CASE WHEN confidence IS NULL THEN NULL ELSE printf('%.1f%%', confidence * 100) END AS confidence_pct
FROM f
UNION ALL
SELECT result_id, target, files_scanned, n_vulnerabilities, clean_files, risk_level,
       NULL::INT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
FROM t WHERE n_vulnerabilities = 0"""
