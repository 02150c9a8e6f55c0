"""API request log jobs: parsing, validation, daily outcomes and snippet answers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.catalog import CODE_ENDPOINT, FINDING_TYPE, PASTED_FILE, PASTED_TARGET, SAFE_VERDICT
from vulnsift.functions import requests as req
from vulnsift.functions import rules
from vulnsift.operators import model as forest
from vulnsift.plans import training
from vulnsift.plans.results import utc_day
from vulnsift.plans.scanning import score_files
from vulnsift.sources.tables import read_table


def parse(requests: DataFrame) -> DataFrame:
    """Add ``code`` and ``url`` from the JSON body ('' when missing or not a string)."""
    return (requests.withColumn("code", req.string_field("body", "code"))
            .withColumn("url", req.string_field("body", "url")))


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``status`` ('accepted' or 'rejected') and ``reject_reason``."""
    reason = req.reject_reason()
    return (parsed.withColumn("reject_reason", reason)
            .withColumn("status", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")))


def unique_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scan_requests").dropDuplicates(["request_id"])


def parse_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse(unique_requests(spark, base_dir)).select(
        "request_id", "endpoint", "code", "url", "received_at")


def validate_requests(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accept or reject every request; rejected ones are also kept whole, with their reason, in a quarantine folder."""
    validated = validate(parse(unique_requests(spark, base_dir)))
    target = quarantine_dir or workspace.fresh_path(spark, "quarantine/requests")
    (validated.filter(F.col("status") == "rejected").select("request_id", "endpoint", "body", "received_at", "reject_reason")
     .write.mode("errorifexists").parquet(target))
    return validated.select("request_id", "endpoint", "status", "reject_reason")


def request_outcomes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validate(parse(unique_requests(spark, base_dir)))
    return (v.groupBy(utc_day("received_at").alias("day"), "endpoint", "status", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n")))


def answer_snippets(validated: DataFrame, model: PipelineModel, classes: DataFrame) -> DataFrame:
    """The API's answer for each pasted-code request, or its rejection.

    The code is cleaned as sent, without newline translation. An empty cleaned snippet gives
    one unscannable finding; safe code gives no finding; any other verdict one finding.
    """
    accepted_now = F.col("status") == "accepted"
    prepared = (validated.withColumn("_accepted", accepted_now)
                .withColumn("_text", F.when(accepted_now, F.col("code")))
                .drop("status"))
    scored = score_files(prepared, model, classes, content_col="_text", decode=False)
    finding = F.struct(F.lit(PASTED_FILE).alias("file"), F.col("verdict").alias("vulnerability"),
                       F.col("confidence").alias("confidence"))
    accepted = F.col("_accepted")
    vulns = F.when(F.col("verdict") == SAFE_VERDICT, F.array().cast(FINDING_TYPE)) \
        .otherwise(F.array(finding))
    return scored.select(
        "request_id", F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        "reject_reason",
        F.when(accepted, F.lit(PASTED_TARGET)).alias("target"),
        F.when(accepted, F.lit(1).cast("bigint")).alias("files_scanned"),
        F.when(accepted, vulns).alias("vulnerabilities"))


def code_requests(df: DataFrame) -> DataFrame:
    return df.filter(F.col("endpoint") == CODE_ENDPOINT)


def scan_snippet_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    model = forest.load_model(training.saved_model_path(spark, base_dir))
    classes = read_table(spark, base_dir, "vuln_classes")
    validated = validate(parse(code_requests(unique_requests(spark, base_dir))))
    return answer_snippets(validated, model, classes)


def repo_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_table(spark, base_dir, "scan_targets")
    c = rules.repo_coordinates("repo_url")
    return t.select("target_id", "repo_url", c["status"].alias("status"), c["owner"].alias("owner"),
                    c["repo"].alias("repo"), c["archive_url"].alias("archive_url"))


def canonical_repo_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions grouped by the (owner, repo) they parse to; earliest submission first."""
    t = read_table(spark, base_dir, "scan_targets")
    c = rules.repo_coordinates("repo_url")
    ok = t.select("target_id", "submitted_at", c["status"].alias("status"),
                  c["owner"].alias("owner"), c["repo"].alias("repo")).filter(F.col("status") == "ok")
    return (ok.groupBy("owner", "repo").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.min_by("target_id", F.struct("submitted_at", "target_id")).alias("first_target_id")))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------------

_PARSED_SQL = """
    SELECT request_id, endpoint, received_at,
           is_object,
           CASE WHEN is_object AND json_type(j, '$.code') = 'VARCHAR'
                THEN json_extract_string(j, '$.code') ELSE '' END AS code,
           CASE WHEN is_object AND json_type(j, '$.url') = 'VARCHAR'
                THEN json_extract_string(j, '$.url') ELSE '' END AS url
    FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM (
          SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j
          FROM (SELECT DISTINCT ON (request_id) * FROM scan_requests)))"""
VALIDATED_SQL = f"""
    SELECT *, CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status FROM (
      SELECT *, CASE WHEN NOT is_object THEN 'invalid_body'
                     WHEN endpoint = '/api/scan/code' AND code = '' THEN 'no_code'
                     WHEN endpoint = '/api/scan/repo' AND (url = '' OR NOT starts_with(url, 'https://github.com/'))
                       THEN 'bad_url' END AS reject_reason
      FROM ({_PARSED_SQL}))"""

PARSE_REQUESTS_SQL = f"""
SELECT request_id, endpoint, code, url, received_at::TIMESTAMP AS received_at FROM ({_PARSED_SQL})"""

VALIDATE_REQUESTS_SQL = f"SELECT request_id, endpoint, status, reject_reason FROM ({VALIDATED_SQL})"

REQUEST_OUTCOMES_DAILY_SQL = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, endpoint, status, reject_reason, count(*)::BIGINT AS n
FROM ({VALIDATED_SQL}) GROUP BY ALL"""

_COORD_SQL = """
    SELECT *, CASE WHEN NOT coalesce(starts_with(repo_url, 'https://github.com/'), false) THEN 'rejected'
                   WHEN len(parts) < 5 THEN 'unparseable' ELSE 'ok' END AS status
    FROM (SELECT target_id, repo_url, submitted_at,
                 string_split(replace(rtrim(repo_url, '/'), '.git', ''), '/') AS parts FROM scan_targets)"""

REPO_COORDINATES_SQL = f"""
SELECT target_id, repo_url, status,
       CASE WHEN status = 'ok' THEN parts[-2] END AS owner,
       CASE WHEN status = 'ok' THEN parts[-1] END AS repo,
       CASE WHEN status = 'ok' THEN 'https://api.github.com/repos/' || parts[-2] || '/' || parts[-1] || '/zipball/HEAD' END
         AS archive_url
FROM ({_COORD_SQL})"""

CANONICAL_REPO_SUBMISSIONS_SQL = f"""
SELECT parts[-2] AS owner, parts[-1] AS repo, count(*)::BIGINT AS n_submissions,
       min(submitted_at)::TIMESTAMP AS first_submitted_at, max(submitted_at)::TIMESTAMP AS last_submitted_at,
       first(target_id ORDER BY submitted_at, target_id) AS first_target_id
FROM ({_COORD_SQL}) WHERE status = 'ok' GROUP BY 1, 2"""
