"""How the service is used and how fast it answers: clients, waiting times, times to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.catalog import COMMAND_VERDICT, EVAL_VERDICT, PASTED_TARGET, SQL_VERDICT, XSS_VERDICT
from vulnsift.operators.sequences import first_at_or_after, running_totals, time_slice
from vulnsift.plans.requests import VALIDATED_SQL, parse, unique_requests, validate
from vulnsift.plans.results import unique_scans
from vulnsift.sources.tables import read_table

VULNERABILITIES = [SQL_VERDICT, COMMAND_VERDICT, EVAL_VERDICT, XSS_VERDICT]


def submission_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first scan logged at or after each submission of its repository, and the wait for it.

    Columns of the answer are null while a submission waits.
    """
    asks = read_table(spark, base_dir, "scan_targets").select(
        F.col("repo_url").alias("key"), F.col("submitted_at").alias("at"), F.col("target_id").alias("id"))
    scans = unique_scans(spark, base_dir).select(
        F.col("target").alias("key"), F.col("scanned_at").alias("at"), F.col("result_id").alias("id"))
    micros = F.unix_micros("answer_at") - F.unix_micros("at")
    return first_at_or_after(asks, scans).select(
        F.col("id").alias("target_id"), F.col("key").alias("repo_url"), F.col("at").alias("submitted_at"),
        F.col("answer_id").alias("result_id"), F.col("answer_at").alias("scanned_at"),
        (micros / 1_000_000).alias("wait_seconds"))


def peak_requests(requests: DataFrame, window_minutes: int) -> DataFrame:
    """Per account the most requests within any span of ``window_minutes`` (its end excluded).

    A request counts from its arrival until the span is over. Together the requests that count at
    one moment fit in one span, so the peak is the highest running total of arrivals and ends.
    """
    at = F.unix_micros("received_at")
    change = F.struct(at.alias("at"), F.lit(1).alias("active"))
    end = F.struct((at + window_minutes * 60_000_000).alias("at"), F.lit(-1).alias("active"))
    changes = requests.select("account", F.inline(F.array(change, end)))
    changes = changes.groupBy("account", "at", "active").agg(F.sum("active").alias("change"))
    bucket = time_slice(F.timestamp_micros("at"), max(86_400, window_minutes * 60))
    totals = running_totals(changes, ["account"], ["at", "active"], ["change"], bucket)
    return totals.groupBy("account").agg(F.max("change").alias("peak_requests"))


def client_request_report(spark: SparkSession, base_dir: str, window_minutes: int = 60) -> DataFrame:
    """Requests, rejections by reason and the highest request rate of every account.

    Requests without a known account form one row with a null account.
    """
    clients = read_table(spark, base_dir, "request_clients")
    requests = validate(parse(unique_requests(spark, base_dir))).select("request_id", "received_at", "reject_reason")
    requests = requests.join(clients, "request_id", "left")
    reasons = {"n_invalid_body": "invalid_body", "n_no_code": "no_code", "n_bad_url": "bad_url"}
    counts = requests.groupBy("account").agg(
        F.count("*").alias("n_requests"),
        *(F.count_if(F.col("reject_reason") == reason).alias(name) for name, reason in reasons.items()))
    # Both tables have one row per account, null included, which a join on the account would lose.
    both = counts.unionByName(peak_requests(requests, window_minutes), allowMissingColumns=True)
    report = both.groupBy("account").agg(*(F.max(c).alias(c) for c in ("n_requests", *reasons, "peak_requests")))
    rejected = sum((F.col(c) for c in reasons), F.lit(0))
    return report.select("account", "n_requests", *reasons, (rejected / F.col("n_requests")).alias("rejection_share"),
                         "peak_requests")


def vulnerability_exposure_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive scans of a repository that all show a vulnerability, and when it was fixed.

    Scans without the vulnerability part the runs. Counted in order, such a scan closes the run
    with the number before its own; ``fixed_at`` is null while no scan has closed the last run.
    """
    scans = unique_scans(spark, base_dir).filter(F.col("target") != PASTED_TARGET)
    found = F.coalesce(F.transform("vulnerabilities", lambda v: v["vulnerability"]), F.array().cast("array<string>"))
    clean = {f"clean{i}": (~F.coalesce(F.array_contains(found, v), F.lit(False))).cast("bigint")
             for i, v in enumerate(VULNERABILITIES)}
    rows = scans.select("target", "result_id", "scanned_at", *(c.alias(n) for n, c in clean.items()),
                        F.array(*clean.values()).alias("clean"))
    counted = running_totals(rows, ["target"], ["scanned_at", "result_id"], list(clean), time_slice("scanned_at"))
    each = F.array(*(F.struct(F.lit(v).alias("vulnerability"), (F.col("clean")[i] == 0).alias("shown"),
                              (F.col(f"clean{i}") - F.col("clean")[i]).alias("run"))
                     for i, v in enumerate(VULNERABILITIES)))
    scan = F.when(F.col("shown"), F.struct("scanned_at", "result_id"))
    periods = counted.select("target", "scanned_at", "result_id", F.inline(each)).groupBy(
        "target", "vulnerability", "run").agg(
        F.min(scan).alias("first"), F.max(scan).alias("last"), F.count_if("shown").alias("n_scans"),
        F.min(F.when(~F.col("shown"), F.col("scanned_at"))).alias("fixed_at"))
    return periods.filter("n_scans > 0").select(
        "target", "vulnerability", F.col("first.result_id").alias("first_result_id"),
        F.col("first.scanned_at").alias("opened_at"), F.col("last.scanned_at").alias("last_seen_at"),
        "n_scans", "fixed_at")


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------------

_SCANS_SQL = "SELECT DISTINCT ON (result_id) * FROM scan_results"

SUBMISSION_TURNAROUND_SQL = f"""
SELECT target_id, repo_url, submitted_at::TIMESTAMP AS submitted_at, answer.id AS result_id,
       answer.at::TIMESTAMP AS scanned_at, epoch_us(answer.at - submitted_at) / 1e6 AS wait_seconds
FROM (SELECT t.target_id, t.repo_url, t.submitted_at,
             min({{'at': r.scanned_at, 'id': r.result_id}}) FILTER (WHERE r.result_id IS NOT NULL) AS answer
      FROM scan_targets t LEFT JOIN ({_SCANS_SQL}) r ON r.target = t.repo_url AND r.scanned_at >= t.submitted_at
      GROUP BY ALL)"""

CLIENT_REQUEST_REPORT_SQL = f"""
WITH requests AS (SELECT v.*, c.account FROM ({VALIDATED_SQL}) v LEFT JOIN request_clients c USING (request_id)),
     peaks AS (SELECT account, max(n) AS peak FROM (
         SELECT a.account, a.request_id, count(*) AS n FROM requests a JOIN requests b
         ON a.account IS NOT DISTINCT FROM b.account AND b.received_at >= a.received_at
            AND b.received_at < a.received_at + INTERVAL 60 MINUTE GROUP BY ALL) GROUP BY account)
SELECT r.account, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE reject_reason = 'invalid_body')::BIGINT AS n_invalid_body,
       count(*) FILTER (WHERE reject_reason = 'no_code')::BIGINT AS n_no_code,
       count(*) FILTER (WHERE reject_reason = 'bad_url')::BIGINT AS n_bad_url,
       count(reject_reason) / count(*) AS rejection_share, any_value(peak)::BIGINT AS peak_requests
FROM requests r JOIN peaks p ON r.account IS NOT DISTINCT FROM p.account GROUP BY r.account"""

VULNERABILITY_EXPOSURE_PERIODS_SQL = f"""
WITH shown AS (
       SELECT target, result_id, scanned_at, v.name AS vulnerability,
              coalesce(list_contains(list_transform(vulnerabilities, lambda x: x.vulnerability), v.name), false) AS shows
       FROM ({_SCANS_SQL}), (SELECT unnest({VULNERABILITIES}) AS name) v WHERE target <> '{PASTED_TARGET}'),
     placed AS (
       SELECT *, row_number() OVER every AS place, row_number() OVER (PARTITION BY target, vulnerability, shows
                                                                     ORDER BY scanned_at, result_id) AS nth,
              lead(scanned_at) OVER every AS next_at
       FROM shown WINDOW every AS (PARTITION BY target, vulnerability ORDER BY scanned_at, result_id))
SELECT target, vulnerability, first(result_id ORDER BY place) AS first_result_id,
       min(scanned_at)::TIMESTAMP AS opened_at, max(scanned_at)::TIMESTAMP AS last_seen_at,
       count(*)::BIGINT AS n_scans, last(next_at ORDER BY place)::TIMESTAMP AS fixed_at
FROM placed WHERE shows GROUP BY target, vulnerability, place - nth"""
