"""Jobs whose result the tables fully determine, compared with their reference SQL."""

import pytest

from compare import duckdb_rows, mismatch
from vulnsift.plans import monitoring, requests, results, scanning, training

CASES = {
    "scan_summary": (results.scan_summary, results.SCAN_SUMMARY_SQL),
    "latest_scan_per_target": (results.latest_scan_per_target, results.LATEST_SCAN_PER_TARGET_SQL),
    "class_mix_per_target": (results.class_mix_per_target, results.CLASS_MIX_PER_TARGET_SQL),
    "findings_by_directory": (results.findings_by_directory, results.FINDINGS_BY_DIRECTORY_SQL),
    "riskiest_targets_topk": (results.riskiest_targets_topk, results.RISKIEST_TARGETS_TOPK_SQL),
    "owner_risk_rollup": (results.owner_risk_rollup, results.OWNER_RISK_ROLLUP_SQL),
    "model_version_mix": (results.model_version_mix, results.MODEL_VERSION_MIX_SQL),
    "flatten_findings": (results.flatten_findings, results.FLATTEN_FINDINGS_SQL),
    "rank_findings": (results.rank_findings, results.RANK_FINDINGS_SQL),
    "confidence_band_histogram": (results.confidence_band_histogram, results.CONFIDENCE_BAND_HISTOGRAM_SQL),
    "findings_daily_trend": (results.findings_daily_trend, results.FINDINGS_DAILY_TREND_SQL),
    "findings_per_owner_trend": (results.findings_per_owner_trend, results.FINDINGS_PER_OWNER_TREND_SQL),
    "format_findings": (results.format_findings, results.FORMAT_FINDINGS_SQL),
    "repository_security_report": (results.repository_security_report, results.REPOSITORY_SECURITY_REPORT_SQL),
    "current_file_versions": (scanning.current_file_versions, scanning.CURRENT_FILE_VERSIONS_SQL),
    "relative_paths": (scanning.relative_paths, scanning.RELATIVE_PATHS_SQL),
    "filter_scannable_extensions": (scanning.filter_scannable_extensions, scanning.FILTER_SCANNABLE_EXTENSIONS_SQL),
    "isolate_file_errors": (scanning.isolate_file_errors, scanning.ISOLATE_FILE_ERRORS_SQL),
    "scan_coverage_per_repo": (scanning.scan_coverage_per_repo, scanning.SCAN_COVERAGE_PER_REPO_SQL),
    "duplicate_source_files": (scanning.duplicate_source_files, scanning.DUPLICATE_SOURCE_FILES_SQL),
    "unstaged_submissions": (scanning.unstaged_submissions, scanning.UNSTAGED_SUBMISSIONS_SQL),
    "parse_requests": (requests.parse_requests, requests.PARSE_REQUESTS_SQL),
    "validate_requests": (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    "request_outcomes_daily": (requests.request_outcomes_daily, requests.REQUEST_OUTCOMES_DAILY_SQL),
    "repo_coordinates": (requests.repo_coordinates, requests.REPO_COORDINATES_SQL),
    "canonical_repo_submissions": (requests.canonical_repo_submissions, requests.CANONICAL_REPO_SUBMISSIONS_SQL),
    "submission_turnaround": (monitoring.submission_turnaround, monitoring.SUBMISSION_TURNAROUND_SQL),
    "client_request_report": (monitoring.client_request_report, monitoring.CLIENT_REQUEST_REPORT_SQL),
    "vulnerability_exposure_periods": (monitoring.vulnerability_exposure_periods,
                                       monitoring.VULNERABILITY_EXPOSURE_PERIODS_SQL),
    "read_labeled_corpus": (training.read_labeled_corpus, training.READ_LABELED_CORPUS_SQL),
    "class_distribution": (training.class_distribution, training.CLASS_DISTRIBUTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    base = f"{data_dir}/{folder}"
    problem = mismatch(job(spark, base).collect(), duckdb_rows(base, sql))
    assert problem is None, problem
