"""Scanning jobs: invariants of results, reports and incremental scans."""

import pytest
from pyspark.sql import functions as F

from vulnsift.catalog import SAFE_VERDICT, UNSCANNABLE
from vulnsift.plans import scanning, training


def test_scan_results_agree_with_file_scores(spark, sf001):
    scored = scanning.score_code(spark, sf001)
    repos = scanning.scan_repositories(spark, sf001).collect()
    risk = {r["target"]: r for r in scanning.at_risk_repositories(spark, sf001).collect()}
    per_repo = {r[0]: (r[1], r[2]) for r in scored.groupBy("repo_url").agg(
        F.count(F.lit(1)), F.count_if(F.col("verdict").isNotNull() & (F.col("verdict") != SAFE_VERDICT))).collect()}
    for r in repos:
        files, finds = per_repo.get(r["target"], (0, 0))
        assert r["files_scanned"] == files and len(r["vulnerabilities"]) == finds
        assert [v["file"] for v in r["vulnerabilities"]] == sorted(v["file"] for v in r["vulnerabilities"])
        a = risk[r["target"]]
        assert a["n_vulnerabilities"] == finds
        assert a["risk_level"] == ("SAFE" if finds == 0 else "MEDIUM" if finds <= 2 else "HIGH")
    statuses = {r[0] for r in scored.select("status").distinct().collect()}
    assert statuses <= {"scored", "unscannable", "error"}
    bad = scored.filter((F.col("status") == "unscannable") & (F.col("verdict") != UNSCANNABLE)).count()
    assert bad == 0


def test_rescan_rows_equal_score_code(spark, sf001, scratch):
    rescanned = scanning.rescan_changed_files(spark, sf001, table_dir=f"{scratch}/verdicts")
    full = scanning.score_code(spark, sf001).select("file_id", "status", "verdict", "confidence")
    joined = rescanned.join(full.withColumnRenamed("verdict", "v2").withColumnRenamed("status", "s2")
                            .withColumnRenamed("confidence", "c2"), "file_id")
    assert joined.count() == rescanned.count() > 0
    assert joined.filter(~F.col("verdict").eqNullSafe(F.col("v2")) | ~F.col("status").eqNullSafe(F.col("s2"))).count() == 0


def test_current_files_upsert_is_idempotent(spark, sf0001, scratch):
    first = scanning.current_file_versions(spark, sf0001, table_dir=f"{scratch}/cur")
    a = sorted((r["repo_url"], r["abs_path"], r["file_id"], r["n_versions"]) for r in first.collect())
    second = scanning.current_file_versions(spark, sf0001, table_dir=f"{scratch}/cur")
    b = sorted((r["repo_url"], r["abs_path"], r["file_id"], r["n_versions"]) for r in second.collect())
    assert a == b


def test_models_compared_with_each_other_and_themselves(spark, sf0001, scratch):
    a, b = training.saved_model_path(spark, sf0001), training.whole_corpus_model_path(spark, sf0001)

    def compared(current, candidate):
        return {r["file_id"]: tuple(r)[2:] for r in scanning.compare_model_verdicts(spark, sf0001, current, candidate).collect()}

    forth, back, same = compared(a, b), compared(b, a), compared(a, a)
    assert back == {i: (status, v2, c2, v1, c1, changed) for i, (status, v1, c1, v2, c2, changed) in forth.items()}
    assert all(r[1:3] == r[3:5] and not r[5] for r in same.values())
    scored = {r["file_id"]: (r["status"], r["verdict"], r["confidence"]) for r in scanning.score_code(spark, sf0001, a).collect()}
    assert {i: r[:3] for i, r in forth.items()} == scored
    with pytest.raises(FileNotFoundError):
        scanning.compare_model_verdicts(spark, sf0001, a, scratch)


def test_changes_of_a_file_alternate(spark, sf001):
    paths = {}
    for r in scanning.score_file_changes(spark, sf001).orderBy("staged_at", "file_id").collect():
        paths.setdefault((r["repo_url"], r["abs_path"]), []).append(r)
    current = {r["file_id"]: (r["verdict"], r["confidence"]) for r in scanning.score_code(spark, sf001).collect()}
    for versions in paths.values():
        turns = [r["change"] for r in versions if r["change"] in ("introduced", "fixed")]
        assert turns == ["introduced", "fixed"] * (len(turns) // 2) + ["introduced"] * (len(turns) % 2)
        assert [r["previous_file_id"] for r in versions] == [None] + [r["file_id"] for r in versions[:-1]]
        for r in versions:
            assert current.get(r["file_id"], (r["verdict"], r["confidence"])) == (r["verdict"], r["confidence"])
    assert max(map(len, paths.values())) > 1
