"""Approximate statistics within their stated error, and near duplicates against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from vulnsift.functions import text
from vulnsift.operators.near_duplicates import near_duplicate_pairs
from vulnsift.plans import sketches, training
from vulnsift.plans.scanning import scanned_files


def test_distinct_terms_within_error(spark, sf001):
    est = {r[0]: r[1] for r in sketches.approx_distinct_terms_per_repo(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in sketches._terms(spark, sf001)
             .select("repo_url", F.explode_outer("terms").alias("t"))
             .groupBy("repo_url").agg(F.count_distinct("t")).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert (est[k] == 0) if v == 0 else abs(est[k] - v) / v <= 0.05


def test_top_terms_are_exact(spark, sf001):
    top = sketches.approx_top_terms(spark, sf001, k=20).collect()
    exact = (sketches._terms(spark, sf001).select(F.explode("terms").alias("term"))
             .groupBy("term").count().orderBy(F.desc("count"), "term").limit(20).collect())
    assert [(r[0], r[1]) for r in top] == [(r[0], r[1]) for r in exact]


def test_quantiles_within_rank_error(spark, sf001):
    q = {r["repo_url"]: r for r in sketches.file_size_quantiles(spark, sf001).collect()}
    sizes = {}
    files = scanned_files(spark, sf001).filter("content is not null")
    for r in files.select("repo_url", "size_bytes").collect():
        sizes.setdefault(r[0], []).append(r[1])
    for repo, vals in sizes.items():
        vals.sort()
        n = len(vals)
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = q[repo][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_near_duplicates_match_brute_force(spark):
    # Made-up token streams for the test: shared bodies with small edits across repositories.
    base = [f"tok{i}" for i in range(40)]
    docs = [
        (1, "r1", base), (2, "r2", base), (3, "r3", base[:38] + ["zz1", "zz2"]),
        (4, "r1", base[:20] + [f"x{i}" for i in range(20)]), (5, "r4", [f"y{i}" for i in range(40)]),
        (6, "r2", base[:39] + ["end"]), (7, "r2", base),
    ]
    df = spark.createDataFrame(docs, "file_id bigint, repo_url string, tokens array<string>")
    shingled = df.select("file_id", "repo_url", text.token_trigrams("tokens").alias("shingles"))
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(shingled).collect()}
    sets = {d[0]: {" ".join(d[2][i:i + 3]) for i in range(len(d[2]) - 2)} for d in docs}
    repo = {d[0]: d[1] for d in docs}
    expect = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if repo[a] != repo[b] and j >= 0.8:
            expect[(a, b)] = j
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in got)


def test_near_duplicate_job_matches_brute_force(spark, sf001):
    files = (scanned_files(spark, sf001).filter("content is not null")
             .select("file_id", "repo_url",
                     text.tokenize(text.clean_code(text.decode_source("content"))).alias("t"))
             .filter(F.size("t") >= 20).collect())
    sets = {r[0]: {" ".join(r[2][i:i + 3]) for i in range(len(r[2]) - 2)} for r in files}
    repo = {r[0]: r[1] for r in files}
    expect = set()
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if repo[a] != repo[b]:
                inter = len(sets[a] & sets[b])
                if inter and inter / len(sets[a] | sets[b]) >= 0.8:
                    expect.add((a, b))
    got = {(r[0], r[1]) for r in sketches.near_duplicate_files(spark, sf001).collect()}
    assert got <= expect and len(got) >= 0.8 * len(expect)


def test_vocabulary_coverage_counts_known_terms(spark, sf0001):
    known = {r["term"] for r in training.fit_vocabulary(spark, sf0001).collect()}
    expect = {}
    for r in sketches._terms(spark, sf0001).filter("code_snippet <> ''").select("repo_url", "terms").collect():
        n = sum(t in known for t in r["terms"])
        files, terms, found, blind = expect.get(r["repo_url"], (0, 0, 0, 0))
        expect[r["repo_url"]] = (files + 1, terms + len(r["terms"]), found + n, blind + (n == 0))
    rows = sketches.vocabulary_coverage_per_repo(spark, sf0001).collect()
    got = {r["repo_url"]: (r["n_files"], r["n_terms"], r["n_known_terms"], r["n_blind_files"]) for r in rows}
    assert got == expect
    assert all(r["known_share"] == (r["n_known_terms"] / r["n_terms"] if r["n_terms"] else None) for r in rows)


def test_near_duplicates_send_no_sets_through_the_driver(spark):
    rows = [(i, f"r{i}", [f"a{i} b c", "b c d", "c d e"]) for i in range(4)]
    files = spark.createDataFrame(rows, "file_id bigint, repo_url string, shingles array<string>")
    plan = near_duplicate_pairs(files, 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_are_all_found_among_much_common_code(spark):
    # Made-up sets for the test: all share common triples, and some differ by just as much as is allowed.
    rng = random.Random(5)
    sets = [{f"c{i}" for i in range(20)} | {f"{rng.randrange(12)}-{i}" for i in range(rng.randrange(1, 9))} for _ in range(150)]
    rows = [(i, f"r{i % 7}", sorted(s)) for i, s in enumerate(sets)]
    files = spark.createDataFrame(rows, "file_id bigint, repo_url string, shingles array<string>")
    expect = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
              for a, b in itertools.combinations(range(len(sets)), 2) if a % 7 != b % 7}
    got = [tuple(r) for r in near_duplicate_pairs(files).collect()]
    assert len(got) == len(set(got)) and {(a, b): j for a, b, j in got} == {k: j for k, j in expect.items() if j >= 0.8}
