"""Near-duplicate files: every pair whose exact Jaccard similarity reaches a threshold.

Each file is a set of consecutive token triples. Files with identical sets are grouped first, so
copies are compared once. In any one order of all triples, two sets that are similar enough share a
triple among the first few of each. Rare triples come first here, so common code brings no sets
together. Every pair found is checked with the exact Jaccard of the two sets.

All joins are sort-merge joins. Spark guesses the size of a side from the compressed files, far too
low for triples, and would send them through the driver to every task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsift import workspace

#: Triples whose frequency is known: the most frequent ones among one in ``SAMPLED`` sets. What is
#: known only decides how many pairs are checked, not which are found.
KNOWN = 100_000
SAMPLED = 16


def _rarest(hashes: Column, sets: DataFrame, threshold: float) -> Column:
    """The first triples of each set, rare ones first: as many as a similar set can't do without."""
    common = (sets.filter(F.pmod("set_id", F.lit(SAMPLED)) == 0).select(F.explode(hashes).alias("triple"))
              .groupBy("triple").count().filter("count > 1").orderBy(F.desc("count"), "triple").limit(KNOWN).collect())
    known = np.array(sorted((r["triple"], r["count"]) for r in common) or [(0, 0)], np.int64)

    @F.pandas_udf("array<bigint>")
    def first(column: pd.Series) -> pd.Series:
        def of(triples: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(known[:, 0], triples), len(known) - 1)
            frequency = np.where(known[at, 0] == triples, known[at, 1], 0)
            # Rounding must not make this one too few.
            n = len(triples) - math.ceil(threshold * len(triples) - 1e-6) + 1
            return triples[np.lexsort((triples, frequency))[:n]]
        return column.map(of)

    return first(hashes)


def near_duplicate_pairs(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (file_id_a < file_id_b) from different repositories with Jaccard >= threshold.

    ``files`` has file_id, repo_url and ``shingles`` (a distinct, non-empty string array).
    """
    # Sets are read several times; making them from code takes longer than that.
    path = workspace.fresh_path(files.sparkSession, "shingles")
    keyed = files.withColumn("set_id", F.xxhash64(F.array_sort("shingles")))
    keyed.write.parquet(path)
    keyed = files.sparkSession.read.schema(keyed.schema).parquet(path)
    reps = keyed.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    keys = reps.select("set_id", F.size("shingles").alias("n"),
                       F.posexplode(_rarest(hashes, reps, threshold)).alias("before", "triple"))
    left = keys.select("triple", F.col("set_id").alias("set_a"), F.col("n").alias("n_a"), (F.col("n") - F.col("before")).alias("rest_a"))
    right = keys.select("triple", F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), (F.col("n") - F.col("before")).alias("rest_b"))
    # Nothing before the first triple that two sets share is common to them, so enough must be left.
    enough = F.least("rest_a", "rest_b") >= threshold / (1 + threshold) * (F.col("n_a") + F.col("n_b")) - 1e-6
    candidates = (left.join(right.hint("merge"), "triple").filter((F.col("set_a") < F.col("set_b")) & enough)
                  .select("set_a", "set_b").distinct())
    sa = reps.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sh_a"))
    sb = reps.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    jac = inter / (F.size("sh_a") + F.size("sh_b") - inter)
    similar = (candidates.join(sa.hint("merge"), "set_a").join(sb.hint("merge"), "set_b")
               .select("set_a", "set_b", jac.alias("jaccard"))
               .filter(F.col("jaccard") >= threshold))
    members = keyed.select("set_id", "file_id", "repo_url").distinct()
    one = members.hint("merge").select(F.col("set_id").alias("set_a"), F.col("file_id").alias("a"), F.col("repo_url").alias("repo_a"))
    other = members.hint("merge").select(F.col("set_id").alias("set_b"), F.col("file_id").alias("b"), F.col("repo_url").alias("repo_b"))
    elsewhere = F.col("repo_a") != F.col("repo_b")
    # Files of one set are alike; the join itself makes each of their pairs once.
    within = one.join(other, (F.col("set_a") == F.col("set_b")) & (F.col("a") < F.col("b")) & elsewhere)
    across = similar.join(one, "set_a").join(other, (similar["set_b"] == other["set_b"]) & elsewhere)
    return within.select("a", "b", F.lit(1.0).alias("jaccard")).unionByName(across.select("a", "b", "jaccard")).select(
        F.least("a", "b").alias("file_id_a"), F.greatest("a", "b").alias("file_id_b"), "jaccard")
