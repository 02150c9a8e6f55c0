"""Approximate per-group statistics that combine map-side, so skewed groups stay cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct-term estimates (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (relative rank error about 1/10000).
QUANTILE_ACCURACY = 10_000


def distinct_terms(terms: DataFrame, key: str) -> DataFrame:
    """Estimated distinct terms per key; a key whose rows hold no term reports 0."""
    return (terms.select(key, F.explode_outer("terms").alias("term"))
            .groupBy(key).agg(F.approx_count_distinct("term", DISTINCT_RSD).alias("est_distinct_terms")))


def top_terms(terms: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent terms with their counts.

    Counts are exact: a word count with map-side combining ships at most one partial count
    per distinct term and task, and the top-k keeps only k rows per task afterwards.
    """
    counts = (terms.select(F.explode("terms").alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("est_count")))
    return counts.orderBy(F.desc("est_count"), F.asc("term")).limit(k)


def size_quantiles(files: DataFrame, key: str, value: str = "size_bytes") -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of ``value`` per key."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (files.groupBy(key).agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q"))
            .select(key, "n_files", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))
