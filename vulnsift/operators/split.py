"""Exact stratified train/test split that does not depend on partitioning."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Hash buckets used to spread the per-label ranking over many tasks.
N_BUCKETS = 4096


def split_quotas(counts: dict[int, int], test_size: float = 0.2) -> dict[int, tuple[int, int]]:
    """Training and test places per label.

    The test part holds ceil(test_size * N) rows. Each label first gets the floor of its
    proportional share of training places; leftover places go one each to the labels with
    the largest remainders, ties to the lower label.
    """
    small = [lab for lab, n in counts.items() if n < 2]
    if small:
        raise ValueError(f"labels {sorted(small)} have fewer than two rows; cannot stratify")
    total = sum(counts.values())
    frac = Fraction(str(test_size))
    n_test = -(-(total * frac.numerator) // frac.denominator)
    n_train = total - n_test
    train = {lab: n * n_train // total for lab, n in counts.items()}
    leftover = n_train - sum(train.values())
    order = sorted(counts, key=lambda lab: (-((counts[lab] * n_train) % total), lab))
    for lab in order[:leftover]:
        train[lab] += 1
    return {lab: (train[lab], counts[lab] - train[lab]) for lab in counts}


def stratified_split(df: DataFrame, seed: int = 42, test_size: float = 0.2,
                     label_col: str = "label", key_col: str = "sample_id") -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-label quotas.

    Within a label, the rows with the smallest ``md5('<seed>:<key>')`` fill the test quota.
    Rows are ranked inside (label, hash bucket) groups and offset by the sizes of the lower
    buckets, so no task has to sort a whole class.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    keyed = (df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string"))))
             .withColumn("_bucket", F.conv(F.substring("_h", 1, 3), 16, 10).cast("int")))
    bucket_counts = keyed.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_n")).cache()
    # One row per label: the only values brought to the driver.
    per_label = {r[0]: int(r[1]) for r in
                 bucket_counts.groupBy(label_col).agg(F.sum("_n")).collect()}
    quotas = split_quotas(per_label, test_size)
    quota_df = spark.createDataFrame(
        [(lab, q[1]) for lab, q in quotas.items()], f"{label_col} int, _test_quota bigint")
    before = Window.partitionBy(label_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (bucket_counts
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .join(quota_df, label_col)
               .select(label_col, "_bucket", "_offset", "_test_quota"))
    within = Window.partitionBy(label_col, "_bucket").orderBy("_h", key_col)
    ranked = (keyed.join(offsets, [label_col, "_bucket"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within)))
    out = ranked.withColumn(
        "split", F.when(F.col("_rank") <= F.col("_test_quota"), "test").otherwise("train"))
    return out.drop("_h", "_bucket", "_offset", "_test_quota", "_rank")


#: Groups that are dealt out by size; the many small ones after them go by hash.
LARGE_GROUPS = 1000


def balanced_folds(df: DataFrame, group: Column, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to k - 1) so that rows of one ``group`` share a fold and folds are about equal.

    The largest groups go one by one to the fold with the fewest rows, so no fold stays empty.
    All others are small and spread by a hash. Only group sizes of the first kind reach the
    driver. Fewer than ``k`` groups are an error.
    """
    keyed = df.withColumn("_group", F.md5(F.concat(F.lit(f"{seed}:"), group)))
    largest = (keyed.groupBy("_group").agg(F.count("*").alias("n"))
               .orderBy(F.desc("n"), "_group").limit(max(LARGE_GROUPS, k)).collect())
    if len(largest) < k:
        raise ValueError(f"{len(largest)} groups of copies can't fill {k} folds")
    sizes, folds = [0] * k, []
    for row in largest:
        fold = sizes.index(min(sizes))
        sizes[fold] += row["n"]
        folds.append((row["_group"], fold))
    dealt = df.sparkSession.createDataFrame(folds, "_group string, _fold int")
    rest = F.pmod(F.xxhash64("_group"), F.lit(k)).cast("int")
    return (keyed.join(F.broadcast(dealt), "_group", "left")
            .withColumn("fold", F.coalesce("_fold", rest)).drop("_group", "_fold"))
