"""Ordered operations per key that stay balanced when one key holds much of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, key: str, order: list[str], value: str, bucket: Column,
                   out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    A plain ``lag`` over ``partitionBy(key)`` sorts a hot key's rows in one task. Here rows
    are ordered inside (key, bucket) groups, where ``bucket`` is non-decreasing in ``order``
    (for example the day of a timestamp). The first row of a bucket takes the last value of
    the previous non-empty bucket of its key, found on a table with one row per
    (key, bucket). Both windows stay small however skewed the key is.
    """
    ordering = [F.col(c) for c in order]
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    lagged = (b.withColumn(out, F.lag(value).over(inner))
              .withColumn("_first", F.row_number().over(inner) == 1))
    last_in_bucket = (b.groupBy(key, "_bucket")
                      .agg(F.max_by(F.col(value), F.struct(*ordering)).alias("_last")))
    carried = last_in_bucket.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    joined = lagged.join(carried.select(key, "_bucket", "_carry"), [key, "_bucket"], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_first", "_carry"))


def time_slice(at: Column | str, seconds: int = 86_400) -> Column:
    """Number of the time slice that an instant lies in: a ``bucket`` for events over months."""
    micros = F.unix_micros(F.col(at) if isinstance(at, str) else at)
    return F.floor(micros / (seconds * 1_000_000)).cast("bigint")


def running_totals(df: DataFrame, keys: list[str], order: list[str | Column], values: list[str],
                   bucket: Column) -> DataFrame:
    """Replace each column of ``values`` by its sum up to this row, per ``keys`` in ``order``.

    Sums run inside (keys, bucket) groups, where ``bucket`` does not fall in ``order``. What earlier
    buckets add up to comes from a table with one row per group, so no task sees all rows of a key.
    Null keys form a group of their own.
    """
    b = df.withColumn("_bucket", bucket)
    sums = b.groupBy(*keys, "_bucket").agg(*(F.sum(v).alias(v) for v in values))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(*(F.col(c).alias(f"_{c}_of") for c in (*keys, "_bucket")),
                        *(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}_base") for v in values))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = b.withColumns({v: F.sum(v).over(within) for v in values})
    same = [running[c].eqNullSafe(bases[f"_{c}_of"]) for c in (*keys, "_bucket")]
    joined = running.join(bases, same).withColumns({v: F.col(v) + F.col(f"_{v}_base") for v in values})
    return joined.select(*df.columns)


def first_at_or_after(asks: DataFrame, answers: DataFrame, seconds: int = 86_400) -> DataFrame:
    """For each row of ``asks`` the first row of ``answers`` with its key and no earlier instant.

    Both have columns key, at (TIMESTAMP) and id; of answers at one instant the smallest id counts.
    ``asks`` gains answer_id and answer_at, null where nothing follows or the key is null. Rows meet
    in time slices of each key. Where the rest of a slice has no answer, the first one of a later
    slice is taken from a table with one row per slice, so a key with many rows is shared out.
    """
    columns = ["key", "at", "id"]
    rows = asks.select(*columns, F.lit(False).alias("answers")).unionByName(
        answers.filter("key is not null").select(*columns, F.lit(True).alias("answers"))).withColumn("slice", time_slice("at", seconds))
    answer = F.when(F.col("answers"), F.struct("at", "id"))
    # Read backwards in time, the answer met last is the next one.
    backwards = (Window.partitionBy("key", "slice").orderBy(F.desc("at"), F.desc("answers"), F.desc("id"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    met = rows.withColumn("met", F.last(answer, ignorenulls=True).over(backwards)).filter("not answers")
    later = (Window.partitionBy("key").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1))
    slices = (rows.groupBy("key", "slice").agg(F.min(answer).alias("first"))
              .select("key", "slice", F.last("first", ignorenulls=True).over(later).alias("later")))
    found = F.coalesce("met", "later")
    return met.join(slices, ["key", "slice"], "left").select(
        *columns, found["id"].alias("answer_id"), found["at"].alias("answer_at"))
