"""Ordered operations per key against plain loops, with one key that holds most rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vulnsift.operators.sequences import first_at_or_after, running_totals, time_slice
from vulnsift.plans.monitoring import peak_requests

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def events(n, spread, seed):
    """Made-up (key, at, id) rows with many equal instants; null and one busy key among them."""
    chance = random.Random(seed)
    return [(chance.choice(["busy"] * 6 + ["a", "b", None]), START + dt.timedelta(seconds=chance.randrange(spread)), i)
            for i in range(n)]


def test_next_answer_equals_a_search_through_all(spark):
    asks, answers = events(500, 3000, 1), events(150, 3000, 2)
    schema = "key string, at timestamp, id long"
    got = first_at_or_after(spark.createDataFrame(asks, schema), spark.createDataFrame(answers, schema), seconds=60)
    want = {}
    for key, at, i in asks:
        later = [(a, j) for k, a, j in answers if k == key and k is not None and a >= at]
        want[i] = min(later)[::-1] if later else (None, None)
    rows = {r["id"]: (r["answer_id"], r["answer_at"] and r["answer_at"].astimezone(dt.timezone.utc)) for r in got.collect()}
    assert rows == want and (None, None) in want.values()


def test_a_busy_key_is_shared_out(spark):
    rows = spark.createDataFrame([("busy", START + dt.timedelta(minutes=i), i) for i in range(4000)],
                                 "key string, at timestamp, n long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        totals = running_totals(rows, ["key"], ["at"], ["n"], time_slice("at", 3600))
        sizes = [r["count"] for r in totals.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 4 and max(sizes) < 2000
        assert totals.agg(F.max("n")).first()[0] == sum(range(4000))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_peak_over_spans_that_start_at_any_moment(spark):
    rows = events(800, 400_000, 3)  # several days, so spans cross the borders of slices
    df = spark.createDataFrame(rows, "account string, received_at timestamp, request_id long")
    for minutes in (1, 60, 3000):
        span, want = dt.timedelta(minutes=minutes), {}
        for key, at, _ in rows:
            want[key] = max(want.get(key, 0), sum(k == key and at <= a < at + span for k, a, _ in rows))
        assert {r["account"]: r["peak_requests"] for r in peak_requests(df, minutes).collect()} == want
