"""Scanning archives from storage or by address: what was read, what wasn't, and why."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from vulnsift.sources import fetch
from vulnsift.sources.tables import SCHEMAS, read_table

NOON = dt.datetime(2026, 3, 1, 12)
API = "https://api.github.com/repos/o/{}/zipball/HEAD"


def made_up_archive():
    """One good member, one climbing out, one with flipped bytes and one marked as encrypted."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name in ("good.py", "../out.py", "damaged.py", "locked.py", "notes.txt"):
            z.writestr(f"top/{name}", f"x = 1  # {name}\n" * 200)
    data = bytearray(out.getvalue())
    at = data.index(b"top/damaged.py") + len("top/damaged.py")
    data[at:at + 8] = b"\xff" * 8
    data[data.rindex(b"top/locked.py") - 46 + 8] |= 1
    return data


@pytest.fixture
def base(spark, sf0001, scratch):
    """Made-up submissions and answers beside the real training corpus."""
    targets = [(1, "https://github.com/o/good"), (2, "https://github.com/o/good/"), (3, "https://github.com/o/gone"),
               (4, "https://github.com/o/never"), (5, "http://github.com/o/good"), (6, "https://github.com/o"),
               (7, "https://github.com/o/broken"), (8, None)]
    answers = [(1, "good", 0, 500, b"{}"), (2, "good", 1, 200, made_up_archive()), (3, "good", 2, None, None),
               (4, "gone", 0, 404, b"{}"), (5, "gone", 1, None, None), (6, "broken", 0, 200, made_up_archive()[:99])]
    tables = {"scan_targets": [(i, u, NOON, "api", "someone") for i, u in targets],
              "archive_responses": [(i, API.format(r), NOON + dt.timedelta(hours=h), s, b and bytearray(b)) for i, r, h, s, b in answers],
              "repo_archives": [(1, 1, NOON, 200, made_up_archive()), (2, 7, NOON, 200, made_up_archive()[:99]), (3, 3, NOON, 404, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("labeled_samples", "vuln_classes"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_a_download_without_network_is_a_reason(spark):
    wanted = spark.createDataFrame([(1, "http://127.0.0.1:9/none"), (2, "no address")], "archive_id long, url string")
    assert [r["problem"] for r in fetch.download(timeout=2)(wanted).orderBy(F.col("archive_id")).collect()] == ["no answer"] * 2
