"""Getting repository archives by address: over the network, or from answers stored earlier.

A transport is a function from rows of (archive_id, url) to rows of (archive_id, http_status,
archive, problem), one for each address. ``problem`` says why there is no archive; failures never
stop a job.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_SCHEMA = "archive_id BIGINT, http_status INT, archive BINARY, problem STRING"
TIMEOUT_SECONDS = 60
MAX_ARCHIVE_BYTES = 1 << 30

Transport = Callable[[DataFrame], DataFrame]


def _fetch(url: str, timeout: float, limit: int) -> tuple[int | None, bytes | None, str | None]:
    headers = {"Accept": "application/vnd.github+json", "User-Agent": "vulnsift"}
    try:
        request = urllib.request.Request(url, headers=headers)
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            data = resp.read(limit + 1)
            return (resp.status, data, None) if len(data) <= limit else (resp.status, None, "over limit")
    except urllib.error.HTTPError as exc:
        return exc.code, None, "refused"
    except (urllib.error.URLError, OSError, ValueError):
        return None, None, "no answer"


def download(timeout: float = TIMEOUT_SECONDS, max_bytes: int = MAX_ARCHIVE_BYTES) -> Transport:
    """Download on the executors, one archive at a time in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, url in ((i, u) for b in batches for i, u in zip(b["archive_id"], b["url"].to_pylist())):
            status, data, problem = _fetch(url, timeout, max_bytes)
            yield pa.record_batch({"archive_id": pa.array([archive_id.as_py()], pa.int64()),
                                   "http_status": pa.array([status], pa.int32()),
                                   "archive": pa.array([data], pa.binary()), "problem": pa.array([problem], pa.string())})

    return lambda wanted: wanted.select("archive_id", "url").mapInArrow(run, ANSWER_SCHEMA)


def stored_answers(responses: DataFrame) -> Transport:
    """Answer from a log of earlier requests (fetch_id, url, fetched_at, http_status, body).

    Of several answers of one address the newest with status 200 and a body counts, and without
    any such the newest failure. An address that was never requested has the problem 'not requested'.
    """
    good = (F.col("http_status") == 200) & F.col("body").isNotNull()
    rank = F.struct(F.coalesce(good, F.lit(False)).alias("good"), "fetched_at", "fetch_id")
    # The chosen request is found without moving any body.
    chosen = responses.groupBy("url").agg(F.max(rank)["fetch_id"].alias("fetch_id"))

    def run(wanted: DataFrame) -> DataFrame:
        asked = wanted.select("archive_id", "url").join(chosen, "url", "left")
        answers = responses.select("fetch_id", "http_status", F.when(good, F.col("body")).alias("archive"))
        problem = (F.when(F.col("fetch_id").isNull(), "not requested").when(F.col("http_status").isNull(), "no answer")
                   .when(F.col("http_status") != 200, "refused").when(F.col("archive").isNull(), "no answer"))
        return asked.join(answers, "fetch_id", "left").select("archive_id", "http_status", "archive",
                                                              problem.alias("problem"))

    return run


# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
