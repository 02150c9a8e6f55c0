"""Reading input tables and keeping intermediate results on storage that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vulnsift.sources import fs
from vulnsift.workspace import fresh_path


#: Folders made by ``stored`` inside a block of ``passing_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """For jobs in steps: gives a function that deletes all tables stored in the block but the last.

    Call it once a step's result is stored, when nothing reads the tables before it any more.
    """
    made: list[str] = []

    def keep_last() -> None:
        while len(made) > 1:
            fs.delete(spark, made.pop(0))

    token = _made.set(made)
    try:
        yield keep_last
    finally:
        _made.reset(token)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, kind: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Later stages then start from files instead of recomputing, whichever executors are lost.
    """
    path = fresh_path(df.sparkSession, f"llm/{kind}")
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
