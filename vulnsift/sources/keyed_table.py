"""A keyed table on shared storage for idempotent upserts, kept as small deltas in key buckets.

An upsert writes its rows to a new folder, parted by a hash of their keys, and leaves all other
files alone. A manifest then names the deltas that each bucket consists of; the newest manifest is
the table, so a job that dies half-way changes nothing. Readers merge the deltas of a bucket: per
key, the row with the greatest ordering columns wins. That is commutative and idempotent, so the
same rows applied twice, or in another order, give the same table. A bucket with many deltas is
compacted into one; buckets of one delta are read without merging.

Optionally the table tracks the distinct values of an id column per key (for version counts) in a
companion table, so no row ever has to hold a growing list. One job at a time may write a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnsift.sources import fs

#: Deltas that a bucket may have before they are compacted.
MOST_DELTAS = 8


def manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest manifest at ``root``: schema, keys, order, and the folders of each bucket."""
    names = [n for n in fs.list_children(spark, root) if n.startswith("manifest-") and n.endswith(".json")]
    return json.loads(fs.read_text(spark, f"{root}/{max(names)}")) if names else None


def _merged(rows: DataFrame, table: dict, *parted: str) -> DataFrame:
    """The winning row of each key."""
    keys, values = table["keys"], [c for c in rows.columns if c not in (*table["keys"], *parted)]
    best = F.max_by(F.struct(*values), F.struct(*table["order"])).alias("_r")
    return rows.groupBy(*parted, *keys).agg(best).select(*parted, *keys, *(F.col(f"_r.{c}").alias(c) for c in values))


def _read(spark: SparkSession, root: str, table: dict, buckets: dict[str, list[str]]) -> DataFrame:
    schema = T.StructType.fromJson(table["schema"])
    paths = [f"{root}/{folder}/bucket={bucket}" for bucket, folders in buckets.items() for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _current(spark: SparkSession, root: str, table: dict) -> DataFrame:
    single = {b: folders for b, folders in table["buckets"].items() if len(folders) == 1}
    several = {b: folders for b, folders in table["buckets"].items() if len(folders) > 1}
    rows = _read(spark, root, table, single)
    if not several:
        return rows
    return rows.unionByName(_merged(_read(spark, root, table, several), table))


def _write(rows: DataFrame, root: str, table: dict) -> tuple[str, list[str]]:
    """Merge ``rows`` into a new folder; return it and the buckets that it holds."""
    bucket = F.pmod(F.xxhash64(*table["keys"]), F.lit(table["n_buckets"])).cast("int")
    folder = uuid.uuid4().hex
    parted = rows.withColumn("bucket", bucket).repartition(table["n_buckets"], "bucket")
    _merged(parted, table, "bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    names = fs.list_children(rows.sparkSession, f"{root}/{folder}")
    return folder, [n.removeprefix("bucket=") for n in names if n.startswith("bucket=")]


def _append(spark: SparkSession, root: str, rows: DataFrame, keys: list[str], order: list[str]) -> None:
    table = manifest(spark, root) or {
        "version": 0, "keys": keys, "order": order, "buckets": {},
        "schema": rows.select(*keys, *(c for c in rows.columns if c not in keys)).schema.jsonValue(),
        "n_buckets": int(spark.conf.get("spark.sql.shuffle.partitions"))}
    folder, touched = _write(rows, root, table)
    for bucket in touched:
        table["buckets"].setdefault(bucket, []).append(folder)
    full = {b: folders for b, folders in table["buckets"].items() if len(folders) > MOST_DELTAS}
    if full:
        folder, compacted = _write(_read(spark, root, table, full), root, table)
        table["buckets"] |= {b: [folder] for b in compacted}
    table["version"] += 1
    fs.write_text(spark, f"{root}/manifest-{table['version']:012d}.json", json.dumps(table))


def read(spark: SparkSession, root: str, count_col: str | None = None) -> DataFrame | None:
    """The current rows, with ``count_col`` (distinct ids per key) when tracked; None without a table."""
    table = manifest(spark, f"{root}/rows")
    if not table:
        return None
    rows = _current(spark, f"{root}/rows", table)
    tracked = manifest(spark, f"{root}/ids") if count_col else None
    if tracked:
        counts = _current(spark, f"{root}/ids", tracked).groupBy(*table["keys"]).agg(F.count("*").alias(count_col))
        rows = rows.join(counts, table["keys"], "left")
    return rows


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
           order: list[str], id_col: str | None = None, count_col: str | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and return the table.

    A first upsert sets the number of buckets to the session's shuffle partitions.
    """
    if id_col:
        ids = updates.select(*keys, F.col(id_col).alias("_id"), F.lit(0).alias("_order"))
        _append(spark, f"{root}/ids", ids, [*keys, "_id"], ["_order"])
    _append(spark, f"{root}/rows", updates, keys, order)
    return read(spark, root, count_col)
