"""Nearest vectors by cosine, found around each query on several shifted Hilbert curves.

A Hilbert curve through a few projected dimensions keeps near vectors near each other, except
where it turns away between them. Several curves, each through other directions and shifted by
another offset, rarely turn away at the same place. On each curve a query is compared with the
vectors around it, and the nearest from all curves are merged.

An exact check follows, since vectors may have neighbours that no curve shows. A block of vectors
that follow each other on a curve fills a narrow cone. A query skips a block whose cone lies
further away than what it has found already, and is compared with all vectors of the others. So
nothing is missed at any table size. Where vectors have no near neighbours no block can be
skipped, and every query sees the whole table.

Vectors of one direction are one point, and its smallest ids stand for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsift.llm.storage import stored

CURVES = 3
#: Points compared with a query at once. On a curve it sees its own block and the two beside it.
BLOCK = 1024
#: Points that a task holds while all queries pass by.
FILE_ROWS = 65_536
#: Numbers in the queries that a task holds at a time.
QUERY_VALUES = 1 << 20
DIMENSIONS = 16
CELL_BITS = 3


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers below ``2 ** bits``) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, largest first
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(unit: np.ndarray, curve: int) -> np.ndarray:
    """Key of each unit vector on a curve, whose number decides its directions and its shift."""
    chance = np.random.default_rng(curve)
    directions = chance.standard_normal((unit.shape[1], DIMENSIONS))
    # A projected unit vector has a standard normal spread; six of these widths cover the cells.
    cells = (unit @ directions / 6 + 0.5) * ((1 << CELL_BITS) - 1) + chance.uniform(0, 1, DIMENSIONS)
    return hilbert_keys(np.clip(np.floor(cells), 0, (1 << CELL_BITS) - 1), CELL_BITS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _add_keys(curves: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["vector"]))
                for curve in range(curves):
                    yield pa.record_batch({"curve": pa.array(np.full(len(unit), curve, np.int32)),
                                           "key": pa.array(curve_keys(unit, curve)),
                                           **{c: batch[c] for c in batch.schema.names}})
    return run


def _along_curves(points: DataFrame, curves: int, parts: int) -> DataFrame:
    """``points`` once for each curve, in the order of its keys."""
    columns = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    return (points.mapInArrow(_add_keys(curves), f"curve INT, key BIGINT, {columns}")
            .repartitionByRange(parts, "curve", "key", "point")
            .sortWithinPartitions("curve", "key", "point").drop("curve", "key"))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        yield part["point"].to_numpy(), _unit(_matrix(part["vector"]))


def _cone(unit: np.ndarray) -> tuple[np.ndarray, float]:
    """Axis of a narrow cone around unit vectors, and the largest angle to it."""
    centre = unit.mean(axis=0)
    centre /= np.linalg.norm(centre) or 1
    return centre, _angle(unit @ centre).max()


def search_block(queries: np.ndarray, found: np.ndarray, best: np.ndarray, points: np.ndarray,
                 unit: np.ndarray, known: np.ndarray | None = None) -> None:
    """Put those of ``points`` that are nearer than what queries have found in its place.

    ``found`` and ``best`` hold ids and cosines for each query, nearest first; places that no
    point fills have a cosine of -2. Points in the query's row of ``known`` are passed over.
    """
    n_best = best.shape[1]
    cosine = queries @ unit.T
    least = best[:, -1]
    if len(points) > n_best and least.min() < -1:
        least = np.maximum(least, np.partition(cosine, -n_best, axis=1)[:, -n_best])
    row, column = np.nonzero(cosine >= least[:, None])
    if known is not None:
        new = (points[column][:, None] != known[row]).all(axis=1)
        row, column = row[new], column[new]
    changed = np.unique(row)
    score = np.concatenate([cosine[row, column], best[changed].ravel()])
    point = np.concatenate([points[column], found[changed].ravel()])
    row = np.concatenate([row, np.repeat(changed, n_best)])
    order = np.lexsort((point, -score, row))
    first = np.searchsorted(row[order], changed)
    kept = order[first[:, None] + np.arange(n_best)]
    best[changed], found[changed] = score[kept], point[kept]


def _answers(asked: np.ndarray, found: np.ndarray, best: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    row, place = np.nonzero(chosen)
    return pa.record_batch({"query": pa.array(asked[row]), "point": pa.array(found[row, place]),
                            "score": pa.array(best[row, place])})


def _look_around(n_best: int):
    """Compares each query with its own block of a curve and the blocks before and after it."""
    def parts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            for i, (points, unit) in enumerate(_blocks(batch)):
                yield points, unit, asks[i * BLOCK:(i + 1) * BLOCK]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in chain(parts(batches), [None]):
            held = [*held[-2:], part]
            if len(held) > 1 and held[-2][2].any():
                points, unit, asks = held[-2]
                found = np.zeros((asks.sum(), n_best), np.int64)
                best = np.full(found.shape, -2.0)
                around = [p for p in held if p is not None]
                search_block(unit[asks], found, best, np.concatenate([p[0] for p in around]),
                             np.concatenate([p[1] for p in around]))
                yield _answers(points[asks], found, best, best > -2)
    return run


def near_on_curves(points: DataFrame, n_best: int, curves: int = CURVES) -> DataFrame:
    """What the points (point, vector, asks) that ask find around them on all curves.

    Returns query, point and score, up to ``n_best`` for each query and curve.
    """
    parts = -(-points.count() * curves // FILE_ROWS) or 1
    return (_along_curves(points, curves, parts)
            .mapInArrow(_look_around(n_best), "query BIGINT, point BIGINT, score DOUBLE")
            .groupBy("query", "point").agg(F.max("score").alias("score")))


def _read_queries(files: list[str], n_rows: int) -> Iterator[pa.RecordBatch]:
    for file in files:
        system, name = fs.FileSystem.from_uri(file)
        with system.open_input_file(name) as source:
            yield from pq.ParquetFile(source).iter_batches(n_rows)


def _check(files: list[str], n_rows: int):
    """Finds points that are nearer to the queries in ``files`` than those they know."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        blocks, size = [], 0
        for block in chain.from_iterable(map(_blocks, batches)):
            blocks.append(block)
            size += len(block[0])
            if size >= FILE_ROWS:
                yield blocks
                blocks, size = [], 0
        if blocks:
            yield blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in held(batches):
            cones = [_cone(unit) for _, unit in blocks]
            for batch in _read_queries(files, n_rows):
                queries, known = _unit(_matrix(batch["vector"])), _matrix(batch["found"], np.int64)
                found, best = known.copy(), _matrix(batch["best"]).copy()
                for (points, unit), (centre, radius) in zip(blocks, cones):
                    # Rounding moves an angle by far less than the margin.
                    near = np.flatnonzero(_angle(queries @ centre) - radius <= _angle(best[:, -1]) + 1e-6)
                    for at in range(0, len(near), BLOCK):
                        rows = near[at:at + BLOCK]
                        ids, scores = found[rows], best[rows]
                        search_block(queries[rows], ids, scores, points, unit, known[rows])
                        found[rows], best[rows] = ids, scores
                new = (found[:, :, None] != known[:, None, :]).all(axis=2)
                yield _answers(batch["point"].to_numpy(), found, best, new)
    return run


def nearest_vectors(vectors: DataFrame, asks: str, k: int) -> DataFrame:
    """The ``k`` nearest other rows for each row of ``vectors`` (id, vector) that ``asks``.

    Nearness is the cosine in double precision, ties go to the smaller id. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do rows without an id. Shorter
    vectors count as filled up with zeros. Repeated rows are found as often as they come.
    """
    valid = (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kept = vectors.select("id", "vector", F.coalesce(F.expr(asks), F.lit(False)).alias("asks")).filter(valid)
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    # Division rounds the same quotient alike, so multiples of a vector become equal.
    largest = F.array_max(F.transform("vector", F.abs)).cast("double")
    direction = F.transform("vector", lambda x: x.cast("double") / largest + 0.0)
    filled = F.concat(direction, F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector")))
    rows = stored(kept.select("id", filled.alias("vector"), "asks"), "vectors")
    # Of equal vectors the k + 1 smallest ids can be among the answers.
    same = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1)
    asked = rows.filter("asks").groupBy("vector").agg(F.lit(True).alias("asks"))
    points = (firsts.groupBy("vector").agg(F.min("id").alias("point"), F.collect_list("id").alias("ids"))
              .join(asked, "vector", "left")
              .select("point", "ids", "vector", F.coalesce("asks", F.lit(False)).alias("asks")))
    points = stored(points, "points")

    around = stored(near_on_curves(points.select("point", "vector", "asks"), k + 1), "near")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "point"))), 1, k + 1)
    known = around.groupBy("query").agg(ranked.alias("near"))
    # A query with fewer points around it fills the places left with itself, which it knows.
    places = F.array_repeat(F.struct(F.lit(2.0).alias("far"), F.col("query").alias("point")), k + 1)
    known = known.withColumn("near", F.slice(F.concat("near", places), 1, k + 1))
    queries = stored(points.join(known, points["point"] == known["query"]).select(
        points["point"], "vector", F.col("near.point").alias("found"),
        F.transform("near.far", lambda far: -far).alias("best")), "queries")
    ordered = stored(_along_curves(points.select("point", "vector"), 1, -(-points.count() // FILE_ROWS) or 1), "curve")
    nearer = ordered.mapInArrow(_check(queries.inputFiles(), max(1, QUERY_VALUES // length)), around.schema)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    best = (around.unionByName(nearer).withColumn("nth", F.row_number().over(order))
            .filter(F.col("nth") <= k + 1))
    answers = best.join(points.select("point", "ids"), "point").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    queries = rows.filter("asks").join(points.select("vector", F.col("point").alias("query")), "vector")
    ranked = (queries.select("query", F.col("id").alias("query_id")).join(answers, "query")
              .filter("query_id <> vec_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(rows, "id % 50 = 0", k=5)
