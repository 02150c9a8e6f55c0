"""Compressing vectors to short codes with codebooks that Lloyd's algorithm learns (product quantisation).

A vector is cut into parts, and each part becomes the number of the nearest entry in the codebook
of its position. To learn the codebooks, every part lives with the entry it belongs to: a table
keeps the members of one (position, entry, salt) together, the salt parting large entries. In a
round, owners compare their members with the new entries where they lie. Members that stay are
written back in place; only those that now belong to another entry are shuffled to it. The next
entries are means over the members that live there.

All sums are of whole numbers, so results depend on neither the order nor the place of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnsift.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vector components become multiples of 1 / SCALE.
SCALE = 4096
#: Vectors for each salt, and vectors compared at a time.
SALT_ROWS = 1000
ROWS_AT_ONCE = 4096

MEMBERS = "position INT, entry INT, salt INT, part ARRAY<INT>"


def whole_parts(vectors: pa.Array, length: int) -> np.ndarray:
    """Components as whole numbers, in an array of (vector, position, place in the part).

    Very large components are cut down so far that the error of a vector fits in 64 bits.
    """
    flat = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE)
    largest = int((2 ** 60 / length) ** 0.5)
    return np.clip(flat, -largest, largest).astype(np.int64).reshape(len(vectors), PARTS, length // PARTS)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest row of ``entries`` for each part, the lower of equals, and its squared distance."""
    best, least = np.zeros(len(parts), np.int64), None
    for number, entry in enumerate(entries):
        distance = ((parts - entry) ** 2).sum(axis=1)
        if least is None:
            least = distance
            continue
        nearer = distance < least
        best[nearer], least[nearer] = number, distance[nearer]
    return best, least


def _first_members(codebooks: np.ndarray, salts: int):
    """All parts with their nearest entry."""
    length = codebooks.shape[0] * codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            parts = whole_parts(batch["vector"], length)
            for position, entries in enumerate(codebooks):
                own = parts[:, position]
                yield _members(np.full(len(own), position), nearest_entries(own, entries)[0],
                               batch["place"].to_numpy() % salts, own)
    return run


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray, **more) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    columns = {"position": position, "entry": entry, "salt": salt}
    return pa.record_batch({c: pa.array(v.astype(np.int32)) for c, v in columns.items()}
                           | {"part": pa.ListArray.from_arrays(ends, pa.array(parts.astype(np.int32).ravel()))} | more)


def _choose_again(codebooks: np.ndarray):
    """All members with their nearest entry now, and whether that is another one than before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.asarray(batch["part"].flatten(), np.int64).reshape(batch.num_rows, -1)
            position, entry = batch["position"].to_numpy(), batch["entry"].to_numpy()
            chosen = np.empty(len(entry), np.int64)
            for p in np.unique(position):
                rows = position == p
                chosen[rows] = nearest_entries(parts[rows], codebooks[p])[0]
            yield _members(position, chosen, batch["salt"].to_numpy(), parts, moved=pa.array(chosen != entry))
    return run


def _at_their_owners(members: DataFrame) -> DataFrame:
    return stored(members.select("position", "entry", "salt", "part").repartition("position", "entry", "salt"), "members")


def means_of_members(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the rounded-down mean of its members; unused entries stay."""
    length = codebooks.shape[2]
    sums = (F.sum(F.col("part")[i].cast("bigint")).alias(f"sum{i}") for i in range(length))
    moved = codebooks.copy()
    for row in members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).collect():
        position, entry, n, *totals = row  # one row for each entry
        moved[position, entry] = [total // n for total in totals]
    return moved


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has components, all of them finite."""
    return vectors.filter((F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, place) for ``vectors`` (id, vector), which must be valid.

    At first the entries are the parts of the rows with the smallest ids. With fewer rows than
    entries there are fewer entries, and without rows none. Only vectors of the most frequent length
    take part, which has to be a multiple of the number of parts.
    """
    usual = (vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "length").first())
    if not usual:
        return np.zeros((PARTS, 0, 0), np.int64)
    length, n_rows = usual
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    rows = vectors.filter(F.size("vector") == length)
    place = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 31))
    first = rows.orderBy(F.col("id").asc_nulls_last(), place).limit(ENTRIES).select("vector").toArrow()
    codebooks = whole_parts(first["vector"].combine_chunks(), length).transpose(1, 0, 2).copy()
    rows, salts = rows.select(place.alias("place"), "vector"), -(-n_rows // SALT_ROWS)
    members = _at_their_owners(rows.mapInArrow(_first_members(codebooks, salts), MEMBERS))
    codebooks = means_of_members(members, codebooks)
    for _ in range(rounds - 1):
        chosen = stored(members.mapInArrow(_choose_again(codebooks), f"{MEMBERS}, moved BOOLEAN"),
                        "members", partition_by="moved")
        members = chosen.filter("not moved").drop("moved").unionByName(_at_their_owners(chosen.filter("moved")))
        codebooks = means_of_members(members, codebooks)
    return codebooks


def add_codes(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits for each part) and ``error`` (sum of squared distances) to ``vectors``.

    Both are null where a vector is not as long as the codebooks' ones. All columns of ``vectors``
    but ``vector`` stay.
    """
    length = codebooks.shape[0] * codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            fits = pc.equal(pc.list_value_length(batch["vector"]), length)
            parts = whole_parts(batch["vector"].filter(fits), length)
            numbers, errors = zip(*(nearest_entries(parts[:, p], entries) for p, entries in enumerate(codebooks)))
            digits = np.stack(numbers, axis=1).astype(np.uint8)
            places = np.cumsum(fits.to_numpy(zero_copy_only=False)) - 1
            at = pa.array(places, mask=~fits.to_numpy(zero_copy_only=False))
            yield pa.record_batch({c: batch[c] for c in kept} | {
                "code": pa.array([d.tobytes().hex() for d in digits], pa.string()).take(at),
                "error": pa.array(np.sum(errors, axis=0).astype(np.int64)).take(at)})

    schema = vectors.drop("vector").schema
    kept = schema.names
    return vectors.mapInArrow(run, T.StructType([*schema, T.StructField("code", T.StringType()),
                                                 T.StructField("error", T.LongType())]))


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all valid ``vectors`` (id, label, vector), with the summed error of each label.

    Rows whose vector is null or holds null or non-finite components are left out. Rows without a
    label count together. ``codebooks_sha256`` is a checksum of all entries.
    """
    valid = valid_vectors(vectors.select("id", "label", "vector"))
    codebooks = learn_codebooks(valid)
    coded = stored(add_codes(valid, codebooks), "vector_codes")
    # A small table of sums is broadcast; Spark knows the size of what is stored.
    sums = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, coded["label"].eqNullSafe(sums["of"])).select(
        "id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def corpus_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compress all embeddings to eight bytes each."""
    rows = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return compress_vectors(rows.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
                            ).withColumnRenamed("id", "vec_id")
