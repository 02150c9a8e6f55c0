"""Short fingerprints of texts whose likeness estimates how many word shingles two texts share.

One hash of each shingle picks a bin and competes there for the smallest value (one-permutation
MinHash). A text with few shingles leaves bins empty; each borrows the value of a bin that a fixed
random sequence of its own finds filled first (optimal densification). Only four bits of a bin are
kept, so one bin in sixteen agrees by chance, and :func:`likeness` corrects for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.chunks import slices, spans
from vulnsift.llm.storage import read_documents

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
#: Bits kept of a bin.
KEPT_BITS = 4
EMPTY = ~np.uint64(0)
#: Texts hashed at a time are no more than these, since each needs a row of bins.
ROWS_AT_ONCE = 2048
TEXT_AT_ONCE = 2 << 20

_random = np.random.default_rng(13)
WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
BIN_KEYS = _random.integers(0, 1 << 63, BINS, np.uint64)
#: Where an empty bin looks first and how far it goes on; an odd step reaches every bin.
FIRST_LOOK = _random.integers(0, BINS, BINS)
STEP = _random.integers(0, BINS // 2, BINS) * 2 + 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, and the number of each text's shingles.

    Words are parted by ASCII white space. Fewer words than a shingle holds are one shingle.
    """
    from xxhash import xxh64_intdigest

    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(real)).dictionary_encode()
    known = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    sizes = np.diff(ends)
    # Room after each text, so that no shingle reaches into the next one.
    starts = ends[:-1] + (SHINGLE_WORDS - 1) * np.arange(len(sizes))
    padded = np.zeros(int(ends[-1]) + (SHINGLE_WORDS - 1) * len(sizes), np.uint64)
    padded[spans(starts, sizes)] = known[np.asarray(coded.indices)]
    counts = np.maximum(sizes - (SHINGLE_WORDS - 1), np.minimum(sizes, 1))
    at = spans(starts, counts)
    return _mixed(sum(padded[at + i] * factor for i, factor in enumerate(WORD_FACTORS))), counts


def fill_empty_bins(values: np.ndarray) -> None:
    """Give each empty bin of a row (a text) the value of a filled one; a row without any stays empty."""
    filled = values != EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    look = FIRST_LOOK[column]
    while len(row):
        found = filled[row, look]
        values[row[found], column[found]] = values[row[found], look[found]]
        row, column, look = row[~found], column[~found], look[~found]
        look = (look + STEP[column]) % BINS


def bin_codes(texts: pa.Array) -> np.ndarray:
    """For each text the kept bits of every bin; all are 0 where there is no word."""
    hashes, counts = shingle_hashes(texts)
    values = np.full(len(texts) * BINS, EMPTY)
    places = np.repeat(np.arange(len(texts)) * BINS, counts) + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    np.minimum.at(values, places, hashes << np.uint64(BIN_BITS))
    values = values.reshape(-1, BINS)
    fill_empty_bins(values)
    # With the bin's own key, a value that fills many bins agrees by chance in some of them, not in all.
    codes = (_mixed(values ^ BIN_KEYS) >> np.uint64(64 - KEPT_BITS)).astype(np.uint8)
    codes[counts == 0] = 0
    return codes


def packed(codes: np.ndarray) -> np.ndarray:
    """Two bins in each byte."""
    return codes[:, ::2] << KEPT_BITS | codes[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share (0 to 1) of common shingles, from the bins of two texts in each row."""
    chance = 1 / (1 << KEPT_BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _parts(rows: pa.Array | pa.RecordBatch) -> Iterator:
    for part in slices(rows, TEXT_AT_ONCE):
        yield from (part.slice(at, ROWS_AT_ONCE) for at in range(0, len(part), ROWS_AT_ONCE))


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (256 bytes) of each row of ``docs``.

    A null text counts as empty, and the fingerprint of a text without words is zero. Equal texts
    have equal fingerprints. Other columns are left out, and an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch)):
            codes = packed(bin_codes(pc.fill_null(part["text"], "")))
            yield pa.record_batch({"doc_id": part["doc_id"],
                                   "fingerprint": pa.array([c.tobytes() for c in codes], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id BIGINT, fingerprint BINARY")


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in ranges of ascending doc_id, one to a partition.

    After the last row of a range comes a copy (``copied``) of the first row of the next range, and
    after the last range one of the very first row. So whatever needs a document and the one after
    it can work on each range alone. Rows without a doc_id come first; those that share one follow
    each other in the order of their texts' hashes.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       key.alias("key"))
    shares = [i / ranges for i in range(ranges)]
    # A range begins at a key that exists, so its first row is known without looking at the others.
    firsts = sorted(set(rows.select("key").approxQuantile("key", shares, 0.1 / ranges)))
    if not firsts:
        return rows.select("doc_id", "text", F.lit(False).alias("copied"))
    bounds, place = F.lit(firsts), F.col("key").cast("double")
    steps = [1 << i for i in reversed(range(len(firsts).bit_length()))]
    # Binary search for the last range that begins at or before the key.
    number = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step) <= place, at + step).otherwise(at))
    rows = rows.withColumn("range", number)
    before = F.pmod(F.col("range") - 1, F.lit(len(firsts)))
    own = F.struct(F.col("range"), F.lit(False).alias("copied"))
    copy = F.struct(before.alias("range"), F.lit(True).alias("copied"))
    begins = F.get(bounds, F.col("range")) == place
    return (rows.withColumn("at", F.explode(F.when(begins, F.array(own, copy)).otherwise(F.array(own))))
            .select("doc_id", "text", "key", "at.copied", F.col("at.range").alias("range"))
            .repartitionById(len(firsts), "range")
            .sortWithinPartitions("copied", "key", F.xxhash64("text")).select("doc_id", "text", "copied"))


def _with_first_after(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part followed by the first row of the next part."""
    before = None
    for part in parts:
        if before:
            yield pa.concat_batches([before, part.slice(0, 1)])
        before = part
    if before:
        yield before


def _compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in _parts(batch))
    for part in _with_first_after(parts):
        texts = part["text"].to_pylist()
        edited = []
        for text, following in zip(texts, texts[1:]):
            replaced = len(text) // 4
            edited.append(text[:len(text) - replaced] + following[:replaced])
        codes, edited_codes = bin_codes(part["text"]), bin_codes(pa.array(edited, pa.string()))
        n = len(edited)
        rows = pa.record_batch({
            "doc_id": part["doc_id"].slice(0, n), "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([c.tobytes().hex() for c in packed(codes[:n])], pa.string()),
            "edited_fingerprint": pa.array([c.tobytes().hex() for c in packed(edited_codes)], pa.string()),
            "near_edited": pa.array(likeness(codes[:n], edited_codes)),
            "near_next": pa.array(likeness(codes[:n], codes[1:]))})
        yield rows.filter(pc.invert(part["copied"].slice(0, n)))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` and an edited version of it, and estimate their likeness.

    In the edited version the last quarter of the characters gives way to the first characters of
    the next document, in the order of :func:`in_order_with_next`. ``near_edited`` and ``near_next``
    are the text's estimated likeness to its edited version and to the next document. Two texts
    without words are alike (1). A single document is its own next one.
    """
    return in_order_with_next(docs).mapInArrow(
        _compare_edited, "doc_id BIGINT, n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, "
        "edited_fingerprint STRING, near_edited DOUBLE, near_next DOUBLE")


def corpus_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_edited(read_documents(spark, base_dir))
