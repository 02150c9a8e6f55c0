"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints within ``distance`` bits agree in at least two of ``distance + 2`` blocks, so each
goes to one group for every two blocks. In a group the fingerprints lie in Gray order, in which
neighbours share most bits. Runs of neighbours get a parent that holds the bits they all share,
and so on upwards. A search adds up differences from the top and drops a parent with all that
is below it as soon as the sum exceeds ``distance``.

A group with too many fingerprints is parted further: the bits that its key leaves open are cut
into ``distance + 1`` parts, one of which two near fingerprints must share as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.components import connected_components
from vulnsift.llm.storage import read_documents, stored

SHINGLE_WORDS = 3
DISTANCE = 2
GROUP_SIZE = 4096
FANOUT = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the bits of all shingle hashes; ASCII case and white space don't count."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and fingerprint (as BIGINT) of each text; a null or empty text gives 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.binary()), b"")
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                                np.uint64, len(texts))
            yield pa.record_batch({"doc_id": batch["doc_id"], "code": pa.array(found.view(np.int64))})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id BIGINT, code BIGINT")


class GrayIndex:
    """Codes in Gray order below parents that hold what their children share."""

    def __init__(self, codes: np.ndarray):
        shift, rank = np.uint64(1), codes.copy()  # inverse of the Gray code
        while shift < 64:
            rank ^= rank >> shift
            shift *= np.uint64(2)
        self.order = np.argsort(rank)
        patterns, masks = codes[self.order], np.full(len(codes), ~np.uint64(0))
        self.levels = [(patterns, masks)]
        while len(patterns) > FANOUT:
            cuts = np.arange(0, len(patterns), FANOUT)
            all_set = np.bitwise_and.reduceat(patterns & masks, cuts)
            all_clear = np.bitwise_and.reduceat(~patterns & masks, cuts)
            shared = all_set | all_clear
            above = np.repeat(shared, FANOUT)[:len(patterns)]
            self.levels[-1] = (patterns, masks & ~above)  # what is shared is counted above
            patterns, masks = all_set, shared
            self.levels.append((patterns, masks))

    def near(self, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``codes``, position in the indexed codes) within ``distance``."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
        sums = np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            patterns, masks = self.levels[level]
            sums = sums + np.bitwise_count((codes[query] ^ patterns[node]) & masks[node])
            near = sums <= distance
            query, node, sums = query[near], node[near], sums[near]
            if level:
                query, sums = np.repeat(query, FANOUT), np.repeat(sums, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(self.levels[level - 1][0])
                query, node, sums = query[there], node[there], sums[there]
        return query, self.order[node]


def _linked_to(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each code the first position of its component within the group."""
    index, first = GrayIndex(codes), np.arange(len(codes))
    pairs = [index.near(codes[at:at + 256], distance) for at in range(0, len(codes), 256)]
    a = np.concatenate([q + 256 * i for i, (q, _) in enumerate(pairs)])
    b = np.concatenate([n for _, n in pairs])
    while True:
        low = first.copy()
        np.minimum.at(low, a, first[b])
        low = low[low]
        if (low == first).all():
            return first
        first = low


def _link(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups arrive one after the other; the last of a batch may go on in the next."""
        rest = None
        for batch in _with_end(batches):
            new = np.empty((0, 3), np.int64) if batch is None else np.column_stack(
                [batch[c].to_numpy() for c in ("mask", "key", "code")])
            rows = new if rest is None else np.concatenate([rest, new])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts = np.concatenate([[0], cuts]).astype(np.int64)
            if batch is not None:
                rest, rows, starts = rows[starts[-1]:], rows[:starts[-1]], starts[:-1]
            if not len(rows):
                continue
            codes, sizes = rows[:, 2], np.diff(starts, append=len(rows))
            a, b = [codes[:0]], [codes[:0]]
            small = np.repeat(np.where(sizes <= FANOUT, starts + sizes, 0), sizes)
            for step in range(1, FANOUT):  # a group no larger than one node is compared directly
                at = np.flatnonzero(np.arange(len(rows)) + step < small)
                at = at[np.bitwise_count((codes[at] ^ codes[at + step]).view(np.uint64)) <= distance]
                a.append(codes[at])
                b.append(codes[at + step])
            for start, size in zip(starts[sizes > FANOUT], sizes[sizes > FANOUT]):
                group = codes[start:start + size]
                first = _linked_to(group.view(np.uint64), distance)
                moved = first != np.arange(size)
                a.append(group[moved])
                b.append(group[first[moved]])
            yield pa.record_batch({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(bits: list[int], n: int) -> list[int]:
    """``bits`` as ``n`` masks of nearly equal size."""
    return [sum(1 << b for b in bits[i * len(bits) // n:(i + 1) * len(bits) // n]) for i in range(n)]


def near_links(codes: DataFrame, distance: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links (a, b) that join exactly the ``code`` values within ``distance`` bits of each other.

    Directly or over others: a group of near codes gets a link for each code, not for each pair.
    """
    masks = [x | y for x, y in combinations(_parts(list(range(64)), distance + 2), 2)]
    rows = codes.distinct().select(
        "code", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    rows = rows.withColumn("key", F.col("code").bitwiseAND(F.col("mask")))
    links = None
    while True:
        sizes = stored(rows.groupBy("mask", "key").agg(F.count("*").alias("n"))
                       .filter(F.col("n") > group_size), "large_groups")
        finer = {m: _parts([b for b in range(64) if not m >> b & 1], distance + 1) for m in masks}
        large = not sizes.isEmpty() and all(all(p) for p in finer.values())
        whole = rows.join(sizes, ["mask", "key"], "left_anti") if large else rows
        found = (whole.repartition("mask", "key").sortWithinPartitions("mask", "key")
                 .mapInArrow(_link(distance), "a BIGINT, b BIGINT"))
        links = found if links is None else links.unionByName(found)
        if not large:
            return links
        table = F.create_map(*(
            c for m, parts in finer.items()
            for c in (F.lit(_signed(m)), F.array(*(F.lit(_signed(m | p)) for p in parts)))))
        rows = (rows.join(sizes.select("mask", "key"), ["mask", "key"], "left_semi")
                .select("code", F.explode(table[F.col("mask")]).alias("mask")))
        rows = rows.withColumn("key", F.col("code").bitwiseAND(F.col("mask")))
        masks = sorted({m | p for m, parts in finer.items() for p in parts})


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     distance: int = DISTANCE) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id that near copies lead to.

    A null text counts as empty, and all empty texts are copies of each other. A null doc_id
    names no component unless its component has no other. Repeated rows stay repeated.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = found.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    low = connected_components(near_links(found.select("code"), distance))
    joined = firsts.join(low, firsts["code"] == low["a"], "left").select(
        "code", "doc_id", F.coalesce("low", "code").alias("low"))
    names = joined.groupBy("low").agg(F.min("doc_id").alias("component_id"))
    classes = joined.join(names, "low").select("code", "component_id")
    return found.join(classes, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near copies, columns unchanged.

    The smallest doc_id stays, and a row without one only where no row of the group has any. Rows
    are told apart by a key of their own, so a doc_id may repeat.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "rows")
    groups = find_near_copies(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, distance)
    named = groups.select(F.col("doc_id").alias("key"), "component_id").join(
        rows.select("key", "row.doc_id"), "key")
    kept = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    return rows.join(kept.select("first.key"), "key", "left_semi").select("row.*")


def corpus_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return find_near_copies(read_documents(spark, base_dir))
