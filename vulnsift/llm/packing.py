"""Packing documents into as few training sequences of a fixed length as possible.

Only the lengths of the pieces matter, and there are no more than ``capacity`` of them. So the
packing is planned on the number of pieces of each length, whatever the size of the corpus, and
the pieces then take the planned places in parallel.

The plan first applies dominance (Martello and Toth): with the longest piece left, a partner
that is at least as long as anything else the sequence could still take is as good as any other
choice, so that pair is fixed for good. What no such pair settles goes to the fullest open
sequence that has room (best fit), longest pieces first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsift.llm.chunks import slices
from vulnsift.llm.storage import read_documents, stored
from vulnsift.llm.tokenizer import default_tokenizer, share_tokenizer, token_ids

CAPACITY = 1024
#: Bytes of text whose ids a worker holds at a time.
TEXT_AT_ONCE = 2 << 20
PIECES = ("doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
          "task INT, nth BIGINT")
PLACED = ("doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
          "sequence_id BIGINT, offset BIGINT")

#: Some equal sequences: how many, and the (length, number) of the pieces in each.
Group = tuple[int, list[tuple[int, int]]]


def _most_from_several(left: np.ndarray, room: int) -> int:
    """Upper bound of what two or more pieces can fill of ``room``."""
    sizes = np.flatnonzero(left[:room + 1]).tolist()
    if not sizes or 2 * sizes[0] > room:
        return 0
    within = (1 << (room + 1)) - 1
    one = sum(1 << s for s in sizes)
    several = 0
    for s in sizes:
        several |= one << s
    several &= within
    while True:
        more = several
        for s in sizes:
            more |= (more << s) & within
        if more == several:
            return several.bit_length() - 1
        several = more


def fix_dominating(left: np.ndarray, capacity: int) -> list[Group]:
    """Take from ``left`` (pieces by length) the sequences that an optimum can contain."""
    fixed: list[Group] = []
    for size in range(capacity, 0, -1):
        while left[size]:
            room = capacity - size
            left[size] -= 1  # the piece itself is no partner of its own
            partners = np.flatnonzero(left[:room + 1])
            partner = int(partners[-1]) if len(partners) else 0
            dominates = partner == room or _most_from_several(left, room) <= partner
            left[size] += 1
            if not dominates:
                break
            if not partner:
                n = int(left[size])
            elif partner == size:
                n = int(left[size]) // 2
            else:
                n = int(min(left[size], left[partner]))
            left[size] -= n
            if partner:
                left[partner] -= n
            fixed.append((n, [(size, 1), (partner, 1)] if partner else [(size, 1)]))
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Group]:
    """Pack ``left`` longest first, each piece into the fullest sequence with room for it."""
    open_groups: dict[int, list[Group]] = defaultdict(list)
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            room = min((r for r, groups in open_groups.items() if r >= size and groups),
                       default=capacity)
            count, inside = open_groups[room].pop() if open_groups[room] else (n, [])
            each = min(room // size, n)  # a sequence stays the fullest while it has room
            taken = min(count, n // each)
            if inside and count > taken:
                open_groups[room].append((count - taken, inside))
            open_groups[room - each * size].append((taken, [*inside, (size, each)]))
            n -= taken * each
    return [group for groups in open_groups.values() for group in groups]


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces in a sequence, first sequence, offset there)."""
    left = counts.copy()
    groups = fix_dominating(left, capacity)
    groups += best_fit(left, capacity)
    ranks, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for n, inside in groups:
        offset = 0
        for size, each in inside:
            rows.append((size, ranks[size], each, sequence, offset))
            ranks[size] += n * each
            offset += size * each
        sequence += n
    return np.array(rows, np.int64).reshape(-1, 5)


def _cutter(shared: Broadcast, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (part for batch in batches for part in slices(batch, TEXT_AT_ONCE)):
            ids, ends = token_ids(shared, batch["text"])
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            stops = ends[1:] + np.arange(1, batch.num_rows + 1)
            sizes = np.diff(ends) + 1
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(batch.num_rows), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            # Whole pieces come last, so only the first can be shorter.
            stop = sizes[doc] - (n[doc] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            length = stop - start
            base = (stops - sizes)[doc]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(base + start, base + stop)]
            nth = np.empty(len(doc), np.int64)
            order = np.argsort(length, kind="stable")
            held = np.bincount(length, minlength=capacity + 1)
            nth[order] = np.arange(len(doc)) + np.repeat(seen - (np.cumsum(held) - held), held)
            seen += held
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(length),
                "ids_crc32": pa.array(sums, pa.int64()),
                "task": pa.array(np.full(len(doc), task), pa.int32()), "nth": pa.array(nth)})
    return cut


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what is longer than ``capacity`` ids.

    A null text counts as empty and still has its end id. ``task`` and ``nth`` number the
    pieces of each length within the task that made them.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored(rows.mapInArrow(_cutter(shared, capacity, end_id), PIECES), "pieces")


def _placer(plan: Broadcast, capacity: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, each, sequence, offset = plan.value.T
        scale = int(first.max(initial=0)) + 1
        keys = size * scale + first
        order = np.argsort(keys)
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = order[np.searchsorted(keys[order], length * scale + np.minimum(rank, scale - 1),
                                       side="right") - 1]
            nth = rank - first[at]
            kept = {c: batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(kept | {
                "sequence_id": pa.array(sequence[at] + nth // each[at]),
                "offset": pa.array(offset[at] + nth % each[at] * length)})
    return place


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece of :func:`cut_pieces` its sequence and its offset there.

    Offsets in a sequence have no gaps. An empty table stays empty.
    """
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    bases = held.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity`
        counts[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _placer(plan, capacity), PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2,
                   capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their places in the packed training sequences."""
    return pack_pieces(cut_pieces(docs, tokenizer, end_id, capacity), capacity)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read_documents(spark, base_dir), default_tokenizer())
