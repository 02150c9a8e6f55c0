"""Finding documents with the same text, byte for byte, in compressed radix tries.

A first pass enters the texts of each task into a Patricia trie, so a text travels once for
each task that holds it, however many copies there are. The texts then meet in partitions by
length and content hash, in this order, and are entered into a trie again under a key of
length, hash and text. A subtree below a finished length and hash can gain no more texts, so it
leaves memory as result rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnsift.llm.storage import read_documents, stored

#: Bytes of text that a task holds before it passes on what it has found.
HELD_BYTES = 64 << 20
#: What a text takes in a trie besides its bytes.
NODE_BYTES = 500
LOWEST = -(1 << 63)


class PatriciaTrie:
    """Byte strings to values. A branch is a range of a stored key, never a copied part."""

    def __init__(self):
        self.root = (b"", 0, {}, [])  # key, where the branch ends, children, value

    def entry(self, key: bytes) -> list:
        """The value list of ``key``, empty if the key is new."""
        end, node, at = len(key), self.root, 0
        while at < end:
            child = node[2].get(key[at])
            if child is None:
                leaf = (key, end, {}, [])
                node[2][key[at]] = leaf
                return leaf[3]
            held, stop = child[0], child[1]
            if key[at:stop] != held[at:stop]:
                low, high = at + 1, min(stop, end)  # the branch parts within these bounds
                while low < high:
                    middle = (low + high + 1) // 2
                    if key[at:middle] == held[at:middle]:
                        low = middle
                    else:
                        high = middle - 1
                fork = (held, low, {held[low]: child}, []) if low < stop else child
                node[2][key[at]] = fork
                child, stop = fork, low
            node, at = child, stop
        return node[3]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document; the largest doc_id of a text carries the whole row."""
    task, nodes, held, size = TaskContext.get().partitionId(), 0, [], 0

    def found() -> Iterator[pa.RecordBatch]:
        nonlocal nodes, held, size
        rows = pa.Table.from_batches(held).combine_chunks()["row"]
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        texts = pc.fill_null(rows.field("text").cast(pa.binary()), b"").to_pylist()
        ids = rows.field("doc_id").cast(pa.int64())
        trie, values, node_of = PatriciaTrie(), [], []
        for row, (text, doc_id) in enumerate(zip(texts, pc.fill_null(ids, LOWEST).to_pylist())):
            value = trie.entry(text)
            if not value:
                value += [len(values), doc_id, row, 0]
                values.append(value)
            elif doc_id > value[1]:
                value[1:3] = doc_id, row
            value[3] += 1
            node_of.append(nodes + value[0])
        owner, copies = [None] * len(texts), [None] * len(texts)
        for _, _, row, n in values:
            owner[row], copies[row] = row, n
        nodes += len(values)
        held, size = [], 0
        yield pa.record_batch({
            "doc_id": ids, "copies": pa.array(copies, pa.int64()),
            "node": pa.array([(task << 40) + n for n in node_of], pa.int64()),
            "row": rows.take(pa.array(owner, pa.int64()))})

    for batch in batches:
        held.append(batch)
        size += batch.nbytes + NODE_BYTES * batch.num_rows
        if size > HELD_BYTES:
            yield from found()
    if held:
        yield from found()


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node, largest doc_id, size and digest of every text; rows come by length and hash."""
    trie, values, last, held = PatriciaTrie(), [], None, 0

    def finished() -> pa.RecordBatch:
        rows = [(node, keep_id, size, sha, i == 0)
                for keep_id, size, sha, nodes in values for i, node in enumerate(nodes)]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.record_batch({
            "node": pa.array(columns[0], pa.int64()), "keep_id": pa.array(columns[1], pa.int64()),
            "group_size": pa.array(columns[2], pa.int64()),
            "text_sha256": pa.array(columns[3], pa.string()), "wins": pa.array(columns[4], pa.bool_())})

    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("length", "hash", "text", "doc_id", "copies", "node")]
        for length, content, text, doc_id, copies, node in zip(*columns):
            prefix = length.to_bytes(8) + content.to_bytes(8, signed=True)
            if prefix != last and held > HELD_BYTES:
                yield finished()
                trie, values, held = PatriciaTrie(), [], 0
            last = prefix
            value = trie.entry(prefix + text)
            if not value:
                value += [doc_id, 0, hashlib.sha256(text).hexdigest(), []]
                values.append(value)
                held += len(text) + NODE_BYTES
            value[1] += copies
            value[3].append(node)
    yield finished()


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every text; rows come by length and hash."""
    trie, last, size = PatriciaTrie(), None, 0
    for batch in batches:
        new = []
        texts = pc.fill_null(batch["row"].field("text").cast(pa.binary()), b"").to_pylist()
        for length, content, text in zip(batch["length"].to_pylist(), batch["hash"].to_pylist(), texts):
            prefix = length.to_bytes(8) + content.to_bytes(8, signed=True)
            if prefix != last and size > HELD_BYTES:
                trie, size = PatriciaTrie(), 0
            last = prefix
            value = trie.entry(prefix + text)
            new.append(not value)
            if not value:
                value.append(True)
                size += len(text) + NODE_BYTES
        yield batch.select(["row"]).filter(pa.array(new, pa.bool_()))


def _local_tries(docs: DataFrame) -> DataFrame:
    row = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in ("doc_id", "copies", "node")),
                           T.StructField("row", row.schema["row"].dataType)])
    return stored(row.mapInArrow(_gather, schema), "copies")


def _by_content(local: DataFrame, *columns) -> DataFrame:
    """Rows that carry a text, by length and hash, the one that stays first."""
    text = F.coalesce("row.text", F.lit(""))
    rows = local.filter("copies is not null").select(
        F.octet_length(text).cast("bigint").alias("length"), F.xxhash64(text).alias("hash"),
        "doc_id", "node", *columns)
    return rows.repartition("length", "hash").sortWithinPartitions(
        "length", "hash", F.desc_nulls_last("doc_id"), "node")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), which document of the same text stays.

    That is the one with the largest ``doc_id``; a null doc_id comes after all others, and of
    repeated rows one stays. A null text counts as empty. An empty table gives an empty result.
    """
    local = _local_tries(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    text = F.coalesce("row.text", F.lit("")).cast("binary").alias("text")
    classes = _by_content(local, text, "copies").mapInArrow(
        _classes, "node BIGINT, keep_id BIGINT, group_size BIGINT, text_sha256 STRING, wins BOOLEAN")
    members = local.select("doc_id", "node", F.col("copies").isNotNull().alias("leads"))
    return members.join(classes, "node").select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & F.col("wins")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, chosen as in :func:`find_copies`, columns unchanged."""
    rows = _by_content(_local_tries(docs), "row")
    return rows.mapInArrow(_first_rows, rows.select("row").schema).select("row.*")


def corpus_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of exact copies among all documents."""
    return find_copies(read_documents(spark, base_dir))
