"""Token ids of a corpus in Arrow files that training jobs map into memory.

Each file holds one range of documents in ascending ``doc_id`` order: record batches with a
column ``ids`` (fixed-size lists, 16-bit where the vocabulary allows) and a column ``mask``
(false where the last sequence is padded). Every batch but the last has the same number of
sequences, so the place of any sequence or token follows from its number, without a copy.
A Parquet index says where each document lies; a file that it does not name, such as one left
by a task that failed, is not part of the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsift.llm.storage import read_documents, stored
from vulnsift.llm.tokenizer import default_tokenizer, share_tokenizer, token_ids, vocabulary_size
from vulnsift.workspace import fresh_path

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
INDEX = "shard INT, file STRING, doc_id BIGINT, file_start BIGINT, n_tokens BIGINT"


class TokenFileWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, kind: np.dtype, length: int):
        system, name = fs.FileSystem.from_uri(path)
        self.kind, self.length = kind, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n_waiting += len(ids)
        size = BATCH_SEQUENCES * self.length
        if self.n_waiting >= size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // size * size
            for at in range(0, whole, size):
                self._write(ids[at:at + size])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[:len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns],
            schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.file.close()
        self.sink.close()


class TokenFile:
    """Random access to the sequences of one file; a local file is mapped, not read."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _batch(self, number: int) -> pa.RecordBatch:
        if number != self.at:
            self.at, self.batch = number, self.file.get_batch(number)
        return self.batch

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch = self._batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return (batch["ids"][row].values.to_numpy(),
                batch["mask"][row].values.to_numpy(zero_copy_only=False))

    def tokens(self, start: int, length: int) -> Iterator[np.ndarray]:
        """Views that together hold ``length`` ids from position ``start`` on."""
        size = BATCH_SEQUENCES * self.length
        while length:
            ids = self._batch(start // size)["ids"].values.to_numpy()
            part = ids[start % size:start % size + length]
            yield part
            start, length = start + len(part), length - len(part)


def _writer(shared: Broadcast, folder: str, kind: np.dtype, length: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, at = TaskContext.get().partitionId(), None, 0
        name = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or TokenFileWriter(name, kind, length)
            ids, ends = token_ids(shared, batch["text"])
            out.add(np.insert(ids, ends[1:], end_id))
            sizes = np.diff(ends) + 1
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            n = batch.num_rows
            yield pa.record_batch({"shard": pa.array([shard] * n, pa.int32()),
                                   "file": pa.array([name] * n), "doc_id": batch["doc_id"],
                                   "file_start": pa.array(starts), "n_tokens": pa.array(sizes)})
        if out:
            out.close()
    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files and return their index.

    A null text counts as empty; every document ends with ``end_id``. Rows without a doc_id
    come first, and repeated doc_ids follow each other in the order of their texts' hashes.
    An empty table gives an empty index and no file.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    size = max(vocabulary_size(shared), end_id + 1)
    kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    folder = fresh_path(spark, "llm/token_files")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(rows.mapInArrow(_writer(shared, folder, kind, length, end_id), INDEX),
                  "token_index")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        sums = []
        for name, start, length in zip(batch["file"].to_pylist(), batch["file_start"].to_pylist(),
                                       batch["n_tokens"].to_pylist()):
            if name != path:
                path, file = name, TokenFile(name)
            crc = 0
            for ids in file.tokens(start, length):
                crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
            sums.append(crc)
        yield pa.record_batch({"doc_id": batch["doc_id"], "start": batch["start"],
                               "n_tokens": batch["n_tokens"],
                               "ids_crc32": pa.array(sums, pa.int64())})


def token_file_digests(index: DataFrame) -> DataFrame:
    """Read every document's ids back from its file: its place in the corpus and a checksum."""
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = index.join(bases, "shard").withColumn("start", F.col("base") + F.col("file_start"))
    return placed.select("file", "file_start", "doc_id", "start", "n_tokens").mapInArrow(
        _read_back, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def corpus_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, ended by id 0, and report what the files hold."""
    index = write_token_files(read_documents(spark, base_dir), default_tokenizer(), end_id=0)
    return token_file_digests(index)
