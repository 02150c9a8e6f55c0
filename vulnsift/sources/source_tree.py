"""Read staged checkouts from folder trees into rows, one per file.

Spark's file readers skip names starting with ``_`` or ``.`` and may skip empty files, which
would hide ``__init__.py`` files, ``.github`` folders and vendored code. Here tasks list the roots
and then read the files, through the file system that a root names: a plain path or a ``file://``
address on shared disks, ``hdfs://`` or an object store. The listing is cut into shares of about
equal size in bytes, so a large repository is read by many tasks, and a few large files don't pile
up in one of them.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from vulnsift import workspace

LISTED_SCHEMA = "target STRING, root STRING, path STRING, error STRING, share BIGINT"
TREE_SCHEMA = "target STRING, root STRING, file STRING, content BINARY, size_bytes BIGINT, error STRING"

#: Bytes of the files that one task reads, and that it holds before it passes them on.
SHARE_BYTES = 128 << 20
HELD_BYTES = 32 << 20
#: What opening a file costs, in bytes read meanwhile.
OPEN_BYTES = 1 << 16
LISTED_AT_ONCE = 10_000


def file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``root`` names, and its path there."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def _leads_out(system: fs.FileSystem, path: str, top: str) -> bool:
    """Whether a link in an untrusted checkout points at something outside of it."""
    if not isinstance(system, fs.LocalFileSystem) or path == top or not os.path.islink(path):
        return False
    return os.path.commonpath([os.path.realpath(path), os.path.realpath(top)]) != os.path.realpath(top)


def walk(root: str) -> Iterator[tuple[str, int, str | None]]:
    """Path, size and error of every file below ``root``, or of ``root`` itself if it is a file.

    A folder that can't be listed gives one row with the reason, and so does a link out of the
    root. Linked folders are not followed.
    """
    try:
        system, top = file_system(root)
        top = top.rstrip("/") or "/"
        found = system.get_file_info([top])
    except (OSError, ValueError) as e:
        yield root, 0, f"{type(e).__name__}: {e}"
        return
    if found[0].type == fs.FileType.NotFound:
        yield top, 0, "FileNotFoundError: no such file or folder"
        return
    while found:
        info = found.pop()
        if _leads_out(system, info.path, top):
            yield info.path, 0, "outside root"
        elif info.type == fs.FileType.File:
            yield info.path, info.size or 0, None
        elif info.type == fs.FileType.Directory:
            if info.path != top and isinstance(system, fs.LocalFileSystem) and os.path.islink(info.path):
                continue
            try:
                found += system.get_file_info(fs.FileSelector(info.path))
            except OSError as e:
                yield info.path, 0, f"{type(e).__name__}: {e}"


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, total, rows = TaskContext.get().partitionId() << 32, 0, []
    schema = pa.schema([(c, pa.string()) for c in ("target", "root", "path", "error")] + [("share", pa.int64())])
    for batch in batches:
        for target, root in zip(batch["target"].to_pylist(), batch["root"].to_pylist()):
            for path, size, error in walk(root):
                rows.append({"target": target, "root": root, "path": path, "error": error,
                             "share": first + total // SHARE_BYTES})
                total += size + OPEN_BYTES
                if len(rows) == LISTED_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(root: str, path: str, error: str | None) -> dict:
    """``file`` is the path below the root, or the name of a root that is a file."""
    system, top = file_system(root)
    name = path.removeprefix(top.rstrip("/")).lstrip("/") or os.path.basename(path)
    if error is None:
        try:
            with system.open_input_stream(path) as stream:
                data = stream.read()
            return {"file": name, "content": data, "size_bytes": len(data), "error": None}
        except OSError as e:
            error = f"{type(e).__name__}: {e}"
    return {"file": name, "content": None, "size_bytes": None, "error": error}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("target", pa.string()), ("root", pa.string()), ("file", pa.string()),
                        ("content", pa.binary()), ("size_bytes", pa.int64()), ("error", pa.string())])
    rows, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append({"target": row["target"], "root": row["root"],
                         **_read_file(row["root"], row["path"], row["error"])})
            held += rows[-1]["size_bytes"] or 0
            if held > HELD_BYTES or len(rows) == LISTED_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_source_tree(roots: DataFrame) -> DataFrame:
    """All regular files under each ``(target, root)``, recursively, with exact bytes.

    Hidden and underscore folders, ``__init__.py`` and zero-byte files are included. What can't be
    read, be it a file, a folder or a missing root, gives a row with an ``error`` and no content.
    """
    spark = roots.sparkSession
    path = workspace.fresh_path(spark, "listings")
    # The table of roots is small and would be listed by a single task.
    dealt = roots.select("target", "root").repartition(4 * spark.sparkContext.defaultParallelism)
    dealt.mapInArrow(_list_files, LISTED_SCHEMA).write.parquet(path)
    listed = spark.read.schema(LISTED_SCHEMA).parquet(path)
    shares = listed.select("share").distinct().count()
    return listed.repartition(max(shares, 1), "share").mapInArrow(_read_files, TREE_SCHEMA)


# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
