"""Hashed character n-grams of texts, and bounded samples to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns control characters into spaces.
PLAIN = bytes(32 if b < 32 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Keeps letters alone; every byte of a character beyond ASCII counts as one.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in PLAIN)
MULTIPLIER, SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def text_bytes(text: bytes, table: bytes) -> np.ndarray:
    """The words of ``text`` after translation by ``table``, with one space around each."""
    words = text.translate(table).split()
    return np.frombuffer(b" " + b" ".join(words) + b" " if words else b"", np.uint8).astype(np.uint32)


def ngram_buckets(data: np.ndarray, sizes: range, bits: int) -> np.ndarray:
    """Buckets below ``2 ** bits`` of all n-grams of the given sizes, repeats included."""
    found, rolling = [], data
    for n in range(2, sizes.stop):
        if len(data) < n:
            break
        rolling = rolling[:-1] * MULTIPLIER + data[n - 1:]
        if n in sizes:
            found.append((rolling * SPREAD) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, n_rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``n_rows`` documents, chosen by a hash of their doc_id.

    ``labels`` has columns doc_id and ``label``. Only this bounded list of ids is sent to all
    executors; texts don't move unless they are chosen.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("chosen"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("chosen"), "chosen", "label").limit(n_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
            .select("text", "label"))


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
