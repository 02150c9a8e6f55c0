"""Byte-level BPE by backtracking over longest matches, and decoding by an offset table.

Merging pairs in order of rank gives the only sequence of tokens in which every two neighbours
are compatible: left alone, their own merges never join bytes across the border between them.
So a text can be encoded from left to right. An Aho-Corasick automaton finds the longest token
at each byte; a token that is incompatible with the one before it gives way to its next
shorter prefix, and where none is left the encoder steps back and never tries that byte again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.chunks import PieceMemory, encode_texts, spans
from vulnsift.llm.storage import read_documents
from vulnsift.llm.tokenizer import default_tokenizer, share_tokenizer

#: How this family of tokenizers parts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60
DIGESTS = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BacktrackingBpe:
    """Encoder and decoder built from a ``tokenizers`` file with a byte-level BPE model.

    Inside, a token is text in which each character is one byte.
    """

    def __init__(self, text: str):
        import ahocorasick
        import regex

        file = json.loads(text)
        shown = str.maketrans({c: chr(b) for c, b in byte_characters().items()})
        self.ids = {t.translate(shown): i for t, i in file["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        for content in self.special:
            self.ids.pop(content, None)
        self.parts = regex.compile(SPLIT).findall
        self.around_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.rank = {(a.translate(shown), b.translate(shown)): r for r, (a, b) in enumerate(merges)}
        # The parts of a token that at some time end at its right (left) border, each with the
        # rank of the merge that takes it up.
        self.right: dict[str, list[tuple[str, int]]] = {t: [(t, NEVER)] for t in self.ids}
        self.left: dict[str, list[tuple[str, int]]] = {t: [(t, NEVER)] for t in self.ids}
        for (a, b), r in self.rank.items():
            self.right[a + b] = [(a + b, NEVER), (b, r), *self.right[b][1:]]
            self.left[a + b] = [(a + b, NEVER), (a, r), *self.left[a][1:]]
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), "")
                        for t in self.ids}
        self.longest = ahocorasick.Automaton()
        for t in self.ids:
            self.longest.add_word(t[::-1], t)
        self.longest.make_automaton()
        self.known_pairs: dict[tuple[str, str], bool] = {}
        self.known_parts: dict[str, list[int]] = {}

        contents = {i: t.encode("latin-1") for t, i in self.ids.items()}
        contents |= {i: t.encode() for t, i in self.special.items()}
        held = [contents.get(i, b"") for i in range(max(contents) + 1)]
        self.sizes = np.fromiter(map(len, held), np.int64, len(held))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(held), np.uint8)

    def compatible(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when their bytes are merged together."""
        found = self.known_pairs.get((a, b))
        if found is None:
            rank = self.rank
            found = not any(
                (r := rank.get((x, y), NEVER)) < taken_x and r <= taken_y and r < NEVER
                for x, taken_x in self.right[a] for y, taken_y in self.left[b])
            if len(self.known_pairs) < 1_000_000:
                self.known_pairs[a, b] = found
        return found

    def encode_part(self, part: str) -> list[int]:
        if part in self.ids:
            return [self.ids[part]]
        n = len(part)
        longest = [""] * (n + 1)
        for end, token in self.longest.iter(part[::-1]):
            if len(token) > len(longest[n - 1 - end]):
                longest[n - 1 - end] = token
        tokens: list[str] = []
        dead = bytearray(n + 1)
        at, token = 0, longest[0]
        while at < n:
            while token and (dead[at + len(token)]
                             or tokens and not self.compatible(tokens[-1], token)):
                token = self.shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                token = longest[at]
            else:
                dead[at] = 1
                token = tokens.pop()
                at -= len(token)
        return [self.ids[t] for t in tokens]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.around_special(text) if self.around_special else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for part in self.parts(piece):
                found = self.known_parts.get(part)
                if found is None:
                    found = self.encode_part(part.encode().decode("latin-1"))
                    if len(self.known_parts) < 500_000:
                        self.known_parts[part] = found
                ids += found
        return ids

    def encode_many(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode(t) for t in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, each copied from its place in the table of all tokens."""
        return self.bytes[spans(self.offsets[ids], self.sizes[ids])].tobytes()


def _digester(shared: Broadcast):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "bpe" not in kept:
            kept["bpe"] = BacktrackingBpe(kept["file"])
            kept["pieces"] = PieceMemory(kept["bpe"].encode_many)
        for batch in batches:
            ids, ends = encode_texts(kept["pieces"], batch["text"])
            ids = ids.astype("<u4")
            of_ids, of_text = [], []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                of_ids.append(hashlib.sha256(ids[a:b]).hexdigest())
                text = kept["bpe"].decode(ids[a:b]).decode("utf-8", "replace")
                of_text.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(ends)),
                                   "ids_sha256": pa.array(of_ids, pa.string()),
                                   "decoded_sha256": pa.array(of_text, pa.string())})
    return digest


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text) and digest both results.

    A null text counts as empty; a row without a doc_id keeps its null. Repeated rows give
    repeated results, an empty table none.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_digester(shared), DIGESTS)


def corpus_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that encoding and decoding all documents loses nothing."""
    return round_trip_digests(read_documents(spark, base_dir), default_tokenizer())
