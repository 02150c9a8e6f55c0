"""Encoding batches of texts through their distinct words.

A byte-level tokenizer never joins a character with a space that follows it, so a text cut
before its spaces can be encoded piece by piece. Texts repeat most of their pieces: a batch
encodes each distinct piece once, and a worker remembers pieces from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space before a space: there the tokenizer looks past the cut, so such texts go whole.
SPACE_RUN = r"[\t-\r\x1c-\x20\x{85}\p{Z}] "
#: Longer pieces, such as texts that go whole, hardly ever repeat and are not remembered.
REMEMBERED_CHARS = 64
#: Pieces encoded in one call; the encoder needs far more memory than its result.
ENCODED_AT_ONCE = 20_000


class PieceMemory:
    """Token ids of short pieces seen so far, up to ``limit``; all others are encoded again."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 700_000):
        self.encode, self.limit = encode, limit
        self.places: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def find(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``self.ids`` and number of ids of each piece; no piece comes twice."""
        get = self.places.get
        at = np.fromiter((get(p, -1) for p in pieces), np.int64, len(pieces))
        unseen = np.flatnonzero(at < 0)
        if len(unseen):
            long = np.fromiter((len(pieces[i]) > REMEMBERED_CHARS for i in unseen), bool, len(unseen))
            unseen, kept = unseen[np.argsort(long, kind="stable")], len(unseen) - int(long.sum())
            new = [pieces[i] for i in unseen]
            coded = [self.encode(new[i:i + ENCODED_AT_ONCE]) for i in range(0, len(new), ENCODED_AT_ONCE)]
            ids, lengths = map(np.concatenate, zip(*coded))
            known = len(self.places)
            end = int(self.ends[known])
            self.ids = _grown(self.ids, end + len(ids))
            self.ends = _grown(self.ends, known + len(new) + 1)
            self.ids[end:end + len(ids)] = ids
            self.ends[known + 1:known + 1 + len(new)] = end + np.cumsum(lengths)
            at[unseen] = np.arange(known, known + len(new))
            if known + kept <= self.limit:
                self.places.update(zip(new[:kept], range(known, known + kept)))
        return self.ends[at], self.ends[at + 1] - self.ends[at]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def slices(rows: pa.Array | pa.RecordBatch, n_bytes: int = 8 << 20) -> Iterator:
    """``rows`` in parts of about ``n_bytes``, since working on text takes many times its size."""
    step = max(1, len(rows) * n_bytes // max(rows.nbytes, 1))
    return (rows.slice(at, step) for at in range(0, len(rows), step))


def encode_texts(memory: PieceMemory, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the offsets that part them; null counts as empty."""
    parts = [_encode(memory, part) for part in slices(texts)]
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(ends) for _, ends in parts)])
    ids = np.concatenate([np.empty(0, np.uint32), *(ids for ids, _ in parts)])
    return ids, np.concatenate([[0], np.cumsum(lengths)])


def _encode(memory: PieceMemory, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
    cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    firsts = np.asarray(cut.offsets)[:-1]
    counts = np.diff(np.asarray(cut.offsets))
    coded = cut.flatten().dictionary_encode()
    codes, words = np.asarray(coded.indices), coded.dictionary.to_pylist()
    # The first piece of a text has no space before it; a text that goes whole is one piece.
    openings = pc.if_else(pa.array(whole), texts, cut.flatten().take(pa.array(firsts)))
    opened = openings.dictionary_encode()
    codes = codes.copy()
    codes[firsts] = np.asarray(opened.indices) + len(words)
    starts, lengths = memory.find([" " + w for w in words] + opened.dictionary.to_pylist())
    sizes = lengths[codes]
    ids = memory.ids[spans(starts[codes], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ids, ends[np.concatenate([firsts, [int(counts.sum())]])]
