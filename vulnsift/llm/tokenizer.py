"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from vulnsift.llm.chunks import PieceMemory, encode_texts


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) to the workers, which keep what they build from it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def vocabulary_size(shared: Broadcast) -> int:
    file = json.loads(shared.value["file"])
    added = [t["id"] for t in file["added_tokens"]]
    return 1 + max([*file["model"]["vocab"].values(), *added])


def _cuts_before_spaces(file: dict) -> bool:
    """Whether pieces that begin with a space can be encoded one by one."""
    split = file["pre_tokenizer"] or {}
    return (split.get("type") == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"] and file["normalizer"] is None
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in file["added_tokens"]))


def _load(text: str) -> dict:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    file = json.loads(text)

    def whole(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        return flat, lengths

    if not _cuts_before_spaces(file):
        return {"whole": whole}
    # In a byte-level vocabulary one character stands for one byte.
    added = {t["id"]: len(t["content"].encode()) for t in file["added_tokens"]}
    sizes = {i: len(t) for t, i in file["model"]["vocab"].items()} | added
    n_bytes = np.zeros(max(sizes) + 1, np.int64)
    n_bytes[list(sizes)] = list(sizes.values())

    def pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes the usual pieces as one long text, which spares a call for each."""
        usual = [t[:1] == " " and len(t) < 200 and not t[-1].isspace() for t in texts]
        joined = [t for t, u in zip(texts, usual) if u]
        ids = np.array(tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids,
                       np.uint32)
        ends = np.cumsum(np.fromiter((len(t.encode()) for t in joined), np.int64, len(joined)))
        cuts = np.searchsorted(np.cumsum(n_bytes[ids]), ends) + 1
        lengths = np.zeros(len(texts), np.int64)
        usual = np.array(usual, bool)
        lengths[usual] = np.diff(cuts, prepend=0)
        if usual.all():
            return ids, lengths
        more, lengths[~usual] = whole([t for t, u in zip(texts, usual) if not u])
        starts = np.empty(len(texts), np.int64)
        starts[usual] = np.cumsum(lengths[usual]) - lengths[usual]
        starts[~usual] = len(ids) + np.cumsum(lengths[~usual]) - lengths[~usual]
        order = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return np.concatenate([ids, more])[order + np.arange(len(order))], lengths

    return {"memory": PieceMemory(pieces)}


def token_ids(shared: Broadcast, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row (unsigned 32-bit) and the offsets that part them."""
    kept = shared.value
    if "memory" not in kept and "whole" not in kept:
        kept |= _load(kept["file"])
    if "memory" in kept:
        return encode_texts(kept["memory"], texts)
    ids, lengths = kept["whole"]([t or "" for t in texts.to_pylist()])
    return ids, np.concatenate([[0], np.cumsum(lengths)])
