"""Number of unigram tokens in each document, without building the tokens.

A unigram tokenizer takes the split with the highest sum of piece scores. An Aho-Corasick
automaton lists the vocabulary pieces that end at each character, and a dynamic programme
carries the best score so far together with its number of tokens. Of equal scores the split
whose last piece is longest wins, as in the tokenizer. Characters outside the vocabulary become
one token for each byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.chunks import PieceMemory, slices
from vulnsift.llm.storage import read_documents

#: Stands for a space and begins every word in the vocabulary.
WORD_START = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
COUNTS = "doc_id BIGINT, n_tokens BIGINT, n_words BIGINT"


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        # A split looks back no further than the longest piece; a power of two makes places cheap to find.
        self.window = 1 << max(len(piece) for piece, _ in pieces).bit_length()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Tokens in the best split of ``word``, however long, in memory for the longest piece."""
        mask = self.window - 1
        score, tokens = [0.0] * self.window, [0] * self.window
        matches = self.matches.iter(word)  # by end, longest first
        end_found, found = next(matches, (-1, None))
        for end, character in enumerate(word):
            best, held, single = -np.inf, 0, False
            while end_found == end:
                length, piece_score = found
                start = end + 1 - length & mask
                total = piece_score + score[start]
                if total > best:
                    best, held = total, tokens[start] + 1
                single |= length == 1
                end_found, found = next(matches, (-1, None))
            if not single and self.unknown + score[end & mask] > best:
                best, held = self.unknown + score[end & mask], tokens[end & mask] + len(character.encode())
            score[end + 1 & mask], tokens[end + 1 & mask] = best, held
        return tokens[len(word) & mask]

    def count_many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One number for each word, in the form that the memory of pieces keeps."""
        return (np.fromiter(map(self.count, words), np.uint32, len(words)),
                np.ones(len(words), np.int64))


def _counter(shared: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "memory" not in kept:
            kept["memory"] = PieceMemory(UnigramCounter(kept["pieces"]).count_many)
        memory = kept["memory"]
        for batch in (part for whole in batches for part in slices(whole)):
            # Every word takes the space before it; the first gets one unless the text has it.
            texts = pc.replace_substring(pc.fill_null(batch["text"], ""), " ", WORD_START)
            texts = pc.replace_substring_regex(texts, f"^([^{WORD_START}])", WORD_START + r"\1")
            words = pc.split_pattern(texts, WORD_START)
            coded = words.flatten().dictionary_encode()
            starts, _ = memory.find([WORD_START + w for w in coded.dictionary.to_pylist()])
            counts = memory.ids[starts].astype(np.int64)[np.asarray(coded.indices)]
            ends = np.asarray(words.offsets) - words.offsets[0].as_py()
            counts[ends[:-1]] = 0  # before the first word start there is nothing
            total = np.concatenate([[0], np.cumsum(counts)])
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "n_tokens": pa.array(total[ends[1:]] - total[ends[:-1]]),
                                   "n_words": pa.array(np.diff(ends).astype(np.int64) - 1)})
    return count


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Tokens and words (parts before which a space stands) of every text of ``docs``.

    A null or empty text has none. Repeated rows give repeated results, an empty table none.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": pieces})  # a vocabulary
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_counter(shared), COUNTS)


def corpus_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, base_dir), read_pieces(path))
