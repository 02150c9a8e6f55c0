"""Scoring texts with a class-based bigram model (Brown clustering by exchange).

A word's chance is that of its class after the class before it, times its own share of the class.
The exchange algorithm finds the classes: words move to the class where the classes then predict
each other best. It starts with the most frequent words one after the other, and with the rest in
groups by a hash of their endings. From there every word of the vocabulary moves on its own: in
each pass Spark counts the classes around each word, and all words choose at the same time.

Counts come from all training documents. Each batch of documents keeps its words as numbers in a
word list of its own; the lists meet the vocabulary in a join and turn into numbers of its words.
Of the whole vocabulary a task holds nothing but the class of each word, one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.chunks import slices
from vulnsift.llm.ngrams import held_out
from vulnsift.llm.storage import read_documents, stored

CLASSES = 64
FREQUENT_WORDS = 640
ENDINGS = 255
#: All groups that move together at the start; the last is the end of a text.
UNITS = FREQUENT_WORDS + ENDINGS + 1
END = UNITS - 1
#: Most passes in which all words choose their classes.
PASSES = 3
#: Tokens that a task counts at a time, and counts of neighbours that it sums up before passing them on.
STREAM = 1 << 19
HELD_CELLS = 1 << 20
SMOOTHING = 0.1
#: Strength with which the overall share of a class backs its share after another class.
BACKING = 20.0
FOLDS = 10

BATCHES = ("block BIGINT, word STRING, code INT, n BIGINT, doc_id BIGINT, held_out BOOLEAN, "
           "n_words BIGINT, codes BINARY")
LOOKED_UP = ("doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, "
             "words BINARY")

PACKED = "numbers BINARY, packed BINARY"


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: str) -> np.ndarray:
    size = n * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True) if n else b"", kind)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), np.diff(before[np.asarray(lists.offsets) - lists.offsets[0].as_py()])


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of a batch with its training count, and one for each document."""
    schema = pa.schema([("block", pa.int64()), ("word", pa.string()), ("code", pa.int32()),
                        ("n", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                        ("n_words", pa.int64()), ("codes", pa.binary())])
    parts = (part for batch in batches for part in slices(batch, 16 << 20))
    for number, batch in enumerate(parts):
        block = (TaskContext.get().partitionId() << 24) + number
        found = [_split_words(texts) for texts in slices(batch["text"], 1 << 20)]
        coded = pa.chunked_array([words for words, _ in found], pa.string()).dictionary_encode().unify_dictionaries()
        sizes = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
        del found
        codes = np.concatenate([np.zeros(0, "<u4"), *(np.asarray(c.indices) for c in coded.chunks)]).astype("<u4")
        coded = coded.chunk(0) if coded.num_chunks else pa.array([], pa.string()).dictionary_encode()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        learnt = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool), sizes)
        n = np.bincount(codes[learnt], minlength=len(coded.dictionary))

        def rows(size: int, **columns) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(size, block, np.int64))
            return pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in schema],
                                   schema=schema)

        yield rows(len(n), word=coded.dictionary, code=pa.array(np.arange(len(n), dtype=np.int32)),
                   n=pa.array(n.astype(np.int64)))
        packed = [_pack(codes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield rows(batch.num_rows, doc_id=batch["doc_id"], held_out=batch["held_out"],
                   n_words=pa.array(sizes.astype(np.int64)), codes=pa.array(packed, pa.binary()))


def _look_up(n_ends: int):
    def run(words: pa.Table, docs: pa.Table) -> pa.Table:
        """Vocabulary numbers and counts of the words of one batch of documents; 0 ends a text."""
        size = max(pc.max(words["code"]).as_py() or 0, 0) + 1
        counts, numbers = np.zeros(size), np.zeros(size, "<u4")
        counts[words["code"].to_numpy()] = words["n"].to_numpy()
        numbers[words["code"].to_numpy()] = words["number"].to_numpy()
        logs = np.log10(counts + SMOOTHING)
        known, sums, packed = [], [], []
        for data, n in zip(docs["codes"].to_pylist(), docs["n_words"].to_pylist()):
            codes = _unpack(data, n, "<u4")
            known.append(int((counts[codes] > 0).sum()) + (n_ends > 0))
            sums.append(float(logs[codes].sum() + np.log10(n_ends + SMOOTHING)))
            packed.append(_pack(np.append(numbers[codes], 0).astype("<u4")))
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"],
                         "n_tokens": pc.add(docs["n_words"], 1), "n_known": pa.array(known, pa.int64()),
                         "log_counts": pa.array(sums, pa.float64()), "words": pa.array(packed, pa.binary())})
    return run


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Word numbers of many texts in a row, with a 0 before the first and after each."""
    held, size = [np.zeros(1, "<u4")], 1
    for batch in batches:
        for data, n in zip(batch["words"].to_pylist(), batch["n_tokens"].to_pylist()):
            held.append(_unpack(data, n, "<u4"))
            size += n
            if size > STREAM:
                yield np.concatenate(held)
                held, size = held[:1], 1
    if size > 1:
        yield np.concatenate(held)


def count_pairs(texts: DataFrame, group_of: Broadcast, groups: int) -> np.ndarray:
    """How often a word of one group follows one of another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(groups * groups, np.int64)
        for words in _streams(batches):
            found = group_of.value[words].astype(np.int64)
            counts += np.bincount(found[:-1] * groups + found[1:], minlength=groups * groups)
        pairs = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pa.array(pairs.astype(np.int32)), "n": pa.array(counts[pairs])})

    table = np.zeros(groups * groups)
    found = (texts.select("words", "n_tokens").mapInArrow(run, "pair INT, n BIGINT")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(groups, groups)


def _summed(cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cell once, in order, with its sum."""
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(n[order], starts)


def _count_neighbours(class_of: Broadcast, classes: int):
    """For each word the classes after it and (from ``classes`` on) before it, with their counts."""
    width = 2 * classes

    def rows(cells: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(cells // width, prepend=-1))
        seen = pa.ListArray.from_arrays(pa.array(np.append(starts, len(cells)).astype(np.int32)),
                                        pa.array(n * width + cells % width))
        found = pa.record_batch({"word": pa.array(cells[starts] // width), "seen": seen})
        yield from (found.slice(i, 1 << 16) for i in range(0, len(starts), 1 << 16))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for words in _streams(batches):
            found, at = class_of.value[words].astype(np.int64), words.astype(np.int64) * width
            cells, n = np.unique(np.concatenate([at[:-1] + found[1:], at[1:] + classes + found[:-1]]),
                                 return_counts=True)
            held, sums = _summed(np.concatenate([held, cells]), np.concatenate([sums, n]))
            if len(held) > HELD_CELLS:
                yield from rows(held, sums)
                held, sums = held[:0], sums[:0]
        if len(held):
            yield from rows(held, sums)
    return run


def _pack_values(numbers: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"numbers": pa.array([numbers.astype("<u4").tobytes()], pa.binary()),
                            "packed": pa.array([values.astype("<u2").tobytes()], pa.binary())})


def _fill(table: np.ndarray, packed: DataFrame) -> np.ndarray:
    """``table`` with the values of :func:`_pack_values` at their numbers."""
    for r in stored(packed, "word_values").toLocalIterator():  # read one by one, but made in parallel
        table[np.frombuffer(r["numbers"], "<u4")] = np.frombuffer(r["packed"], "<u2")
    return table


def best_classes(to: np.ndarray, of: np.ndarray, old: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Class of each word that raises the likelihood most while all other words stay.

    A row of ``to`` and ``of`` counts the classes after and before a word, ``old`` is its class and
    ``joint`` has the counts of class bigrams.
    """
    # What a word adds to another class is weighed against what its own class loses without it.
    sign = np.where(old[:, None] == np.arange(len(joint)), -1.0, 1.0)
    gain = np.zeros(sign.shape)
    for counts, table in ((to, joint), (of, joint.T)):
        row, column = np.nonzero(counts)
        there = table.T[column]
        grown = _xlogx(there + sign[row] * counts[row, column][:, None]) - _xlogx(there)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        gain[row[starts]] += np.add.reduceat(grown, starts, axis=0)
        total, n = table.sum(axis=1), counts.sum(axis=1, keepdims=True)
        gain -= _xlogx(total + sign * n) - _xlogx(total)
    same = np.diag(joint)  # a class's own cell takes both sums
    gain += _xlogx(same + sign * (to + of)) + _xlogx(same) - _xlogx(same + sign * to) - _xlogx(same + sign * of)
    gain *= sign
    best = gain.argmax(axis=1)
    rows = np.arange(len(old))
    return np.where(gain[rows, best] > gain[rows, old] + 1e-6, best, old)


def _word_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and their summed counts of neighbours, from rows of :func:`_count_neighbours` in order of words.

    A frequent word has rows from many tasks. They are added up one after the other.
    """
    last, counts = None, np.zeros((1, width))
    for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
        words, row = np.unique(batch["word"].to_numpy(), return_inverse=True)
        seen = batch["seen"].flatten().to_numpy()
        row = np.repeat(row, pc.list_value_length(batch["seen"]).to_numpy())
        table = np.bincount(row * width + seen % width, seen // width, len(words) * width).reshape(-1, width)
        if last == words[0]:
            table[0] += counts[0]
        elif last is not None:
            yield np.array([last]), counts
        yield words[:-1], table[:-1]  # the last word may go on in the next batch
        last, counts = words[-1], table[-1:]
    if last is not None:
        yield np.array([last]), counts


def _choose(class_of: Broadcast, joint: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, table in _word_counts(batches, 2 * len(joint)):
            if len(words):
                to, of = np.split(table, 2, axis=1)
                old = class_of.value[words].astype(np.int64)
                new = best_classes(to, of, old, joint)
                yield _pack_values(words[new != old], new[new != old])
    return run


def _likelihood(joint: np.ndarray) -> float:
    return _xlogx(joint).sum() - _xlogx(joint.sum(axis=0)).sum() - _xlogx(joint.sum(axis=1)).sum()


def exchange_all(texts: DataFrame, class_of: np.ndarray, classes: int,
                 passes: int = PASSES) -> tuple[Broadcast, np.ndarray]:
    """Classes of all words and their bigram counts, after passes in which every word may move.

    It ends early when a pass no longer raises the likelihood; that pass doesn't count.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(class_of)
    joint = count_pairs(texts, shared, classes)
    for _ in range(passes):
        around = (texts.select("words", "n_tokens")
                  .mapInArrow(_count_neighbours(shared, classes), "word BIGINT, seen ARRAY<BIGINT>")
                  .repartition("word").sortWithinPartitions("word"))
        class_of = _fill(class_of.copy(), around.mapInArrow(_choose(shared, joint), PACKED))
        moved = context.broadcast(class_of)
        after = count_pairs(texts, moved, classes)
        if _likelihood(after) <= _likelihood(joint):
            break
        shared, joint = moved, after
    return shared, joint


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Class of each unit, from how often one unit follows another.

    Every unit in turn moves to the class that raises the likelihood of the class bigrams most.
    It ends when no unit moves or after ``rounds`` passes.
    """
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-totals, kind="stable")
    class_of = np.empty(len(pairs), np.int64)
    class_of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[class_of]
    joint = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member  # to and from each class
    for _ in range(rounds):
        moved = False
        for unit in order[totals[order] > 0]:
            to, of, own = after[unit].copy(), before[unit].copy(), pairs[unit, unit]
            old = class_of[unit]
            to[old] -= own
            of[old] -= own
            joint[old] -= to
            joint[:, old] -= of
            joint[old, old] -= own
            out, into = joint.sum(axis=1), joint.sum(axis=0)
            gain = (_xlogx(joint + to) - _xlogx(joint)).sum(axis=1) + (
                _xlogx(joint.T + of) - _xlogx(joint.T)).sum(axis=1)
            same = np.diag(joint)  # a class's own cell takes both sums and the unit's repeats
            gain += _xlogx(same + to + of + own) + _xlogx(same) - _xlogx(same + to) - _xlogx(same + of)
            gain -= _xlogx(out + to.sum() + own) - _xlogx(out) + _xlogx(into + of.sum() + own) - _xlogx(into)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += to
            joint[:, new] += of
            joint[new, new] += own
            if new != old:
                moved, class_of[unit] = True, new
                for table, counts in ((after, pairs[:, unit]), (before, pairs[unit])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if not moved:
            break
    return class_of


def score_texts(docs: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text, held_out) and a unigram base.

    The model learns from the rows that are not held out. Words are lower-cased (A-Z) and parted
    by ASCII white space, and every text ends with one more token. A null text counts as empty,
    repeated rows count repeatedly, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "held_out")
    batches = stored(rows.mapInArrow(_number_words, BATCHES), "numbered_words")
    words = batches.filter("word is not null")
    texts = batches.filter("codes is not null").select("block", "doc_id", "held_out", "n_words", "codes")

    counts = stored(words.groupBy("word").agg(F.sum("n").alias("n")).select(
        "word", "n", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")), "word_counts")
    n_ends = texts.filter("not held_out").count()
    total = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("types")).first()
    n_all, n_types = (total["n"] or 0) + n_ends, total["types"] + (n_ends > 0)
    frequent = counts.filter("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    own = spark.createDataFrame([(r["word"], i) for i, r in enumerate(frequent)], "word STRING, own INT")
    ending = F.pmod(F.xxhash64(F.expr("right(word, 3)")), F.lit(ENDINGS)).cast("int") + FREQUENT_WORDS
    parts = sorted(counts.groupBy("part").count().collect())
    starts = np.cumsum([1, *(r["count"] for r in parts)]).tolist()  # number 0 is the end of a text
    firsts = spark.createDataFrame([(r["part"], at) for r, at in zip(parts, starts)], "part INT, first BIGINT")
    vocabulary = counts.join(F.broadcast(own), "word", "left").join(F.broadcast(firsts), "part").select(
        "word", "n", (F.col("first") + F.col("place")).alias("number"), F.coalesce("own", ending).alias("unit"))

    looked_up = words.select("word", "code", F.col("block").alias("list")).join(vocabulary, "word")
    found = stored(looked_up.select("list", "code", "n", "number").groupBy("list").cogroup(texts.groupBy("block")).applyInArrow(
        _look_up(n_ends), LOOKED_UP), "word_numbers")
    learnt = found.filter("not held_out")

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_values(batch["number"].to_numpy(), batch["value"].to_numpy())

    marked = vocabulary.select("number", (F.col("unit") * 2 + (F.col("n") > 0).cast("int")).alias("value"))
    values = _fill(np.full(starts[-1], 2 * END + (n_ends > 0), "<u2"), marked.mapInArrow(units, PACKED))
    unit_of, known = values >> 1, values & 1 > 0
    class_of = exchange(count_pairs(learnt, spark.sparkContext.broadcast(unit_of), UNITS), classes)
    shared, joint = exchange_all(learnt, class_of.astype(np.min_scalar_type(classes))[unit_of], classes)
    held, n_words = joint.sum(axis=0), np.bincount(shared.value[known], minlength=classes)
    share = (held + 1) / (held.sum() + classes)
    follows = np.log10((joint + BACKING * share) / (joint.sum(axis=1, keepdims=True) + BACKING))
    emits = np.log10(held + SMOOTHING * (n_words + 1))  # one more for all unseen words
    steps = follows - emits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for data, n in zip(batch["words"].to_pylist(), batch["n_tokens"].to_pylist()):
                classed = shared.value[np.append(np.uint32(0), _unpack(data, n, "<u4"))]
                sums.append(float(steps[classed[:-1], classed[1:]].sum()))
            kept = {c: batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known", "log_counts")}
            yield pa.record_batch(kept | {"score": pc.add(batch["log_counts"], pa.array(sums, pa.float64()))})

    base = F.log10(F.lit(n_all + SMOOTHING * (n_types + 1)))
    return found.mapInArrow(score, "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
                            "log_counts DOUBLE, score DOUBLE").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * base).alias("base_score"), "score")


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    docs = read_documents(spark, base_dir)
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), FOLDS)))
