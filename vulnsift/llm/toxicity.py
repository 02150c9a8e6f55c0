"""Toxicity of texts by a linear classifier on character n-grams.

Each feature tells whether an n-gram occurs in the text and is scaled by its log-count ratio: how
much more often it occurs in toxic texts than in others (naive Bayes). A logistic regression
then weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnsift.llm.ngrams import PLAIN, held_out, labelled_sample, ngram_buckets, text_bytes
from vulnsift.llm.storage import read_documents, stored

SIZES = range(3, 7)
BITS = 20
#: Bounds of what the classifier is fitted on: labelled rows and features.
SAMPLE_ROWS = 20_000
FEATURES = 1 << 14
#: Standard errors by which a feature's ratio must differ from none, beyond chance.
CERTAINTY = 3.5
FOLDS = 5


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() for t in pc.fill_null(batch["text"].cast(pa.binary()), b""))


def _present(text: bytes, feature_of: np.ndarray) -> np.ndarray:
    """Features that occur in ``text``."""
    found = feature_of[ngram_buckets(text_bytes(text, PLAIN), SIZES, BITS)]
    return np.unique(found[found >= 0])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for text, label in zip(_texts(batch), batch["label"].to_pylist()):
            counts[int(label > 0)][np.unique(ngram_buckets(text_bytes(text, PLAIN), SIZES, BITS))] += 1
    bucket = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"bucket": pa.array(bucket.astype(np.int32)),
                           "clean": pa.array(counts[0][bucket].astype(np.int64)),
                           "toxic": pa.array(counts[1][bucket].astype(np.int64))})


def _fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
         steps: int = 300, rate: float = 0.05, penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps of adapted size (Adam); weights and intercept."""
    blocks = [(np.concatenate(rows[at:at + 1000]), np.array([len(r) for r in rows[at:at + 1000]]),
               labels[at:at + 1000]) for at in range(0, len(rows), 1000)]
    weights, mean, square = np.zeros((3, len(ratios) + 1))
    for step in range(1, steps + 1):
        slope, scaled = np.zeros_like(weights), ratios * weights[:-1]
        for columns, lengths, wanted in blocks:  # a block at a time, which bounds the memory
            of_row = np.repeat(np.arange(len(lengths)), lengths)
            margin = np.bincount(of_row, scaled[columns], len(lengths)) + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - wanted) / len(rows)
            slope[:-1] += np.bincount(columns, error[of_row], len(ratios))
            slope[-1] += error.sum()
        slope[:-1] = ratios * slope[:-1] + penalty * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """Fit the classifier on up to ``sample_rows`` rows of ``labels`` (doc_id, toxic).

    Returns the feature of each n-gram bucket, the weight of each feature and the intercept.
    Without labelled texts of both kinds every text scores the share of toxic ones.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", sample_rows).repartition(8), "toxicity")
    totals = {bool(r[0]): r[1] for r in sample.groupBy(F.col("label") > 0).count().collect()}
    n_clean, n_toxic = totals.get(False, 0), totals.get(True, 0)
    feature_of = np.full(1 << BITS, -1, np.int32)
    if not n_clean or not n_toxic:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return {"feature_of": feature_of, "weights": np.zeros(0), "intercept": float(np.log(share / (1 - share)))}
    ratio = (F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2)))
    certainty = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    chosen = (sample.mapInArrow(_count_buckets, "bucket INT, clean BIGINT, toxic BIGINT")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .select("bucket", ratio.alias("ratio"),
                      certainty.alias("certainty"))
              .filter(F.col("certainty") > CERTAINTY)
              .orderBy(F.desc("certainty"), "bucket").limit(FEATURES).collect())
    feature_of[[r["bucket"] for r in chosen]] = np.arange(len(chosen))
    ratios = np.array([r["ratio"] for r in chosen])
    table = sample.sparkSession.sparkContext.broadcast(feature_of)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_present(t, table.value).astype("<u2").tobytes() for t in _texts(batch)]
            yield pa.record_batch({"features": pa.array(found, pa.binary()),
                                   "label": batch["label"].cast(pa.int32())})

    rows = sample.mapInArrow(features, "features BINARY, label INT").collect()  # bounded sample
    weights, intercept = _fit([np.frombuffer(r["features"], "<u2") for r in rows],
                              np.array([r["label"] > 0 for r in rows], float), ratios)
    return {"feature_of": feature_of, "weights": weights * ratios, "intercept": intercept}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = pc.fill_null(batch["row"].field("text").cast(pa.binary()), b"")
            sums = np.array([m["weights"][_present(t.as_py(), m["feature_of"])].sum() for t in texts])
            chance = 1 / (1 + np.exp(-np.clip(sums + m["intercept"], -500, 500)))
            yield pa.record_batch({"row": batch["row"], "toxicity": pa.array(chance, pa.float64())})

    schema = T.StructType([*rows.schema, T.StructField("toxicity", T.DoubleType())])
    return rows.mapInArrow(score, schema)


def corpus_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents, learning from the labelled ones that are not held out."""
    docs = read_documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"), FOLDS)))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", held_out(F.col("row.doc_id"), FOLDS).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
