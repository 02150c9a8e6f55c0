"""From raw documents to packed training sequences, in stages that each start from a file.

Toxic texts go first, then texts in no known language, then exact and near copies. What remains is
packed into sequences of 1024 tokens.

Null texts count as empty in every stage. An empty text is not toxic but in no known language, so it
goes with the second stage. Of repeated rows one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnsift.llm import exact_copies, language, near_copies, packing, toxicity
from vulnsift.llm.storage import passing_tables, read_documents, stored
from vulnsift.llm.tokenizer import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model of all labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.filter("toxicity < 0.5").select("row.*")


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in any language that the declared ones are written in; all, if none is declared."""
    model = language.train(docs)
    if model["languages"] == [language.UNKNOWN]:
        return docs
    weighed = language.add_text_evidence(docs, "text", model)
    found = language.fuse_evidence(weighed, model["languages"], weighed["row.lang"], weighed["row.source"])
    return found.filter(found["language"] != language.UNKNOWN).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all pieces of the documents in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return their places in sequences."""
    docs = read_documents(spark, sf_dir)
    with passing_tables(spark) as keep_last:
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), name)
            keep_last()
    return STAGES[-1][1](spark, docs, sf_dir)
