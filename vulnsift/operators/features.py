"""Unigram and bigram terms, the capped vocabulary and smoothed IDF weights.

The vocabulary is fitted with DataFrame aggregates instead of MLlib's ``CountVectorizer`` and
``IDF``: the cap ranks terms by total occurrences with a defined tie order (term ascending),
and the IDF is smoothed as ``ln((1 + N) / (1 + df)) + 1``. The fitted values are then loaded
into stock MLlib transformers so the model saves and loads without custom code.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnsift.functions import text

MAX_FEATURES = 5000


def terms_stage(input_col: str = "code_snippet") -> SQLTransformer:
    """Pipeline stage adding ``tokens`` and ``terms`` (unigrams then bigrams)."""
    statement = (
        f"SELECT *, {text.terms_sql('tokens')} AS terms FROM "
        f"(SELECT *, {text.tokens_sql(input_col)} AS tokens FROM __THIS__)")
    return SQLTransformer(statement=statement)


def with_terms(df: DataFrame, input_col: str = "code_snippet") -> DataFrame:
    tokens = text.tokenize(input_col)
    return df.withColumn("tokens", tokens).withColumn("terms", text.word_ngrams("tokens"))


def term_statistics(with_terms_df: DataFrame) -> DataFrame:
    """``term_count`` (occurrences) and ``doc_freq`` (rows containing it) per term.

    Each row emits its terms once with weight (1, 0) and its distinct terms once with
    weight (0, 1), so one generator and one partially aggregated shuffle give both counts.
    """
    marked = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                                 F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                       F.lit(1).alias("doc"))))
    return (with_terms_df.select(F.explode(marked).alias("e"))
            .groupBy(F.col("e.term").alias("term"))
            .agg(F.sum("e.occ").cast("bigint").alias("term_count"),
                 F.sum("e.doc").cast("bigint").alias("doc_freq")))


def fit_vocabulary(with_terms_df: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` most frequent terms, ties by term; indexed in term order.

    The cap is a top-k (``TakeOrderedAndProject``), so at most ``max_features`` rows leave
    the aggregation; numbering them needs a single small sort.
    """
    top = (term_statistics(with_terms_df)
           .orderBy(F.desc("term_count"), F.asc("term")).limit(max_features))
    return top.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_idx"),
        "term_count", "doc_freq")


def with_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed inverse document frequency of each vocabulary term."""
    return vocabulary.withColumn(
        "idf", F.log((F.lit(1 + n_docs)) / (F.col("doc_freq") + 1)) + 1)


def smoothed_idf(doc_freq: int, n_docs: int) -> float:
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1


def tfidf_model(vocab_rows: list, n_docs: int, input_col: str = "code_snippet") -> PipelineModel:
    """Stock transformers computing L2-normalised TF-IDF ``features`` from ``input_col``.

    ``vocab_rows`` holds (term, doc_freq) in ``term_idx`` order; it has at most
    ``max_features`` entries, so it is small enough to live inside the model.
    """
    terms = [r[0] for r in vocab_rows]
    weights = [smoothed_idf(int(r[1]), n_docs) for r in vocab_rows]
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="tf",
                               outputCol="tfidf")
    norm = Normalizer(p=2.0, inputCol="tfidf", outputCol="features")
    return PipelineModel(stages=[terms_stage(input_col), counts, scale, norm])


def with_sparse_parts(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``indices`` (non-zero positions, ascending) and ``values`` of a vector column.

    The vector is expanded once into its own column, so the lambdas index an array instead
    of re-expanding the vector for every element.
    """
    from pyspark.ml.functions import vector_to_array

    dense = df.withColumn("_dense", vector_to_array(F.col(features_col)))
    arr = F.col("_dense")
    idx = F.filter(F.sequence(F.lit(0), F.size(arr) - 1), lambda i: arr[i] != 0)
    idx = F.when(F.size(arr) > 0, idx).otherwise(F.array().cast("array<int>")).cast("array<int>")
    return (dense.withColumn("indices", idx)
            .withColumn("values", F.transform("indices", lambda i: arr[i]).cast("array<double>"))
            .drop("_dense"))
