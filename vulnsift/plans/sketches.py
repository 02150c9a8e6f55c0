"""Corpus-wide statistics of staged Python code: vocabularies, heavy hitters, sizes, copies."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.functions import text
from vulnsift.operators import features, files, sketches
from vulnsift.operators.near_duplicates import near_duplicate_pairs
from vulnsift.plans import training
from vulnsift.plans.scanning import current_values, staged_python


def _snippets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned code of each current readable Python file."""
    snippet = text.clean_code(text.decode_source("content")).alias("code_snippet")
    return current_values(staged_python(spark, base_dir), snippet).filter(F.col("code_snippet").isNotNull())


def _terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.with_terms(_snippets(spark, base_dir))


def vocabulary_coverage_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each repository's code the model's vocabulary knows.

    A file without a known term is blind: the model classifies it all the same. The vocabulary
    has a fixed largest size, so it goes to every task, which counts its files' known terms.
    """
    known = [r["term"] for r in training.fit_vocabulary(spark, base_dir).collect()]
    counter = CountVectorizerModel.from_vocabulary(known, inputCol="terms", outputCol="found")
    n_known = F.aggregate(F.unwrap_udt("found")["values"], F.lit(0.0), lambda a, n: a + n).cast("bigint")
    counted = (counter.transform(_terms(spark, base_dir).filter("code_snippet <> ''"))
               .select("repo_url", F.size("terms").alias("n_terms"), n_known.alias("n_known")))
    return (counted.groupBy("repo_url")
            .agg(F.count("*").alias("n_files"), F.sum("n_terms").alias("n_terms"),
                 F.sum("n_known").alias("n_known_terms"), F.count_if(F.col("n_known") == 0).alias("n_blind_files"))
            .select("repo_url", "n_files", "n_terms", "n_known_terms",
                    F.try_divide("n_known_terms", "n_terms").alias("known_share"), "n_blind_files"))


def approx_distinct_terms_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.distinct_terms(_terms(spark, base_dir), "repo_url").select(
        "repo_url", F.col("est_distinct_terms").cast("bigint"))


def approx_top_terms(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return sketches.top_terms(_terms(spark, base_dir), k)


def file_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_values(staged_python(spark, base_dir), "size_bytes", files.is_readable())
    return sketches.size_quantiles(current.filter("readable"), "repo_url")


def near_duplicate_files(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                         min_tokens: int = 20) -> DataFrame:
    """Pairs of Python files in different repositories with near-identical cleaned code."""
    tokens = _snippets(spark, base_dir).select("file_id", "repo_url", text.tokenize("code_snippet").alias("tokens"))
    shingled = (tokens.filter(F.size("tokens") >= min_tokens)
                .select("file_id", "repo_url", text.token_trigrams("tokens").alias("shingles")))
    return near_duplicate_pairs(shingled, threshold)
