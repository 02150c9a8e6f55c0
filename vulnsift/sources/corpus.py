"""The labelled training corpus: reading by folder layout, CSV round trips, partitioned storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.catalog import CATEGORY_LABELS
from vulnsift.functions import text

DATASET_SCHEMA = "code_snippet STRING, label INT, category_name STRING"


def read_labeled_corpus(samples: DataFrame, categories=tuple(CATEGORY_LABELS)) -> DataFrame:
    """Samples directly inside a known class folder, named ``*.py`` or ``*.txt``.

    ``rel_path`` must be exactly ``<class>/<name>``; deeper files, unknown or differently
    cased folders and other extensions drop out. Line ends are read in text mode.
    """
    parts = F.split("rel_path", "/", -1)
    name = F.element_at(parts, 2)
    keep = ((F.size(parts) == 2) & F.element_at(parts, 1).isin(list(categories))
            & (name.endswith(".py") | name.endswith(".txt")))
    return samples.filter(keep).select(
        "sample_id", F.element_at(parts, 1).alias("category_name"), name.alias("file_name"),
        text.normalize_newlines("code").alias("code"))


def build_dataset(corpus: DataFrame) -> DataFrame:
    """Cleaned one-line snippets with integer labels; duplicates and empty snippets kept."""
    labels = F.create_map(*(F.lit(x) for item in CATEGORY_LABELS.items() for x in item))
    return corpus.select("sample_id", text.clean_code("code").alias("code_snippet"),
                         labels[F.col("category_name")].alias("label"), "category_name")


_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_dataset_csv(dataset: DataFrame, path: str) -> str:
    """Write ``code_snippet,label,category_name`` as CSV with a header and no index column.

    Fields holding quotes, commas or line ends are quoted, inner quotes doubled; nothing is
    trimmed, and an empty snippet is written as ``""`` so it reads back as ''.
    """
    (dataset.select("code_snippet", "label", "category_name").write
     .options(**_CSV_OPTIONS).option("emptyValue", '""').mode("errorifexists").csv(path))
    return path


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the training CSV back with declared types; empty snippets come back as ''."""
    df = (spark.read.schema(DATASET_SCHEMA).options(**_CSV_OPTIONS)
          .option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    return df.withColumn("code_snippet", F.coalesce("code_snippet", F.lit("")))


def write_corpus_by_category(corpus: DataFrame, path: str) -> str:
    """Store samples partitioned by ``category_name`` so readers prune to the classes they need."""
    corpus.write.partitionBy("category_name").mode("errorifexists").parquet(path)
    return path


def read_corpus_category(spark: SparkSession, path: str, category: str) -> DataFrame:
    """Read one category back; the filter prunes every other partition folder."""
    df = spark.read.parquet(path).filter(F.col("category_name") == category)
    return df.select(*[c for c in df.columns if c != "category_name"], "category_name")
