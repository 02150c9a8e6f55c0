"""Generating a labelled corpus from the template bank and storing it by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnsift import workspace
from vulnsift.operators.synthetic import sample_templates
from vulnsift.sources import corpus
from vulnsift.sources.tables import read_table


def generate_synthetic_corpus(spark: SparkSession, base_dir: str, n_per_class: int = 150,
                              seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Draw the corpus, write it partitioned by category and return the drawn rows."""
    drawn = sample_templates(read_table(spark, base_dir, "code_templates"), n_per_class, seed)
    corpus.write_corpus_by_category(drawn, output_dir or workspace.fresh_path(spark, "corpora"))
    return drawn
