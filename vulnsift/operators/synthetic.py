"""Repeatable labelled corpus drawn from a template bank, for augmenting training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifiers that receive a per-row numeric suffix, in the order they are replaced.
VARIED_IDENTIFIERS = ["user_id", "user_input", "math_string"]


def _draw(seed: int, salt: str) -> F.Column:
    """A non-negative 64-bit hash of (seed, salt, category, index): a fixed pseudo-random draw."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("category_name"), F.col("sample_index"))
    return F.abs(h % F.lit(1 << 62))


def sample_templates(templates: DataFrame, n_per_class: int = 150, seed: int = 42) -> DataFrame:
    """``n_per_class`` rows per category, each a template drawn uniformly with replacement.

    Every draw depends only on (seed, category, index), so rows are the same on every run and
    do not change when ``n_per_class`` grows. The per-category index range is generated by
    ``sequence`` inside each category row, and the chosen template is found by an equi-join
    on (category, template position).
    """
    bank = templates.select("category_name", "template_idx", "template")
    sizes = bank.groupBy("category_name").agg(F.count(F.lit(1)).alias("_n"))
    positions = bank.withColumn(
        "_pos", F.row_number().over(
            __import__("pyspark.sql", fromlist=["Window"]).Window
            .partitionBy("category_name").orderBy("template_idx")) - 1)
    rows = (sizes.select("category_name", "_n",
                         F.explode(F.sequence(F.lit(0), F.lit(n_per_class - 1))).alias("sample_index"))
            .withColumn("_pos", (_draw(seed, "template") % F.col("_n")).cast("int"))
            .withColumn("_suffix", (F.lit(100) + _draw(seed, "suffix") % 900).cast("string")))
    picked = rows.join(positions.select("category_name", "_pos", "template"), ["category_name", "_pos"])
    code = F.col("template")
    for name in VARIED_IDENTIFIERS:
        code = F.replace(code, F.lit(name), F.concat(F.lit(name + "_"), F.col("_suffix")))
    return picked.select("category_name", F.col("sample_index").cast("int"), code.alias("code"))
