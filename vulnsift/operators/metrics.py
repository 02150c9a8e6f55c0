"""Hold-out metrics over (label, prediction) rows: accuracy, confusion matrix, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame) -> DataFrame:
    """One row: test rows, correct rows and their share."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Counts by (actual, predicted) over labels seen on either side, zero cells included.

    Counting is one partially aggregated shuffle; the label grid is built from the
    aggregated counts, whose size is bounded by the number of classes squared.
    """
    counts = (pairs.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The label set is bounded by the number of classes; two explodes of it form the grid.
    labels = (counts.select(F.col("actual").alias("l"))
              .union(counts.select(F.col("predicted").alias("l")))
              .agg(F.array_sort(F.collect_set("l")).alias("ls")))
    grid = (labels.select(F.explode("ls").alias("actual"), "ls")
            .select("actual", F.explode("ls").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(confusion: DataFrame, classes: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted avg.

    Works on the confusion matrix, whose size is bounded by the number of classes.
    """
    per_actual = confusion.groupBy(F.col("actual").alias("l")).agg(F.sum("n").alias("support"))
    per_pred = confusion.groupBy(F.col("predicted").alias("l")).agg(F.sum("n").alias("n_pred"))
    diag = confusion.filter(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("l"), F.col("n").alias("tp"))
    zero = F.lit(0.0)
    rows = (per_actual.join(per_pred, "l", "full").join(diag, "l", "left")
            .na.fill(0, ["support", "n_pred", "tp"])
            .withColumn("precision", F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), zero))
            .withColumn("recall", F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), zero))
            .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                     F.col("precision") + F.col("recall")), zero)))
    named = (rows.join(classes.select(F.col("label").alias("l"), "report_name"), "l", "left")
             .select(F.coalesce("report_name", F.col("l").cast("string")).alias("name"), "l",
                     "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"),
                     "tp"))
    everything = Window.partitionBy()
    total = F.sum("support").over(everything)
    acc = F.coalesce(F.try_divide(F.sum("tp").over(everything).cast("double"), total), zero)
    summary = named.select(
        acc.alias("acc"), total.alias("total"),
        F.avg("precision").over(everything).alias("mp"), F.avg("recall").over(everything).alias("mr"),
        F.avg("f1").over(everything).alias("mf"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")).over(everything), total), zero).alias("wp"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")).over(everything), total), zero).alias("wr"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")).over(everything), total), zero).alias("wf"),
    ).limit(1)
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("name"), F.col("acc").alias("precision"),
                 F.col("acc").alias("recall"), F.col("acc").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("name"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("name"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("total").alias("support")),
    )).alias("r")).select("r.*")
    return (named.orderBy("l").select("name", "precision", "recall", "f1", "support")
            .unionByName(extra.select("name", "precision", "recall", "f1",
                                      F.col("support").cast("bigint"))))
