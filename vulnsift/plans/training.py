"""Dataset building, feature fitting, model training and hold-out evaluation jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift import workspace
from vulnsift.operators import features, metrics, model as forest, split as splitting
from vulnsift.sources import corpus, fs
from vulnsift.sources.tables import read_table, table_path

_READY = "_MODEL_READY"


# ---- dataset -----------------------------------------------------------------------------

def labeled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples that sit directly in a known class folder (see ``corpus.read_labeled_corpus``)."""
    return corpus.read_labeled_corpus(read_table(spark, base_dir, "labeled_samples"))


def training_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned one-line snippets with labels: (sample_id, code_snippet, label, category_name)."""
    return corpus.build_dataset(labeled_corpus(spark, base_dir))


def usable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with a non-empty snippet; empty snippets cannot be vectorised."""
    return training_dataset(spark, base_dir).filter(F.col("code_snippet") != "")


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows with their ``split``: exact 80/20 per label, seed 42."""
    return splitting.stratified_split(
        usable_rows(spark, base_dir).select("sample_id", "label", "code_snippet"))


def class_counts(dataset: DataFrame) -> DataFrame:
    """Rows per category, largest first, with each category's share of all rows."""
    counts = dataset.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"))
    # One row per category present: the window runs over a handful of rows.
    from pyspark.sql import Window
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("category_name", "n", share.alias("share")).orderBy(
        F.desc("n"), F.asc("category_name"))


def build_training_dataset(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and label the corpus and write it as CSV, with the rows per category beside it."""
    dataset = training_dataset(spark, base_dir).persist()
    target = output_dir or workspace.fresh_path(spark, "datasets")
    corpus.write_dataset_csv(dataset, target)
    class_counts(dataset).write.mode("errorifexists").json(f"{target}-class-counts")
    return dataset


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_counts(training_dataset(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir).select("sample_id", "label", "split")


def tokenize_code(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = training_dataset(spark, base_dir)
    return ds.select("sample_id", features.text.tokenize("code_snippet").alias("tokens"))


def word_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = features.with_terms(training_dataset(spark, base_dir))
    return ds.select("sample_id", "terms")


def fit_vocabulary(spark: SparkSession, base_dir: str,
                   max_features: int = features.MAX_FEATURES) -> DataFrame:
    """Vocabulary fitted on all non-empty snippets."""
    return features.fit_vocabulary(features.with_terms(usable_rows(spark, base_dir)), max_features)


def fit_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    fit_set = usable_rows(spark, base_dir)
    n_docs = fit_set.count()
    vocab = features.fit_vocabulary(features.with_terms(fit_set))
    return features.with_idf(vocab, n_docs).select("term", "term_idx", "doc_freq", "idf")


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every dataset row over the vocabulary fitted on the non-empty snippets."""
    fit_set = usable_rows(spark, base_dir)
    n_docs = fit_set.count()
    vocab = features.fit_vocabulary(features.with_terms(fit_set))
    rows = [(r["term"], r["doc_freq"]) for r in vocab.orderBy("term_idx").collect()]
    model = features.tfidf_model(rows, n_docs)
    vec = model.transform(training_dataset(spark, base_dir))
    return features.with_sparse_parts(vec).select("sample_id", "indices", "values")


def class_signature_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of each label, ties by term; one top-k window per label.

    Counts are aggregated by (label, term) first, so each label's window sorts distinct
    terms, not occurrences.
    """
    from pyspark.sql import Window
    terms = features.with_terms(usable_rows(spark, base_dir))
    counts = (terms.select("label", F.explode("terms").alias("term"))
              .groupBy("label", "term").agg(F.count(F.lit(1)).alias("term_count")))
    w = Window.partitionBy("label").orderBy(F.desc("term_count"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "term", "term_count"))


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the dataset, its usable rows, both split parts and the fitted vocabulary."""
    ds = training_dataset(spark, base_dir).persist()
    n_rows = ds.count()
    split = split_rows(spark, base_dir)
    parts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = split.filter(F.col("split") == "train")
    n_features = features.fit_vocabulary(features.with_terms(train)).count()
    n_train, n_test = parts.get("train", 0), parts.get("test", 0)
    ds.unpersist()
    return spark.createDataFrame(
        [(n_rows, n_train + n_test, n_train, n_test, n_features)],
        "n_rows bigint, n_usable bigint, n_train bigint, n_test bigint, n_features bigint")


# ---- model -------------------------------------------------------------------------------

def model_location(spark: SparkSession, base_dir: str) -> str:
    """Folder of the model trained on ``base_dir``'s corpus; a changed corpus gets a new one."""
    source = table_path(base_dir, "labeled_samples")
    return workspace.state_path(spark, "models", source, fs.fingerprint(spark, source))


def _kept_model(root: str, rows: Callable[[], DataFrame], spark: SparkSession) -> str:
    """Path of the complete model below ``root``, fitted on ``rows`` and saved there if there is none."""
    for name in reversed(fs.list_children(spark, root)):
        if fs.exists(spark, f"{root}/{name}/{_READY}"):
            return f"{root}/{name}"
    path = f"{root}/{uuid.uuid4().hex}"
    forest.save_model(forest.fit_model(rows()), path)
    fs.touch(spark, f"{path}/{_READY}")
    return path


def saved_model_path(spark: SparkSession, base_dir: str) -> str:
    """Path of a complete saved model for ``base_dir``, training and saving one if needed."""
    return _kept_model(model_location(spark, base_dir), lambda: train_rows(spark, base_dir), spark)


def whole_corpus_model_path(spark: SparkSession, base_dir: str, written_before: dt.datetime | None = None) -> str:
    """Like :func:`saved_model_path`, but fitted on all usable samples, or those written before an instant."""
    def rows() -> DataFrame:
        usable = usable_rows(spark, base_dir)
        if written_before is None:
            return usable
        written = read_table(spark, base_dir, "labeled_samples").filter(F.col("written_at") < F.lit(written_before))
        return usable.join(written.select("sample_id"), "sample_id", "left_semi")

    name = "all" if written_before is None else f"before-{written_before.timestamp():.0f}"
    return _kept_model(f"{model_location(spark, base_dir)}-{name}", rows, spark)


def train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir).filter(F.col("split") == "train")


def load_saved_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    return forest.load_model(saved_model_path(spark, base_dir))


def _scored_split(spark: SparkSession, base_dir: str) -> DataFrame:
    model = load_saved_model(spark, base_dir)
    return forest.predict(model, split_rows(spark, base_dir), n_labels=5)


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe the fitted forest: trees, classes, training rows, features, training accuracy."""
    model = load_saved_model(spark, base_dir)
    rf = forest.forest_of(model)
    scored = forest.predict(model, split_rows(spark, base_dir).filter(F.col("split") == "train"))
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("prediction") == F.col("label")).alias("ok"),
                       F.count_distinct("label").alias("k")).first()
    return spark.createDataFrame(
        [(rf.getNumTrees, int(stats["k"]), int(stats["n"]), forest.n_features(model),
          float(stats["ok"]) / stats["n"] if stats["n"] else 0.0)],
        "n_trees int, n_classes int, n_train_rows bigint, n_features bigint, train_accuracy double")


def predict_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored_split(spark, base_dir).select("sample_id", "label", "split", "prediction")


def predict_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored_split(spark, base_dir).select("sample_id", "probabilities", "prediction",
                                                 "confidence")


def _test_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_scored_split(spark, base_dir).filter(F.col("split") == "test")
            .select("label", "prediction"))


def accuracy_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.accuracy(_test_pairs(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_test_pairs(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    cm = metrics.confusion_matrix(_test_pairs(spark, base_dir))
    return metrics.classification_report(cm, read_table(spark, base_dir, "vuln_classes"))


def train_and_evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, fit features and forest on the training part, save, and report hold-out metrics.

    Accuracy and the confusion matrix of the test part are written beside the model; the
    per-class report is returned.
    """
    split = split_rows(spark, base_dir).persist()
    model = forest.fit_model(split.filter(F.col("split") == "train"))
    path = forest.save_model(model, workspace.fresh_path(spark, "models"))
    pairs = (forest.predict(model, split.filter(F.col("split") == "test"))
             .select("label", "prediction").persist())
    cm = metrics.confusion_matrix(pairs)
    metrics.accuracy(pairs).write.json(f"{path}-accuracy")
    cm.write.json(f"{path}-confusion-matrix")
    return metrics.classification_report(cm, read_table(spark, base_dir, "vuln_classes"))


def save_and_reload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the model, load it in a fresh session and compare predictions row by row."""
    model = forest.fit_model(train_rows(spark, base_dir))
    path = forest.save_model(model, workspace.fresh_path(spark, "models"))
    before = forest.predict(model, split_rows(spark, base_dir)).select("sample_id", "prediction", "confidence")
    fresh = spark.newSession()
    reloaded = forest.load_model(path, fresh)
    after = forest.predict(reloaded, split_rows(fresh, base_dir)).select(
        "sample_id", F.col("prediction").alias("reloaded_prediction"),
        F.col("confidence").alias("reloaded_confidence"))
    return before.join(after, "sample_id")


def cross_validated_predictions(spark: SparkSession, base_dir: str, k: int = 5,
                                output_dir: str | None = None) -> DataFrame:
    """Predict every usable sample with a model that saw neither it nor a copy of it.

    Samples whose code differs in digits alone are copies and share one of ``k`` folds. A model is
    fitted for each fold on all others. The accuracy of each fold and of all rows (null fold) is
    written as JSON to ``output_dir``.
    """
    rows = usable_rows(spark, base_dir).select("sample_id", "label", "code_snippet")
    rows = splitting.balanced_folds(rows, F.regexp_replace("code_snippet", "[0-9]", ""), k).persist()
    parts = []
    for fold in range(k):
        model = forest.fit_model(rows.filter(F.col("fold") != fold))
        parts.append(forest.predict(model, rows.filter(F.col("fold") == fold)))
    path = workspace.fresh_path(spark, "cross_validation")
    reduce(DataFrame.unionByName, parts).select("sample_id", "label", "fold", "prediction", "confidence").write.parquet(path)
    rows.unpersist()
    predicted = spark.read.parquet(path)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    predicted.rollup("fold").agg(F.count("*").alias("n"), right).write.json(output_dir or f"{path}-accuracy")
    return predicted


# ---- corpus storage ----------------------------------------------------------------------

def read_labeled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled_corpus(spark, base_dir)


def dataset_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training table as CSV and read it back with declared types."""
    path = corpus.write_dataset_csv(training_dataset(spark, base_dir),
                                    workspace.fresh_path(spark, "datasets"))
    return corpus.read_dataset_csv(spark, path)


def write_labeled_corpus(spark: SparkSession, base_dir: str,
                         category: str = "sql_injection") -> DataFrame:
    """Store the corpus partitioned by category and read back only ``category``."""
    path = corpus.write_corpus_by_category(labeled_corpus(spark, base_dir),
                                           workspace.fresh_path(spark, "corpora"))
    return corpus.read_corpus_category(spark, path, category).select(
        "sample_id", "category_name", "file_name", "code")


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------------

_CORPUS_SQL = """
    SELECT sample_id, split_part(rel_path, '/', 1) AS category_name, split_part(rel_path, '/', 2) AS file_name,
           regexp_replace(code, '\\r\\n?', chr(10), 'g') AS code
    FROM labeled_samples
    WHERE len(string_split(rel_path, '/')) = 2
      AND split_part(rel_path, '/', 1) IN ('safe', 'sql_injection', 'command_injection', 'unsafe_eval', 'xss')
      AND (ends_with(split_part(rel_path, '/', 2), '.py') OR ends_with(split_part(rel_path, '/', 2), '.txt'))"""

READ_LABELED_CORPUS_SQL = f"SELECT sample_id, category_name, file_name, code FROM ({_CORPUS_SQL})"

CLASS_DISTRIBUTION_SQL = f"""
SELECT category_name, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_CORPUS_SQL}) GROUP BY 1"""
