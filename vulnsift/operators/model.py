"""Random-forest training, scoring and persistence with MLlib."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.operators import features
from vulnsift.sources import fs

N_TREES = 100
SEED = 42
# MLlib's deepest allowed tree stands in for unlimited depth.
MAX_DEPTH = 30


#: Rows that a task trains on at most. Each takes about 20 KB there, four bytes for every feature.
PART_ROWS = 25_000


def _parts(train: DataFrame, n_rows: int) -> int:
    """Parts to train on: one for each core, or more where these would be too large.

    For every node of every tree, each part sends its counts over the network.
    """
    return max(train.sparkSession.sparkContext.defaultParallelism, -(-n_rows // PART_ROWS))


def fit_model(train: DataFrame, max_features: int = features.MAX_FEATURES,
              n_trees: int = N_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH,
              text_col: str = "code_snippet", label_col: str = "label") -> PipelineModel:
    """Fit vocabulary, IDF and forest on ``train``; return them as one pipeline.

    Trees use bootstrap samples, Gini impurity and a square-root share of the features
    per split, without class weights.
    """
    train = train.select(text_col, label_col).persist()
    try:
        n_docs = train.count()
        vocab = features.fit_vocabulary(features.with_terms(train, text_col), max_features)
        # At most max_features rows: the model has to hold them anyway.
        vocab_rows = [(r["term"], r["doc_freq"]) for r in vocab.orderBy("term_idx").collect()]
        tfidf = features.tfidf_model(vocab_rows, n_docs, text_col)
        vectors = (tfidf.transform(train)
                   .withColumn("_label", F.col(label_col).cast("double"))
                   .select("features", "_label").repartition(_parts(train, n_docs)).persist())
        forest = RandomForestClassifier(
            featuresCol="features", labelCol="_label", numTrees=n_trees, maxDepth=max_depth,
            featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
            subsamplingRate=1.0, minInstancesPerNode=1, seed=seed).fit(vectors)
        vectors.unpersist()
    finally:
        train.unpersist()
    return PipelineModel(stages=list(tfidf.stages) + [forest])


def forest_of(model: PipelineModel):
    return model.stages[-1]


def n_features(model: PipelineModel) -> int:
    return len(model.stages[1].vocabulary)


def predict(model: PipelineModel, df: DataFrame, n_labels: int | None = None) -> DataFrame:
    """Add ``prediction`` (int), ``probabilities`` (array by label) and ``confidence``.

    The forest averages class probabilities over trees; the prediction is the first label
    with the highest mean, so ties go to the lower label. Working columns are dropped.
    """
    added = ["tokens", "terms", "tf", "tfidf", "features", "rawPrediction", "probability"]
    present = [c for c in added if c in df.columns]
    scored = model.transform(df)
    probs = vector_to_array("probability")
    if n_labels is not None:
        pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(n_labels) - F.size(probs), F.lit(0)))
        probs = F.concat(probs, pad)
    return (scored.withColumn("prediction", F.col("prediction").cast("int"))
            .withColumn("probabilities", probs)
            .withColumn("confidence", F.array_max("probabilities"))
            .drop(*[c for c in added if c not in present]))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved scanner model; a folder without one is an error, never an empty model."""
    spark = spark or SparkSession.active()
    if not fs.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no saved scanner model at {path}")
    return PipelineModel.read().session(spark).load(path)
