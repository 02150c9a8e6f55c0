"""Split quotas, vocabulary, TF-IDF weights, the forest and hold-out metrics."""

import math

import pytest
from pyspark.sql import functions as F

from vulnsift.operators import features, metrics, split
from vulnsift.operators import model as forest
from vulnsift.plans import training


def test_split_quotas_rule():
    q = split.split_quotas({0: 150, 1: 150, 2: 150, 3: 150, 4: 150})
    assert all(v == (120, 30) for v in q.values())
    q = split.split_quotas({0: 7, 1: 2, 2: 3})
    assert sum(t for t, _ in q.values()) == 12 - math.ceil(0.2 * 12)
    with pytest.raises(ValueError):
        split.split_quotas({0: 5, 1: 1})


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, i % 3 if i % 10 else 3) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "sample_id bigint, label int")
    a = {r[0]: r[1] for r in split.stratified_split(df).select("sample_id", "split").collect()}
    b = {r[0]: r[1] for r in split.stratified_split(df.repartition(7)).select("sample_id", "split").collect()}
    assert a == b and len(a) == len(rows)
    counts = {}
    for sid, lab in rows:
        counts[lab] = counts.get(lab, 0) + 1
    quotas = split.split_quotas(counts)
    for lab, (n_train, n_test) in quotas.items():
        got = sum(1 for sid, l in rows if l == lab and a[sid] == "test")
        assert got == n_test


def test_split_rejects_single_row_label(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "sample_id bigint, label int")
    with pytest.raises(ValueError):
        split.stratified_split(df).collect()


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc"), (3, "dd"), (4, "x")],
                                 "sample_id int, code_snippet string")
    vocab = features.fit_vocabulary(features.with_terms(docs))
    rows = [(r["term"], r["doc_freq"]) for r in vocab.orderBy("term_idx").collect()]
    model = features.tfidf_model(rows, 4)
    parts = features.with_sparse_parts(model.transform(docs))
    out = {r[0]: (r[1], r[2]) for r in parts.select("sample_id", "indices", "values").collect()}
    terms = [t for t, _ in rows]
    weights = dict(zip([terms[i] for i in out[1][0]], out[1][1]))
    assert round(weights["aa"], 4) == 0.6732
    assert all(round(weights[t], 4) == 0.4269 for t in ["aa bb", "bb", "bb aa"])
    assert out[4] == ([], [])


def test_vocabulary_cap_ties_by_term(spark):
    docs = spark.createDataFrame([(1, "zz yy xx ww")], "sample_id int, code_snippet string")
    vocab = features.fit_vocabulary(features.with_terms(docs), max_features=3)
    assert [r["term"] for r in vocab.orderBy("term_idx").collect()] == ["ww", "xx", "xx ww"]


def test_metrics_on_known_pairs(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 2), (2, 2)], "label int, prediction int")
    acc = metrics.accuracy(pairs).first()
    assert (acc["n_test"], acc["n_correct"], acc["accuracy"]) == (5, 4, 0.8)
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(pairs).collect()}
    assert len(cm) == 9 and cm[(0, 1)] == 1 and cm[(1, 0)] == 0
    classes = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "label int, report_name string")
    rep = {r["name"]: r for r in metrics.classification_report(metrics.confusion_matrix(pairs), classes).collect()}
    assert rep["A"]["recall"] == 0.5 and rep["B"]["precision"] == 0.5
    assert rep["accuracy"]["f1"] == 0.8 and rep["macro avg"]["support"] == 5


def test_model_recovers_labels_and_reloads(spark, sf001):
    pred = training.predict_classes(spark, sf001).filter(F.col("split") == "test")
    stats = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert stats >= 0.9
    conf = training.predict_confidence(spark, sf001).collect()
    for r in conf:
        assert abs(sum(r["probabilities"]) - 1.0) < 1e-9
        assert r["confidence"] == r["probabilities"][r["prediction"]]
    again = training.save_and_reload_model(spark, sf001).collect()
    assert all(r["prediction"] == r["reloaded_prediction"] and r["confidence"] == r["reloaded_confidence"]
               for r in again)


def test_missing_model_is_an_error(scratch):
    from vulnsift.operators.model import load_model
    with pytest.raises(FileNotFoundError):
        load_model(scratch)


def test_dataset_csv_round_trip_keeps_values(spark, scratch):
    from vulnsift.sources import corpus
    odd = [('say "hi", ok', 1, "xss"), ("back\\slash é", 0, "safe"), ("", 2, "unsafe_eval"),
           (" lead", 3, "sql_injection")]
    df = spark.createDataFrame(odd, "code_snippet string, label int, category_name string")
    path = corpus.write_dataset_csv(df, f"{scratch}/csv")
    back = sorted(tuple(r) for r in corpus.read_dataset_csv(spark, path).collect())
    assert back == sorted(odd)


def test_copies_share_a_fold_and_no_fold_is_empty(spark):
    rows = [(i, f"f{i % 3}(x{i})") for i in range(300)] + [(1000 + i, f"rare {chr(97 + i)}") for i in range(4)]
    df = spark.createDataFrame(rows, "sample_id long, code_snippet string")
    group = F.regexp_replace("code_snippet", "[0-9]", "")
    folds = {r["sample_id"]: r["fold"] for r in split.balanced_folds(df, group, 5).collect()}
    again = {r["sample_id"]: r["fold"] for r in split.balanced_folds(df.repartition(7), group, 5).collect()}
    assert folds == again and set(folds.values()) == set(range(5)) and len(folds) == len(rows)
    assert len({folds[i] for i in range(300)}) == 1  # digits apart, all of these are one text
    with pytest.raises(ValueError):
        split.balanced_folds(df.filter("sample_id < 1003"), group, 5)


def test_cross_validation(spark, sf0001, scratch):
    rows = training.cross_validated_predictions(spark, sf0001, k=3, output_dir=f"{scratch}/accuracy").collect()
    code = {r["sample_id"]: r["code_snippet"] for r in training.usable_rows(spark, sf0001).collect()}
    assert {r["sample_id"] for r in rows} == set(code) and {r["fold"] for r in rows} == {0, 1, 2}
    same = {}
    for r in rows:
        assert r["prediction"] in {x["label"] for x in rows if x["fold"] != r["fold"]} and 0 < r["confidence"] <= 1
        found = r["prediction"], r["confidence"], r["fold"]
        assert same.setdefault(code[r["sample_id"]], found) == found
    accuracy = {r["fold"]: (r["n"], r["accuracy"]) for r in spark.read.json(f"{scratch}/accuracy").collect()}
    assert set(accuracy) == {None, 0, 1, 2}
    for fold, (n, share) in accuracy.items():
        right = [r["prediction"] == r["label"] for r in rows if fold is None or r["fold"] == fold]
        assert (n, round(share, 9)) == (len(right), round(sum(right) / len(right), 9))


@pytest.mark.parametrize("parts", [1, 64])
def test_trees_are_fitted_on_one_part_for_each_core(spark, monkeypatch, parts):
    fitted, fit = [], forest.RandomForestClassifier.fit
    monkeypatch.setattr(forest.RandomForestClassifier, "fit",
                        lambda self, rows: fitted.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    train = spark.createDataFrame([(f"eval word{i % 3}", i % 2) for i in range(40)], "code_snippet string, label int")
    forest.fit_model(train.repartition(parts), n_trees=2)
    monkeypatch.setattr(forest, "PART_ROWS", 1)
    forest.fit_model(train.repartition(parts), n_trees=2)
    cores = spark.sparkContext.defaultParallelism
    assert fitted == [cores, max(cores, 40)]
