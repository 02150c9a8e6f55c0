"""Edge cases with results written by hand."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from vulnsift.functions import requests, rules, text
from vulnsift.plans import requests as batch_requests
from vulnsift.plans import scanning
from vulnsift.sources import corpus
from vulnsift.streaming import sinks


def test_no_confidence_has_no_band(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.29,), (0.95,), (1.0,)], "c double")
    assert [r[0] for r in df.select(rules.confidence_band("c")).collect()] == [None, 0, 2, 9, 9]


def test_a_body_is_exactly_one_json_object(spark):
    bodies = {'{"code": "x"}': True, ' {"code": "x"} ': True, '{"code": "x"} junk': False,
              '{"code": "x"}] [': False, "[1]": False, "1": False, "": False, None: False,
              '{"code": "x"}, 2': False, '{"code": "a", "code": "x"}': True, '{"code": "x"},"end-of-body"': False,
              '{"code": "x"}] [{}': False, '{"code": "x"},{}] [{}': False, "{'code': 'x'}": False,
              '{"code": "x", "code": 1, "code": "x", "b": {"c": 1, "c": 2}}': True, '{"code": "x"': False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select("body", requests.is_json_object("body"), requests.string_field("body", "code")).collect()
    assert {r[0]: r[1] for r in rows} == bodies
    assert all(r[2] == ("x" if r[1] else "") for r in rows)


def test_rejected_requests_can_be_read_back(spark, sf0001, scratch):
    rows = {r["request_id"]: r["reject_reason"] for r in
            batch_requests.validate_requests(spark, sf0001, f"{scratch}/q").collect() if r["status"] == "rejected"}
    kept = spark.read.parquet(f"{scratch}/q")
    assert rows and {r["request_id"]: r["reject_reason"] for r in kept.collect()} == rows
    sent = batch_requests.unique_requests(spark, sf0001).select(kept.columns[:-1])
    assert kept.drop("reject_reason").exceptAll(sent).count() == 0


def test_labels_come_with_every_known_folder(spark):
    rows = [(1, "xss", "a.py", "x = 1"), (2, "safe", "b.py", "# note")]
    df = spark.createDataFrame(rows, "sample_id long, category_name string, file_name string, code string")
    assert sorted(corpus.build_dataset(df).collect()) == [(1, "x = 1", 4, "xss"), (2, "", 0, "safe")]


def test_a_replayed_batch_counts_once(spark, scratch):
    for batch, value in ((0, 1), (1, 2), (1, 2)):
        sinks.append_batch(spark.createDataFrame([(value,)], "x int"), f"{scratch}/t", batch)
    rows = sinks.read_committed(spark, f"{scratch}/t", "x int").select(F.col("x")).collect()
    assert sorted(r[0] for r in rows) == [1, 2]


def test_jobs_on_names_do_not_read_file_contents(spark, sf0001):
    plan = scanning.filter_scannable_extensions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "abs_path" in plan and "content#" not in plan.split("Relation")[0]


def test_a_given_model_must_exist(spark, sf0001, scratch):
    with pytest.raises(FileNotFoundError):
        scanning.score_code(spark, sf0001, model_path=scratch)


def test_bytes_break_where_python_stops_decoding(spark):
    cases = [b"", b"abc", "aé€😀z".encode(), b"\xff", b"ab\xc3", b"\xc3\xa0\xa0", b"x\xe2\x82", b"\xe0\x80\x80",
             b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xf0\x9f\x98\x80\x80", b"\xc0\xaf", b"\xef\xbb\xbfok", None]

    def stop(data):
        try:
            data is None or data.decode()
        except UnicodeDecodeError as e:
            return e.start

    df = spark.createDataFrame([(c,) for c in cases], "content binary")
    rows = df.select("content", text.invalid_utf8_offset("content").alias("at")).collect()
    assert [r["at"] for r in rows] == [stop(c) for c in cases]


def test_refused_files_lie_apart(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    rows = scanning.strict_source_read(spark, base, f"{scratch}/read").collect()
    lenient = {r["file_id"]: r["code"] for r in scanning.decode_source(spark, base).collect()}
    assert len(rows) == scanning.current_files(spark, base).count()
    assert {r["status"] for r in rows} == {"ok", "invalid", "error"}
    for r in rows:
        assert (r["code"] is not None) == (r["status"] == "ok")
        assert (r["bad_offset"] is not None) == (r["status"] == "invalid")
        assert r["status"] != "ok" or r["code"] == lenient[r["file_id"]]
    refused = spark.read.parquet(f"{scratch}/read/status=invalid")
    assert refused.count() == sum(r["status"] == "invalid" for r in rows)


def test_text_jobs_shuffle_results_only(spark, sf0001):
    plan = scanning.duplicate_source_files(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan.split("content_hash", 1)[1]
    assert "max_by(struct(file_id" in grouped and "max_by(content" not in plan
