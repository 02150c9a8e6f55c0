"""Language evidence of pages, and the whole way from documents to training sequences."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vulnsift.llm import language
from vulnsift.llm.storage import passing_tables, stored


def test_visible_text_equals_a_pattern():
    """Made-up markup, most of it broken. The pattern tries every start, which is slow on long pages."""
    pattern = re.compile(r"<!--.*?-->|<(script|style|head)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
    chance = random.Random(1)
    parts = ["<", ">", "<!--", "-->", "<script>", "</script >", "<HEAD x=1>", "</head>", "a", " b\n", "<p class=c>", "<header>", "</style>"]
    for _ in range(3000):
        page = "".join(chance.choices(parts, k=12))
        assert language.visible_text(page) == pattern.sub(" ", page), page


@pytest.mark.parametrize("tag", ["<script>", "<!-- ", "<", "<p ", "</head", "<style></script>"])
def test_unclosed_tags_take_no_time(tag):
    began = time.process_time()
    language.visible_text(tag * (1_000_000 // len(tag)))
    assert time.process_time() - began < 3


def test_a_page_is_no_evidence_for_itself(spark):
    scores = [-30.0, -33.0, -60.0]
    rows = spark.createDataFrame([((1, "en-US", "a.example.org"), scores)],
                                 "row struct<id:int,lang:string,host:string>, likelihoods array<double>")
    found = language.fuse_evidence(rows, ["de", "en", "und"], F.col("row.lang"), F.col("row.host")).first()
    chances = np.exp(np.array(scores) * language.TEXT_WEIGHT)
    assert found["language"] == "de" and found["probability"] == pytest.approx(chances[0] / chances.sum())


def test_without_declared_languages_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, 9), (2, None, None, None, 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.drop_unreadable(spark, docs, "").count() == 2


def test_pipeline_from_documents_to_sequences(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").filter("toxic = 1").collect()}
    places, kept = {}, set()
    for r in corpus_pipeline.run(spark, sf0001).collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        kept.add(r["doc_id"])
    for inside in places.values():
        ends = np.cumsum([length for _, length in sorted(inside)])
        assert [at for at, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= 1024
    texts = [docs[i] for i in kept]
    assert len(set(texts)) == len(texts)
    clean = {t for i, t in docs.items() if i not in toxic and t and len(t) > 200}
    assert len(clean & set(texts)) > 0.8 * len(clean) and len(kept & toxic) < 0.5 * len(toxic)


def test_only_the_last_table_of_a_finished_step_stays(spark):
    before = stored(spark.range(3), "steps")
    with passing_tables(spark) as keep_last:
        tables = [stored(spark.range(i), "steps") for i in (4, 5)]
        keep_last()
    after = stored(spark.range(6), "steps")
    assert [t.count() for t in (before, tables[1], after)] == [3, 5, 6]
    assert not os.path.exists(tables[0].inputFiles()[0].removeprefix("file://"))
