"""Estimated likeness of texts against the exact share of common shingles."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from vulnsift.llm import bin_minhash as mh


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def exact_likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_is_close_to_the_exact_share_and_unbiased():
    """Made-up texts that share between none and all of their words, short ones among them."""
    chance, a, b = random.Random(1), [], []
    for i in range(600):
        words = [str(chance.randrange(10 ** 6)) for _ in range(chance.choice([5, 30, 300, 3000]))]
        changed = words[:len(words) * (i % 11) // 10] if i % 11 < 10 else words
        a.append(" ".join(words))
        b.append(" ".join(changed + [str(chance.randrange(10 ** 6)) for _ in range(len(words) - len(changed))]))
    found = mh.likeness(mh.bin_codes(pa.array(a)), mh.bin_codes(pa.array(b)))
    exact = np.array([exact_likeness(x, y) for x, y in zip(a, b)])
    assert np.abs(found - exact).max() < 0.2 and np.sqrt(((found - exact) ** 2).mean()) < 0.05
    assert abs((found - exact).mean()) < 0.01
    assert (found[exact == 1] == 1).all()


def test_every_bin_is_filled_from_a_filled_one():
    values = np.full((3, mh.BINS), mh.EMPTY)
    values[0, 7], values[1, ::3] = 5, np.arange(len(range(0, mh.BINS, 3)))
    mh.fill_empty_bins(values)
    assert (values[0] == 5).all() and (values[1] != mh.EMPTY).all() and (values[2] == mh.EMPTY).all()


@pytest.mark.parametrize("ranges", [1, 8])
def test_each_document_meets_the_next_one(spark, ranges):
    """Made-up documents in no order, with gaps between ids that a double can't tell apart."""
    chance = random.Random(2)
    ids = [-5, 0, 3] + [2 ** 60 + i for i in range(40)] + chance.sample(range(10, 10 ** 6), 300)
    texts = {i: " ".join(chance.choices("abcdefgü", k=chance.randrange(40))) for i in ids}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
        rows = {r["doc_id"]: r for r in mh.compare_with_edited(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(texts)
    assert len(rows) == len(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, n = texts[doc_id], len(texts[doc_id])
        edited = text[:n - n // 4] + texts[following][:n // 4]
        assert rows[doc_id]["n_chars"] == n
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id]["near_edited"] == pytest.approx(exact_likeness(text, edited), abs=0.35)


def test_odd_rows(spark):
    rows = [(None, "a b"), (None, None), (3, " \n"), (3, "c"), (3, "c"), (4, "word " * 300_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, copied int")
    got = mh.compare_with_edited(docs).collect()
    assert sorted(r["n_chars"] for r in got) == [0, 1, 1, 2, 3, 1_500_000]
    prints = [bytes(r["fingerprint"]) for r in mh.add_fingerprints(docs).collect()]
    assert prints[1] == prints[2] == bytes(256) and prints[3] == prints[4] != prints[0]
    single = mh.compare_with_edited(docs.filter("doc_id = 4")).first()
    assert single["near_next"] == single["near_edited"] == 1
    assert mh.compare_with_edited(docs.limit(0)).count() == mh.add_fingerprints(docs.limit(0)).count() == 0
