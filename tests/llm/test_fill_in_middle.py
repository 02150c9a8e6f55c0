"""Rearranged texts against a plain implementation that cuts lists of lines."""

import hashlib
import re

import pytest

from vulnsift.llm import fill_in_middle as fim

#: Made-up texts with odd line ends, markers, signs that patterns treat specially, and many lines.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "a\r\nb\rc\n\n\nd", "\U0001f600\nü\n", "$1\n\\2\n(.*)", "<\nP>\n<S",
         "has <M> inside\nb", "line\n" * 200_000, "x" * 1_000_000, "a\nb\nc\n"]


def expected(doc_id, text, seed, changed, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return len(lines), "plain", text, None
    parts = prefix, middle, suffix = ["".join(p) for p in (lines[:a], lines[a:b], lines[b:])]
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", parts
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", parts


@pytest.mark.parametrize("changed,suffix_first", [(100, 50), (60, 0), (0, 100)])
def test_equals_cutting_lists_of_lines(spark, changed, suffix_first):
    rows = [(i, t, "en") for i, t in enumerate(TEXTS)] + [(None, "a\nb", None), (3, "one line", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fim.with_parts(fim.fill_in_middle(docs, 11, changed, suffix_first))
    got = [(r["doc_id"], r["n"], r["form"], r["output"], r["prefix"], r["middle"], r["suffix"]) for r in made.collect()]
    want = []
    for doc_id, text, _ in rows:
        n, form, output, parts = expected(doc_id, text, 11, changed, suffix_first)
        want.append((doc_id, n, form, output, *(parts or [None] * 3)))
    assert got == want
    assert fim.fill_in_middle(docs.limit(0), 11).count() == 0


def test_corpus_texts_come_back_whole(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = fim.corpus_examples(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        n, form, output, parts = expected(r["doc_id"], texts[r["doc_id"]], 7, 100, 50)
        assert (r["n"], r["form"], r["output_sha256"]) == (n, form, hashlib.sha256(output.encode()).hexdigest())
        assert (r["prefix_chars"], r["middle_chars"]) == ((len(parts[0]), len(parts[1])) if parts else (None, None))
