"""Cleaning, decoding and tokenising, checked on edge cases and against plain-Python models."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vulnsift.functions import text

CLEAN_CASES = [
    ("a = 1  # note\n\n\tb  =  2\n", "a = 1 b  =  2"),
    ('c = "#fff"; eval(x)', 'c = "'),
    ('def f():\n    """doc\n    more"""\n    return 1', "def f(): return 1"),
    ("x = '''a''' + y + '''b'''", "x =  + y +"),
    ('q = f"""SELECT {x}"""\nrun(q)', "q = f run(q)"),
    ('"""see #1"""\neval(x)\n"""end"""', 'end"""'),
    ('"""open\nx = 1', '"""open x = 1'),
    ("# only\n  \n", ""),
    ("", ""),
    ("a#x\ry\nb", "a b"),
    ("\xa0a\x1c", "a"),
    ("﻿# c", "﻿"),
]


def without(text: str, opening: str, closing: str, to_end: bool = False) -> str:
    """``text`` less every part from ``opening`` to the next ``closing``.

    With ``to_end`` the closing mark stays and a part without one reaches to the end.
    """
    kept, at = [], 0
    while (start := text.find(opening, at)) >= 0:
        stop = text.find(closing, start + len(opening))
        if stop < 0 and not to_end:
            break
        kept.append(text[at:start])
        at = len(text) if stop < 0 else stop if to_end else stop + len(closing)
    return "".join(kept) + text[at:]


def python_clean(code: str) -> str:
    """The cleaning rule as a scanner over the text, for the property tests."""
    code = without(code, "#", "\n", to_end=True)
    for quotes in ('"' * 3, "'" * 3):
        code = without(code, quotes, quotes)
    trimmed = map(str.strip, code.split("\n"))
    return " ".join(filter(None, trimmed))


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_clean_code_edge_cases(spark):
    got = _apply(spark, [c[0] for c in CLEAN_CASES], text.clean_code)
    assert got == [c[1] for c in CLEAN_CASES]


def test_crlf_is_normalised_before_cleaning(spark):
    got = _apply(spark, ["a\r\nb\r\n", "x # c\ry"], lambda c: text.clean_code(text.normalize_newlines(c)))
    assert got == ["a b", "x y"]


_alphabet = st.sampled_from(list("ab #'\"\n\r\t \xa0 　﻿​é_1") + ['"""', "'''"])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(_alphabet, max_size=30).map("".join), min_size=1, max_size=20))
def test_clean_code_matches_python_model(spark, values):
    assert _apply(spark, values, text.clean_code) == [python_clean(v) for v in values]


def test_decode_drops_invalid_bytes_and_keeps_bom(spark):
    raw = [b"ev\xffal", b"\xef\xbb\xbf# c", "café � ok".encode(), b"a\r\nb\rc", b"\xe9t\xe9"]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(raw)], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(text.decode_source("b")).collect()]
    expect = [b.decode("utf-8", errors="ignore").replace("\r\n", "\n").replace("\r", "\n") for b in raw]
    assert got == expect


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=25))
def test_decode_matches_python_ignore(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(text.decode_utf8_ignore("b")).collect()]
    assert got == [b.decode("utf-8", errors="ignore") for b in blobs]


def test_tokens_and_terms(spark):
    df = spark.createDataFrame([("Os.System(x + cmd_1)",), ("",), ("a",)], "s string")
    rows = df.select(text.tokenize("s").alias("t")).select("t", text.word_ngrams("t").alias("g")).collect()
    assert rows[0]["t"] == ["os", "system", "cmd_1"]
    assert rows[0]["g"] == ["os", "system", "cmd_1", "os system", "system cmd_1"]
    assert rows[1]["g"] == [] and rows[2]["g"] == []


@pytest.mark.parametrize("value,digits,expected", [
    (0.0625, 1, "6.2%"), (0.0625, 2, "6.25%"), (1.0, 1, "100.0%"), (0.0, 2, "0.00%"), (0.35, 1, "35.0%"),
])
def test_percent_text(spark, value, digits, expected):
    from vulnsift.functions.rules import percent_text
    df = spark.createDataFrame([(value,)], "c double")
    assert df.select(percent_text("c", digits)).first()[0] == expected


def test_percent_text_matches_python(spark):
    from vulnsift.functions.rules import percent_text
    values = [i / 10000 for i in range(0, 10001, 7)] + [0.00125, 0.00375, 0.9995]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c double")
    got = [r[0] for r in df.orderBy("i").select(percent_text("c", 1)).collect()]
    assert got == [f"{v * 100:.1f}%" for v in values]


def test_repo_coordinates_rule(spark):
    from vulnsift.functions.rules import repo_coordinates
    urls = ["https://github.com/acme/app.git/", "https://github.com/acme", "http://github.com/a/b",
            "https://github.com/acme/acme.github.io", "https://github.com/a/b/tree/main", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    c = repo_coordinates("u")
    rows = df.orderBy("i").select(c["status"], c["owner"], c["repo"]).collect()
    assert [tuple(r) for r in rows] == [
        ("ok", "acme", "app"), ("unparseable", None, None), ("rejected", None, None),
        ("ok", "acme", "acmehub.io"), ("ok", "tree", "main"), ("rejected", None, None)]


def test_long_runs_of_white_space_are_cleaned_quickly(spark):
    line = "a" + " " * 1_000_000 + "b"
    assert _apply(spark, [line + "\n" * 200_000 + " " * 1_000_000], text.clean_code) == [line]
