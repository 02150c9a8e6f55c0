"""Vector codes against Lloyd's algorithm on whole arrays."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from vulnsift.llm import vector_codes as vc


def brute_force(rows):
    rows = sorted((r for r in rows if r[2] and all(x is not None and np.isfinite(x) for x in r[2])), key=lambda r: r[0])
    points = np.array([[int(np.floor(4096 * x)) for x in v] for _, _, v in rows]).reshape(len(rows), 8, -1)
    books = [points[:16, p].copy() for p in range(8)]

    def distances(p):
        return ((points[:, p][:, None] - books[p][None]) ** 2).sum(axis=2)

    for _ in range(6):
        for p, book in enumerate(books):
            chosen = distances(p).argmin(axis=1)
            for entry in set(chosen.tolist()):
                book[entry] = points[chosen == entry, p].sum(axis=0) // (chosen == entry).sum()
    last = [distances(p) for p in range(8)]
    codes = np.stack([d.argmin(axis=1) for d in last], axis=1)
    errors = sum(d.min(axis=1) for d in last).tolist()
    by_label = Counter()
    for (_, label, _), error in zip(rows, errors):
        by_label[label] += error
    text = ",".join(str(x) for book in books for x in book.ravel())
    return sorted((i, bytes(c.tolist()).hex(), e, by_label[label], hashlib.sha256(text.encode()).hexdigest())
                  for (i, label, _), c, e in zip(rows, codes, errors))


@pytest.mark.parametrize("n", [5, 700])
def test_equals_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr(vc, "SALT_ROWS", 100)
    chance = np.random.default_rng(n)
    rows = [(i, None if i % 7 == 0 else i % 5, v.tolist()) for i, v in enumerate(chance.standard_normal((n, 16)))]
    rows += [(n + i, 1, rows[1][2]) for i in range(n // 2)]  # a third of all vectors are one
    rows += [(-1, 1, None), (-2, 1, []), (-3, 1, [None] * 16), (-4, 1, [float("nan")] * 16), (-5, 1, [float("inf")] * 16)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, code string")
    assert sorted(map(tuple, vc.compress_vectors(df.repartition(4)).collect())) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, 1, [1e30] * 8), (None, None, [0.5] * 8), (2, None, [0.1] * 16), (2, 3, [0.25] * 8), (2, 3, [0.25] * 8)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    got = vc.compress_vectors(df).collect()
    assert len(got) == 5 and [r["id"] for r in got if r["code"] is None] == [2]
    assert vc.compress_vectors(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vc.compress_vectors(spark.createDataFrame([(1, 1, [0.5] * 9)], df.schema))
