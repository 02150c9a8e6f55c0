"""Corpus operators on small made-up documents, against brute force and the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from vulnsift.llm import (bpe, class_model, exact_copies, language, near_copies, nearest_vectors, packing,
                          token_counts, token_files, tokenizer, toxicity)

#: Made-up texts with odd white space, scripts, repeats and a special token.
TEXTS = [None, "", " ", "a", "Hello  world\n\n  again ", "x<|endoftext|> y", "it's  we'll\t12345 ---",
         "\u65e5\u672c\u8a9e \u30c6\u30ad\u30b9\u30c8 \U0001f600", "word " * 3000, "a" * 5000, "same text", "same text",
         "Same TEXT", "tion ingly theand " * 40]
SCHEMA = "doc_id long, text string, lang string, source string, node long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, "en", f"s{i % 3}", i) for i, t in enumerate(TEXTS)] + [(None, "same text", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    loaded = Tokenizer.from_file(tokenizer.default_tokenizer())
    return lambda text: loaded.encode(text or "", add_special_tokens=False).ids


def by_text(docs):
    return sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"]) for r in docs.collect()),
                  key=lambda r: r[:2])


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_all_documents_in_order(docs, none, encode):
    index = token_files.write_token_files(docs, tokenizer.default_tokenizer(), end_id=0, length=64)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.token_file_digests(index).collect()}
    start = 0
    for known, doc_id, text in by_text(docs):
        ids = encode(text) + [0]
        assert got[doc_id if known else None] == (start, len(ids), crc(ids))
        start += len(ids)
    first = index.orderBy("shard", "file_start").first()
    ids, mask = token_files.TokenFile(first["file"]).sequence(0)
    assert len(ids) == len(mask) == 64 and mask[0]
    empty = token_files.write_token_files(none, tokenizer.default_tokenizer(), end_id=0)
    assert token_files.token_file_digests(empty).count() == 0


def test_bpe_equals_the_library(docs, none, encode):
    own = bpe.BacktrackingBpe(open(tokenizer.default_tokenizer(), encoding="utf-8").read())
    chance = random.Random(5)
    for text in TEXTS[1:] + ["".join(chance.choices("abethion \n", k=80)) for _ in range(300)]:
        assert own.encode(text) == encode(text)
    rows = bpe.round_trip_digests(docs, tokenizer.default_tokenizer()).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert r["n_tokens"] == len(encode(texts[r["doc_id"]]))
    assert bpe.round_trip_digests(none, tokenizer.default_tokenizer()).count() == 0


def test_token_counts_equal_the_library(docs, none):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, pieces).collect():
        assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
    assert token_counts.count_tokens(none, pieces).count() == 0


def test_exact_copies(docs, none):
    groups = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    rows = exact_copies.find_copies(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        same = next(g for g in groups.values() if r["doc_id"] in g)
        assert r["keep_id"] == max(x for x in same if x is not None) and r["group_size"] == len(same)
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.find_copies(none).count() == exact_copies.drop_copies(none).count() == 0


def test_of_repeated_rows_one_stays(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert exact_copies.find_copies(twice).filter("kept").count() == exact_copies.drop_copies(twice).count() == 1


def test_patricia_trie_keeps_keys_apart():
    chance, trie, seen = random.Random(2), exact_copies.PatriciaTrie(), {}
    for i in range(5000):
        key = bytes(chance.choices(b"ab", k=chance.randrange(12)))
        value = trie.entry(key)
        assert value == seen.setdefault(key, [])
        value.append(i)
        seen[key] = value


@pytest.mark.parametrize("group_size", [4096, 16])
def test_near_links_join_what_brute_force_joins(spark, group_size):
    chance, codes = random.Random(3), set()
    for base in [chance.getrandbits(64) for _ in range(3)]:
        for _ in range(150):
            codes.add(base ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))))
    codes = sorted(codes)
    first = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 2 and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = near_copies.near_links(spark.createDataFrame([(c,) for c in signed], "code long"), 2, group_size)
    low = {r["a"]: r["low"] for r in near_copies.connected_components(links).collect()}
    names = [low.get(c, c) for c in signed]
    assert len(set(zip(first, names))) == len(set(first)) == len(set(names))


def test_near_copies_of_odd_texts(docs, none):
    rows = {r["doc_id"]: r for r in near_copies.find_near_copies(docs).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert rows[0]["fingerprint"] == "0" * 16 and rows[14]["component_id"] == 0  # null, empty and blank
    assert rows[77]["component_id"] == rows[84]["component_id"] == rows[None]["component_id"] == 70
    assert near_copies.drop_near_copies(none).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    """Made-up rows with repeated and missing ids."""
    rows = [(1, "one two three"), (2, "One two  three"), (2, "a text of its own"), (None, "one TWO three"),
            (None, "without any id"), (None, "Without any id")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].lower() for r in kept) == ["a text of its own", "one two three", "without any id"]
    assert {r["doc_id"] for r in kept} == {1, 2, None}


def test_packing_is_gapless_and_close_to_the_bound(docs, none, encode):
    rows = packing.pack_documents(docs, tokenizer.default_tokenizer(), capacity=64).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sequences, held = {}, 0
    for r in rows:
        ids = (encode(texts[r["doc_id"]]) + [2])[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == crc(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        held += r["length"]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert held == sum(len(encode(t)) + 1 for t in texts.values())
    assert len(sequences) <= held // 64 + 2
    assert packing.pack_documents(none, tokenizer.default_tokenizer()).count() == 0


def test_fixed_sequences_belong_to_an_optimum():
    def fewest(sizes, capacity):
        """Brute force: every piece in turn goes to each sequence with room or to a new one."""
        best = len(sizes)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(sizes):
                best = len(rooms)
                return
            for j in range(len(rooms)):
                if rooms[j] >= sizes[i]:
                    place(i + 1, rooms[:j] + [rooms[j] - sizes[i]] + rooms[j + 1:])
            place(i + 1, [*rooms, capacity - sizes[i]])
        place(0, [])
        return best

    chance = random.Random(4)
    for _ in range(60):
        sizes = sorted((chance.randint(1, 12) for _ in range(7)), reverse=True)
        left = np.bincount(sizes, minlength=13)
        fixed = sum(n for n, _ in packing.fix_dominating(left, 12))
        rest = np.repeat(np.arange(13), left)[::-1].tolist()
        assert fixed + (fewest(rest, 12) if rest else 0) == fewest(sizes, 12)


def test_nearest_vectors_with_copies_and_invalid_rows(spark):
    random_vectors = np.random.default_rng(1).standard_normal((300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {}
    for r in nearest_vectors.nearest_vectors(df, "id % 50 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    valid = [(i, np.array(v)) for i, v in rows[:320]]
    assert set(got) == {i for i, _ in valid if i % 50 == 0}
    for q, v in valid:
        if q % 50 == 0:
            near = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 9), i)
                          for i, w in valid if i != q)
            assert got[q] == [i for _, i in near[:5]]
    assert nearest_vectors.nearest_vectors(df.limit(0), "true", 5).count() == 0


def near_by_brute_force(vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = np.round(unit @ unit[query], 14)
    score[query] = -2
    return np.lexsort((np.arange(len(score)), -score))[:k].tolist()


def found_neighbours(spark, vectors, asks, scratch):
    pq.write_table(pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)}), f"{scratch}/vectors.parquet")
    got = {}
    found = nearest_vectors.nearest_vectors(spark.read.parquet(f"{scratch}/vectors.parquet"), asks, 5)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    return got


def test_no_neighbour_is_lost_in_a_large_table(spark, scratch):
    vectors = np.random.default_rng(2).standard_normal((100_000, 32))
    got = found_neighbours(spark, vectors, "id % 5000 = 0", scratch)
    assert got == {q: near_by_brute_force(vectors, q, 5) for q in range(0, 100_000, 5000)}


def test_neighbours_in_large_groups_of_almost_equal_vectors(spark, scratch):
    chance = np.random.default_rng(3)
    vectors = chance.standard_normal(16) + 1e-3 * chance.standard_normal((40_000, 16))
    vectors[1::2] = np.arange(1, 20_001)[::-1, None] * np.arange(1.0, 17)  # one direction, many lengths
    got = found_neighbours(spark, vectors, "id % 4001 = 0", scratch)
    assert got == {q: near_by_brute_force(vectors, q, 5) for q in range(0, 40_000, 4001)}


def test_neighbours_beyond_the_edge_of_a_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "FILE_ROWS", 50)
    monkeypatch.setattr(nearest_vectors, "QUERY_VALUES", 1000)
    vectors = np.random.default_rng(4).standard_normal((600, 8))
    got = found_neighbours(spark, vectors, "id % 3 = 0", scratch)
    assert got == {q: near_by_brute_force(vectors, q, 5) for q in range(0, 600, 3)}


def test_curves_show_most_near_neighbours(spark):
    chance = np.random.default_rng(5)
    vectors = np.repeat(chance.standard_normal((5000, 32)), 8, axis=0)
    vectors += 0.1 * chance.standard_normal(vectors.shape)
    table = pa.table({"point": np.arange(len(vectors)), "vector": list(vectors),
                      "asks": np.arange(len(vectors)) % 100 == 0})
    near = nearest_vectors.near_on_curves(spark.createDataFrame(table), 6).collect()
    seen = {(r["query"], r["point"]) for r in near}
    true = {(q, p) for q in range(0, len(vectors), 100) for p in near_by_brute_force(vectors, q, 5)}
    assert len(true & seen) >= 0.9 * len(true)


def test_vectors_of_differing_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0]), (2, [1.0, 1.0, 0.0]), (3, [0.0, 0.0, 3.0]), (4, [])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest_vectors.nearest_vectors(df, "id = 0", 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3]


@pytest.fixture(scope="module")
def invented(spark):
    """Invented words in two languages; toxic texts hold the invented insult 'grozzle'."""
    chance, rows = random.Random(6), []
    for i in range(400):
        words = chance.choices(["tho", "wick", "shan", "ough"] if i % 2 else ["\u00fcber", "zung", "keit", "sch\u00f6"], k=30)
        rows.append((i, " ".join(words + ["grozzle"] * (i % 5 == 0)), "en" if i % 2 else "de", f"h{i % 4}.org", int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int")


def test_toxicity_on_held_out_texts(invented, docs, none):
    model = toxicity.train(invented, invented.filter("doc_id < 300"))
    rows = toxicity.score_toxicity(invented, model).select("row.doc_id", "row.toxic", "toxicity").collect()
    assert all((r["toxicity"] >= 0.5) == r["toxic"] for r in rows)
    odd = toxicity.score_toxicity(docs, model)
    assert odd.filter("toxicity between 0 and 1").count() == len(TEXTS) + 1
    untrained = toxicity.train(none.withColumn("toxic", F.lit(1)), none.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(docs, untrained).count() == len(TEXTS) + 1


def test_language_from_text_and_other_evidence(invented, docs, none):
    model = language.train(invented)
    def judge(rows):
        weighed = language.add_text_evidence(rows, "text", model)
        return language.fuse_evidence(weighed, model["languages"], weighed["row.lang"], weighed["row.source"])
    assert judge(invented).filter("language <> row.lang").count() == 0
    odd = {r["row"]["doc_id"]: r["language"] for r in judge(docs).collect()}
    assert len(odd) == len(TEXTS) + 1 and odd[0] == odd[7] == odd[49] == "und"
    assert judge(none).count() == 0


def test_rare_languages_are_learnt(invented):
    rare = invented.filter("doc_id in (1, 3)").withColumn("lang", F.lit("rare"))
    assert language.train(invented.unionByName(rare), sample_rows=5)["languages"] == ["de", "en", "rare", "und"]
    assert language.language_sample(invented, 5).groupBy("label").count().filter("count = 5").count() == 2


def test_class_model_beats_the_unigram_base(invented, docs, none):
    marked = invented.withColumn("held_out", F.col("doc_id") % 10 == 0)
    total = class_model.score_texts(marked).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
    rows = class_model.score_texts(docs.withColumn("held_out", F.lit(False))).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[0] == 1 and len(rows) == len(TEXTS) + 1
    assert class_model.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_rare_words_of_one_ending_get_classes_of_their_own(spark):
    """Made-up words of two kinds take turns; all end alike and most are too rare to start alone."""
    chance = random.Random(7)
    rows = [(i, " ".join(f"{'pq'[j % 2]}{chance.randrange(1500)}end" for j in range(100)), i % 10 == 0)
            for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    gain = class_model.score_texts(texts, classes=8).filter("held_out").agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.25  # knowing the kind of the next word is worth log10(2), or 0.30
