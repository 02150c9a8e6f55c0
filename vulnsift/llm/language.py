"""Language of pages and documents, from all the evidence there is.

Bayes' rule combines how likely the text is in each language (letter n-grams), how often pages in
that language declare what this one declares, and how common the language is on its host. The
host's shares are smoothed with those of its domain, these with those of the address suffix, and
these with those of all pages. A page doesn't count as evidence for itself.

One more language, ``und``, finds every n-gram equally likely. It wins where a text resembles
none of the languages that the model has learnt.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnsift.llm.ngrams import LETTERS, ngram_buckets, text_bytes
from vulnsift.llm.storage import read_documents, stored

SIZES = range(3, 4)
BITS = 15
UNKNOWN = "und"
#: Documents of each declared language that the text model is fitted on.
SAMPLE_ROWS = 10_000
TRAIN_TASKS = 32
#: Pages that the shares of the next wider group count for.
PRIOR_WEIGHT = 5.0
#: N-grams overlap, so each adds less than one of its own would.
TEXT_WEIGHT = 1 / 3

#: What begins a part of a page that readers don't see, and what ends it.
OPENING = re.compile(r"<(!--|(?:script|style|head)\b)?", re.I)
CLOSING = {"": re.compile(">"), "!--": re.compile("-->")} | {
    tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "head")}


def visible_text(page: str) -> str:
    """``page`` with a space for each tag, comment, script, style and head, in one pass forward.

    A part that never ends is taken for a plain tag. What has no end once has none further on, so no
    part of the page is searched again and again.
    """
    kept, at, endless = [], 0, set()
    while opening := OPENING.search(page, at):
        for kind in dict.fromkeys(((opening[1] or "").lower(), "")):
            closing = None if kind in endless else CLOSING[kind].search(page, opening.end())
            if closing:
                break
            endless.add(kind)
        else:
            break
        kept.append(page[at:opening.start()])
        at = closing.end()
    return html.unescape(" ".join([*kept, page[at:]]))


def language_sample(docs: DataFrame, n_rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``n_rows`` documents of each declared language, by a hash.

    Every language is in it, however rare. Its count tells which hashes are low enough, so no more
    than about twice the rows that are needed move.
    """
    rows = docs.filter("lang is not null").select(
        "text", F.col("lang").alias("label"), F.xxhash64("doc_id", "text").alias("hash"))
    sizes = rows.groupBy("label").agg(F.count("*").alias("size"))
    low = (F.col("hash") / 2.0 ** 64 + 0.5) * F.col("size") < 2 * n_rows + 50
    order = Window.partitionBy("label").orderBy("hash")
    return (rows.join(F.broadcast(sizes), "label").filter(low)
            .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= n_rows)
            .select("text", "label"))


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """Log likelihood of each n-gram bucket per language, from ``docs`` (doc_id, text, lang).

    Rows without a language say nothing, null and empty texts hold no n-gram, and repeated rows
    count repeatedly. The last language, ``und``, finds all buckets equally likely.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found = ngram_buckets(text_bytes((text or "").encode(), LETTERS), SIZES, BITS)
                counts[label] = counts.get(label, 0) + np.bincount(found, minlength=1 << BITS)
        for label, n in counts.items():
            bucket = np.flatnonzero(n)
            yield pa.record_batch({"label": pa.array([label] * len(bucket), pa.string()),
                                   "bucket": pa.array(bucket.astype(np.int32)),
                                   "n": pa.array(n[bucket].astype(np.int64))})

    sample = language_sample(docs, sample_rows).repartition(TRAIN_TASKS)  # a language's rows come from one task
    found = (sample.mapInArrow(count, "label STRING, bucket INT, n BIGINT")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = sorted(pc.unique(found["label"]).to_pylist())
    place = pc.index_in(found["label"], pa.array(labels, pa.string())).to_numpy()
    table = np.full((1 << BITS, len(labels) + 1), 0.1, np.float32)
    table[found["bucket"].to_numpy(), place] += found["n"].to_numpy()
    table = np.log(table / table.sum(axis=0, dtype=np.float64)).astype(np.float32)
    return {"languages": [*labels, UNKNOWN], "table": table}


def add_text_evidence(rows: DataFrame, text: str, model: dict, markup: bool = False) -> DataFrame:
    """``row`` with all columns of ``rows``, and ``likelihoods``: one log likelihood per language.

    With ``markup``, only what a reader of the HTML page sees counts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model["table"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found = np.zeros((batch.num_rows, table.shape[1]))
            for i, value in enumerate(pc.fill_null(batch["row"].field(text), "")):
                seen = value.as_py()
                seen = visible_text(seen) if markup else seen
                data = text_bytes(seen.encode("utf-8", "replace"), LETTERS)
                for at in range(0, len(data), 1 << 20):
                    found[i] += table[ngram_buckets(data[at:at + (1 << 20) + 2], SIZES, BITS)].sum(
                        axis=0, dtype=np.float64)
            yield pa.record_batch({"row": batch["row"], "likelihoods": pa.FixedSizeListArray.from_arrays(
                pa.array(found.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))})

    packed = rows.select(F.struct("*").alias("row"))
    schema = T.StructType([*packed.schema, T.StructField("likelihoods", T.ArrayType(T.DoubleType()))])
    return packed.mapInArrow(weigh, schema)


def _smoothed(n: Column, wider: Column) -> Column:
    """Counts as shares, filled up with the shares of the next wider group."""
    return F.zip_with(n, wider, lambda x, y: (x + PRIOR_WEIGHT * y) / (
        F.aggregate(n, F.lit(0.0), lambda a, b: a + b) + PRIOR_WEIGHT))


def fuse_evidence(weighed: DataFrame, languages: list[str], declared: Column, host: Column) -> DataFrame:
    """Add ``text_language``, ``language`` and its ``probability`` to :func:`add_text_evidence`.

    Rows without a declared language or host are judged by the rest of the evidence. A text
    without letters says nothing, and its row is ``und``. Repeated rows are evidence for each other.
    The evidence is stored, so each text is weighed once; so are the tables of hosts and
    declarations, whose sizes are then known when Spark decides how to join them.
    """
    k = len(languages)
    best = F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1
    rows = stored(weighed.select(
        "row", "likelihoods", F.when(F.element_at("likelihoods", k) < 0, best).alias("best"),
        F.regexp_extract(F.lower(F.coalesce(declared, F.lit(""))), "^[a-z]+", 0).alias("declared"),
        F.lower(F.coalesce(host, F.lit(""))).alias("host")), "evidence")
    counts = F.array(*(F.sum(F.when(F.col("best") == i, 1.0).otherwise(0.0)) for i in range(k)))

    narrow = stored(rows.groupBy("host", "declared").agg(counts.alias("n")), "host_languages")
    added = F.array(*(F.sum(F.col("n")[i]) for i in range(k)))
    hosts = narrow.groupBy("host").agg(added.alias("of_host")).select(
        "host", "of_host", F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"))
    overall = hosts.agg(*(F.sum(F.col("of_host")[i]) for i in range(k))).first()
    overall = F.array(*(F.lit(n or 0.0) for n in overall))
    of_wider = F.array(*(F.sum(F.col("of_host")[i]) for i in range(k)))
    suffixes = hosts.groupBy("suffix").agg(of_wider.alias("of_suffix"))
    domains = hosts.groupBy("domain").agg(of_wider.alias("of_domain"))
    hosts = stored(hosts.join(suffixes, "suffix").join(domains, "domain").select(
        "host", "of_host", "of_domain", "of_suffix"), "hosts")
    said = stored(narrow.groupBy("declared").agg(added.alias("says")), "declared")

    # All counts hold the row itself, which is taken out of each.
    own = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: F.when(i == F.col("best"), 1.0).otherwise(0.0))
    joined = rows.join(hosts, "host").join(said, "declared").withColumn("own", own)
    joined = joined.withColumn("overall", overall).withColumns({
        c: F.zip_with(c, "own", lambda n, x: n - x) for c in ("of_host", "of_domain", "of_suffix", "overall", "says")})
    prior = F.array(*[F.lit(1 / k)] * k)
    for group in ("overall", "of_suffix", "of_domain", "of_host"):
        joined = joined.withColumn("prior", _smoothed(F.col(group), prior))
        prior = F.col("prior")
    declares = F.zip_with("says", "overall", lambda n, of_all: F.when(
        F.col("declared") != "", (n + 0.5) / (of_all + 0.5 * k)).otherwise(1.0))
    logs = F.zip_with(F.zip_with("likelihoods", "prior", lambda x, p: TEXT_WEIGHT * x + F.log(p)),
                      declares, lambda x, s: x + F.log(s))
    joined = joined.withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    names = F.array(*map(F.lit, languages))
    chance = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    readable = F.col("best").isNotNull()
    return joined.select(
        "row", "host", F.nullif("declared", F.lit("")).alias("declared"),
        F.when(readable, names[F.col("best")]).otherwise(UNKNOWN).alias("text_language"),
        F.when(readable, names[F.array_position("logs", F.col("top")).cast("int") - 1])
        .otherwise(UNKNOWN).alias("language"),
        F.when(readable, chance).otherwise(0.0).alias("probability"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page; the text model comes from documents of known language."""
    model = train(read_documents(spark, base_dir))
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    weighed = add_text_evidence(pages, "html", model, markup=True)
    declared = F.regexp_extract("row.html", r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    host = F.regexp_extract("row.url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    weighed = weighed.select(F.struct("row.page_id", declared.alias("declared"), host.alias("host"))
                             .alias("row"), "likelihoods")
    found = fuse_evidence(weighed, model["languages"], F.col("row.declared"), F.col("row.host"))
    return found.select("row.page_id", "host", "declared", "text_language", "language", "probability")
