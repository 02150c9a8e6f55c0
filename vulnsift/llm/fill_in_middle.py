"""Fill-in-the-middle examples: texts whose middle part moves to the end.

A text is a row of ``n`` lines, which the expression engine counts first. From a hash of the
document's id and ``n`` follow two cuts, ``a`` lines and ``b - a`` lines further on, and with them
a pattern of the row's own: a group of exactly ``a`` lines, one of ``b - a`` and the rest. Its
quantifiers are possessive, so a match walks through the text once and never steps back, however
many lines there are. The same match puts the three groups in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm.storage import read_documents

#: A line with its end, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _draws(seed: int, key: Column) -> list[Column]:
    """Four whole numbers below 2^32 that depend on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, seed: int, changed_percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form`` and ``output`` of each text of ``docs``.

    Of the texts, ``changed_percent`` are rearranged: ``suffix_first_percent`` of these to
    suffix, prefix, middle (form 'spm'), the others to prefix, suffix, middle ('psm'), each part
    after its marker. All others stay as they are ('plain'), and so does a text that is empty or
    holds a marker itself. A null text counts as empty. Rows with equal ids and texts get equal
    outputs, rows without an id share their draws, and an empty table stays empty. Other columns
    are left out.
    """
    one, two, three, four = _draws(seed, F.col("doc_id"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("bigint"))
    places = one % (F.col("n") + 1), two % (F.col("n") + 1)
    plain = ((F.col("text") == "") | F.col("text").rlike(MARKERS) | (three % 100 >= changed_percent))
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*places).alias("first"),
                       F.greatest(*places).alias("second"))
    pattern = F.format_string(rf"(?s)\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)\z", "first",
                              F.col("second") - F.col("first"))
    order = (F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
             .otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return rows.select("doc_id", "n", "form", output.alias("output"))


def with_parts(examples: DataFrame) -> DataFrame:
    """Add ``prefix``, ``middle`` and ``suffix``, read from ``output`` and ``form``.

    All three are null where the form is plain.
    """
    # The text before the first marker is empty.
    rows = examples.withColumn("parts", F.when(F.col("form") != "plain", F.split("output", MARKERS)))
    suffix_first = F.col("form") == "spm"
    return rows.select(
        *examples.columns,
        F.when(suffix_first, F.col("parts")[2]).otherwise(F.col("parts")[1]).alias("prefix"),
        F.col("parts")[3].alias("middle"),
        F.when(suffix_first, F.col("parts")[1]).otherwise(F.col("parts")[2]).alias("suffix"))


def corpus_examples(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Rearrange all documents and report each one's form, its parts' lengths and checksums.

    ``restored_sha256`` is the checksum of the text put together again from the output.
    """
    made = with_parts(fill_in_middle(read_documents(spark, base_dir), seed))
    restored = F.coalesce(F.concat("prefix", "middle", "suffix"), "output")
    return made.select(
        "doc_id", "n", "form", F.char_length("prefix").cast("bigint").alias("prefix_chars"),
        F.char_length("middle").cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
