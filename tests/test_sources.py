"""ZIP archives, folder trees, keyed tables and partitioned corpora."""

import io
import os
import zipfile

from pyarrow import fs
from pyspark.sql import functions as F

from vulnsift.operators.synthetic import sample_templates
from vulnsift.sources import keyed_table, source_tree
from vulnsift.sources.source_tree import read_source_tree


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_source_tree_keeps_hidden_underscore_and_empty_files(spark, scratch):
    files = {"a.py": b"x", "__init__.py": b"", ".h/b.py": b"b", "_d/c.py": b"c", "e.py": b"", "U.PY": b"u"}
    for rel, data in files.items():
        path = os.path.join(scratch, "repo", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    roots = spark.createDataFrame([("t", os.path.join(scratch, "repo"))], "target string, root string")
    got = {r["file"]: bytes(r["content"]) for r in read_source_tree(roots).collect()}
    assert got == files


def test_source_tree_by_address_and_what_cannot_be_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(source_tree, "OPEN_BYTES", 1 << 20)
    monkeypatch.setattr(source_tree, "SHARE_BYTES", 1 << 21)  # two files in a share
    top = os.path.join(scratch, "a repo")
    os.makedirs(f"{top}/sub")
    for i in range(9):
        with open(f"{top}/sub/{i}.py", "wb") as fh:
            fh.write(b"x" * i)
    os.symlink("/etc/hostname", f"{top}/link.py")
    os.symlink("0.py", f"{top}/sub/inner.py")
    os.symlink(top, f"{top}/sub/loop")

    def read(*roots):
        df = spark.createDataFrame([("t", r) for r in roots], "target string, root string")
        return sorted((r["file"], r["content"] and bytes(r["content"]), r["error"]) for r in read_source_tree(df).collect())

    plain = read(top)
    assert plain == [("link.py", None, "outside root"), *((f"sub/{i}.py", b"x" * i, None) for i in range(9)),
                     ("sub/inner.py", b"", None)]
    assert read(f"file://{top}") == read(f"file:{top}/") == plain
    assert read(f"{top}/sub/3.py") == [("3.py", b"xxx", None)]
    missing, = read(f"{scratch}/missing")
    assert missing[:2] == ("missing", None) and "no such" in missing[2]


def test_small_files_share_a_task(spark, scratch):
    for i in range(300):
        open(f"{scratch}/{i}.py", "w").close()
    tree = read_source_tree(spark.createDataFrame([("r", scratch)], "target string, root string"))
    assert tree.count() == 300 and tree.rdd.getNumPartitions() == 1


def test_an_unreadable_folder_gives_an_error_row(monkeypatch, scratch):
    os.makedirs(f"{scratch}/r/closed")
    open(f"{scratch}/r/a.py", "wb").close()

    class Closed:
        """Stands in for a file system that refuses one folder."""
        def get_file_info(self, what):
            if isinstance(what, fs.FileSelector) and what.base_dir.endswith("closed"):
                raise PermissionError("refused")
            return fs.LocalFileSystem().get_file_info(what)

    monkeypatch.setattr(source_tree, "file_system", lambda root: (Closed(), root))
    rows = {path.rpartition("/")[2]: error for path, _, error in source_tree.walk(f"{scratch}/r")}
    assert rows == {"a.py": None, "closed": "PermissionError: refused"}


def test_keyed_table_upsert_is_order_free_and_idempotent(spark, scratch):
    schema = "k string, ts int, id int, v string"
    a = spark.createDataFrame([("x", 1, 1, "old"), ("y", 5, 2, "y5")], schema)
    b = spark.createDataFrame([("x", 3, 3, "new"), ("x", 2, 4, "late"), ("y", 5, 2, "y5")], schema)
    root = f"{scratch}/t"
    keyed_table.upsert(spark, root, a, ["k"], ["ts", "id"], id_col="id", count_col="n")
    keyed_table.upsert(spark, root, b, ["k"], ["ts", "id"], id_col="id", count_col="n")
    out = keyed_table.upsert(spark, root, b, ["k"], ["ts", "id"], id_col="id", count_col="n")
    assert sorted((r["k"], r["v"], r["n"]) for r in out.collect()) == [("x", "new", 3), ("y", "y5", 1)]


def test_a_small_upsert_leaves_other_buckets_alone(spark, scratch):
    root, n = f"{scratch}/t", 300
    first = spark.range(n).select(F.col("id").alias("k"), F.lit(0).alias("ts"), F.lit("first").alias("v"))
    keyed_table.upsert(spark, root, first, ["k"], ["ts"])

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/rows") for f in names if f.endswith(".parquet")}

    before, want = files(), {i: "first" for i in range(n)}
    for i in range(1, 25):  # enough to have the bucket compacted more than once
        update = spark.createDataFrame([(7, i, f"v{i}"), (7, i - 5, "late")], first.schema)
        table = keyed_table.upsert(spark, root, update, ["k"], ["ts"])
    assert {r["k"]: r["v"] for r in table.collect()} == want | {7: "v24"} and table.count() == n
    assert before < files()
    assert len({f.rpartition("bucket=")[2].partition("/")[0] for f in files() - before}) == 1
    live = keyed_table.manifest(spark, f"{root}/rows")["buckets"].values()
    assert max(map(len, live)) <= keyed_table.MOST_DELTAS and sum(len(d) > 1 for d in live) <= 1


def test_an_upsert_that_stopped_half_way_does_not_count(spark, scratch):
    a = spark.createDataFrame([("x", 1)], "k string, ts int")
    keyed_table.upsert(spark, f"{scratch}/t", a, ["k"], ["ts"])
    a.withColumn("ts", F.lit(9)).write.parquet(f"{scratch}/t/rows/left-over/bucket=0")
    assert keyed_table.read(spark, f"{scratch}/t").collect() == a.collect()
    assert keyed_table.read(spark, f"{scratch}/none") is None


def test_synthetic_corpus_is_repeatable_and_prefix_stable(spark):
    bank = spark.createDataFrame([("safe", 0, "f(user_id, user_input)"), ("safe", 1, "g(math_string)"),
                                  ("xss", 0, "h(x)")], "category_name string, template_idx int, template string")
    small = {(r[0], r[1]): r[2] for r in sample_templates(bank, 20).collect()}
    large = {(r[0], r[1]): r[2] for r in sample_templates(bank, 50).collect()}
    assert len(small) == 40 and len(large) == 100
    assert all(large[k] == v for k, v in small.items())
    for code in small.values():
        if "user_id" in code:
            suffix = code.split("user_id_")[1][:3]
            assert suffix.isdigit() and 100 <= int(suffix) <= 999 and f"user_input_{suffix}" in code
