"""Merkle manifests against a tree built in memory."""

import hashlib
import random

from pyspark.sql import functions as F

from roadside.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[at : at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0]


def _manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, digest string")
    leaves = docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text")))
    return merkle.dataset_manifest(leaves).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path")))


def test_trees_of_every_height(spark):
    sizes = {"one": 1, "full run": 16, "one more": 17, "block": 256, "blocks": 300, "deep": 4100, "": 3, None: 2, "é": 5}
    rows = [(i, source, f"text {i}", "clash") for source, n in sizes.items() for i in random.Random(n).sample(range(10**6), n)]
    rows += [(None, "blocks", None, None), (None, "blocks", None, None), (7, "é", "", None), (7, "é", "b" * 200_000, None)]
    got = _manifest(spark, rows).collect()
    assert len(got) == len(rows)

    def leaf(row):
        text = "-" if row[2] is None else f"{len(row[2].encode())}:{row[2]}"
        return _hash("-" if row[0] is None else f"{len(str(row[0]))}:{row[0]}", text)

    order = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    subroots = {}
    for source in order:
        own = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source))
        subroots[source] = _root([digest for _, _, digest in own])
    root = _root([subroots[source] for source in order])
    assert {(r["source"], r["subroot"]) for r in got} == set(subroots.items())
    assert {r["root"] for r in got} == {root}
    assert all(r["folded"] == root for r in got)
    assert all(len(s["left"] + s["right"]) <= 15 * 64 for r in got for s in r["path"])


def test_a_changed_row_does_not_fold_to_the_root(spark):
    manifest = _manifest(spark, [(i, "a", f"text {i}", None) for i in range(40)])
    changed = F.when(F.col("doc_id") == 3, merkle.leaf_digest(F.col("doc_id"), F.lit("Text 3"))).otherwise(F.col("leaf"))
    wrong = manifest.where(merkle.folded_root(changed, F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [3]


def test_one_row_and_none(spark):
    (only,) = _manifest(spark, [(1, None, None, None)]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded"] and only["path"] == []
    assert _manifest(spark, []).count() == 0
