"""Merkle manifest of a dataset: one root for all rows, and a proof per row.

The rows of each group form a tree in which every 16 consecutive nodes become
the hash of their digests, and the groups' roots form one more tree.  Digests
are lower-case hex of SHA-256 and are hashed as text.

Rows are numbered by a distributed sort and cut into aligned blocks of 256.  A
block keeps each of its levels as one string of digests, so that a parent is
the hash of a fixed-width piece of the string and a row's siblings are the
pieces beside its own.  The blocks' top digests are the rows of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.session import written_once

ARITY = 16
DIGEST_CHARS = 64
# Two levels of a tree; what one task holds of it at a time.
BLOCK = ARITY**2

_RUN_CHARS = ARITY * DIGEST_CHARS


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values: ``-`` for a null, otherwise the length of the
    value as UTF-8 text, a colon and the text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` within ``tree`` by ``order``, from 0,
    and the ``size`` of the tree.

    Each task counts its range of the sorted rows; only the counts are summed
    over tasks, so a tree of any size is numbered in parallel.
    """
    ranged = written_once(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id())
        # The upper bits of the id are the partition's number.
        .withColumn("part", F.shiftright("at", 33)),
        "merkle-order",
    )
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    offsets = counts.select(
        "tree",
        "part",
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return ranged.join(offsets, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift"))


def _parents(level: Column) -> Column:
    """The next level of a block, given one as a string of digests."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(_RUN_CHARS))
    hashed = F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(_RUN_CHARS)), 256))
    return F.array_join(hashed, "")


def _siblings(level: Column, index: Column) -> Column:
    """The digests before and after node ``index`` within its run of a level."""
    place = index % ARITY
    run = (index - place) * DIGEST_CHARS + 1
    own = index * DIGEST_CHARS + 1
    return F.struct(
        F.substring(level, run, place * DIGEST_CHARS).alias("left"),
        F.substring(level, own + DIGEST_CHARS, (ARITY - 1 - place) * DIGEST_CHARS).alias("right"),
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``size``, ``digest``, ``row``) in
    aligned blocks, with their levels and top digest."""
    height = F.when(F.col("size") <= 1, 0).when(F.col("size") <= ARITY, 1).otherwise(2)
    return (
        nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(
            F.max("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"),
        )
        .withColumn("height", height)
        .withColumn("level0", F.array_join("nodes.digest", ""))
        .withColumn("level1", F.when(F.col("height") > 0, _parents(F.col("level0"))))
        .withColumn("level2", F.when(F.col("height") > 1, _parents(F.col("level1"))))
        .select(
            "tree", "block", "size", "height", F.col("nodes.row").alias("rows"), "level0", "level1",
            F.coalesce("level2", "level1", "level0").alias("digest"),
        )
    )


def _climb(nodes: DataFrame, grouped: bool) -> DataFrame:
    """``row``, ``digest``, ``path``, ``subroot`` and ``root`` of all nodes.
    With ``grouped``, the tops of the trees form one more tree."""
    blocks = written_once(_blocks(nodes), "merkle-blocks")
    largest = blocks.agg(F.max("size")).first()[0] or 0
    key = F.struct("tree", "block").alias("row")
    if largest > BLOCK:
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        tops = blocks.select("tree", F.col("block").alias("position"), size, "digest", key)
        above = _climb(tops, grouped).select("row.*", "path", "subroot", "root")
    elif grouped:
        tops = blocks.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", key)
        above = _climb(_numbered(tops, "group"), False).select(
            "row.*", "path", F.col("digest").alias("subroot"), "root"
        )
    else:
        none = F.array().cast("array<struct<left: string, right: string>>")
        above = blocks.select(
            "tree", "block", none.alias("path"), F.lit(None).cast("string").alias("subroot"),
            F.col("digest").alias("root"),
        )

    def node(row: Column, index: Column) -> Column:
        parent = F.floor(index / ARITY).cast("int")
        steps = F.array(_siblings(F.col("level0"), index), _siblings(F.col("level1"), parent))
        return F.struct(
            row.alias("row"),
            F.substring(F.col("level0"), index * DIGEST_CHARS + 1, F.lit(DIGEST_CHARS)).alias("digest"),
            F.slice(steps, F.lit(1), F.col("height")).alias("inner"),
        )

    return (
        blocks.join(above, ["tree", "block"])
        .select(F.inline(F.transform("rows", node)), "path", "subroot", "root")
        .select("row", "digest", F.concat("inner", "path").alias("path"), "subroot", "root")
    )


def dataset_manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``leaves`` with the ``subroot`` of each row's group, the ``root`` of all
    and the row's ``path``: its siblings per level, up to the root.

    ``leaves`` has the row's digest as ``leaf``.  Rows ascend by ``order``
    within their group, nulls first; rows that repeat a value ascend by
    ``leaf``.  Groups ascend as text by their bytes; null is a group of its own
    and comes first.  A single row or group is its own root.  An empty table
    gives no rows.
    """
    nodes = written_once(
        leaves.select(
            # Sorts the null group before the group of the empty text.
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.col(order).alias("key"),
            F.col("leaf").alias("digest"),
            # Spreads rows that are equal throughout.
            F.monotonically_increasing_id().alias("tie"),
            F.struct(*(F.col(name) for name in leaves.columns)).alias("row"),
        ),
        "merkle-leaves",
    )
    climbed = _climb(_numbered(nodes, "key", "digest", "tie"), True)
    return climbed.select("row.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its siblings.  It equals
    the manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Hash of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
