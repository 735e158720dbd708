"""Near-duplicate texts by SimHash fingerprints.

Fingerprints are split into blocks such that any two within the allowed
distance agree on some of them; fingerprints are joined on those blocks and
the distance is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.llm.components import connected_components
from roadside.session import written_once

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Distinct fingerprints that agree on the same blocks and are still compared
# pair by pair.  Larger groups are linked through shared neighbours instead.
PAIRWISE_GROUP = 512

# Shingle hashes whose bits are counted at once.
_COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of the text's word shingles, as a signed integer.

    Words are separated by ASCII white space and compared without ASCII case.
    A bit is set if it is set in more than half of the shingles' hashes.  A
    text of fewer words than ``shingle`` is one shingle; no words give 0.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    skip = min(shingle - 1, len(spaces))
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][skip:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(ends), _COUNTED_AT_ONCE):
        part = slice(at, at + _COUNTED_AT_ONCE)
        hashes = np.array(
            [digest(joined[i:j], HASH_SEED) for i, j in zip(starts[part], ends[part])], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`simhash` of a text column, as bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def _masks(max_bits: int) -> list[tuple[int, int]]:
    """(kept bits, free bits) for each choice of blocks that two fingerprints
    within ``max_bits`` may agree on: of twice as many blocks as bits may
    differ, at least half are equal."""
    blocks = max(1, 2 * max_bits)
    edges = [round(i * FINGERPRINT_BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    full = (1 << FINGERPRINT_BITS) - 1
    kept = [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]
    return [(_signed(k), _signed(full ^ k)) for k in kept]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, max_bits: int = 2, pairwise_group: int = PAIRWISE_GROUP) -> DataFrame:
    """Links (``a``, ``b``) that connect fingerprints within ``max_bits``.

    ``prints`` holds distinct fingerprints in column ``fingerprint``.  Pairs
    that agree on a choice of blocks are compared directly.  Where more than
    ``pairwise_group`` fingerprints agree on the same blocks, comparing all
    pairs would grow with the square of the group: there, each fingerprint is
    linked to the values one flipped bit away instead, so that those two bits
    apart meet in the value between them.  This needs ``max_bits`` of at most
    2 and yields the same components, through values that no text may have.
    """
    if not 0 < max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    masks = _masks(max_bits)
    keys = prints.select(
        "fingerprint",
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(kept)).alias("blocks"))
                    for i, (kept, _) in enumerate(masks)
                )
            )
        ),
    )
    sizes = keys.groupBy("choice", "blocks").agg(F.count("*").alias("size")).where("size > 1")
    shared = written_once(keys.join(sizes, ["choice", "blocks"]), "blocks")
    small = shared.where(F.col("size") <= pairwise_group)
    other = small.select("choice", "blocks", F.col("fingerprint").alias("b"))
    pairs = (
        small.withColumnRenamed("fingerprint", "a")
        .join(other, ["choice", "blocks"])
        .where(F.col("a") < F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )
    flips = F.lit([_signed(1 << i) for i in range(FINGERPRINT_BITS)])
    free = F.element_at(F.lit([f for _, f in masks]), F.col("choice") + 1)
    between = (
        shared.where(F.col("size") > pairwise_group)
        .select(F.col("fingerprint").alias("a"), free.alias("free"), F.explode(flips).alias("flip"))
        .where(F.col("free").bitwiseAND(F.col("flip")) != 0)
        .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    )
    if max_bits == 1:
        between = between.join(prints.select(F.col("fingerprint").alias("b")), "b", "left_semi").select("a", "b")
    return pairs.unionAll(between)


def _members(prints: DataFrame, order: Column, max_bits: int, pairwise_group: int) -> DataFrame:
    """Each ``fingerprint`` with the ``root`` of its component and the
    ``first`` of its rows by ``order``."""
    nodes = written_once(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "nodes")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_bits, pairwise_group))
    return nodes.join(
        roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    pairwise_group: int = PAIRWISE_GROUP,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that it reaches over links between
    fingerprints at most ``max_bits`` apart.

    Texts with equal fingerprints are one node of the graph, so a large group
    of copies costs no more than one text.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows each keep
    their row.  A row without an id belongs to its group but never names it; a
    group without any id has a null ``component_id``.
    """
    prints = written_once(
        docs.select(
            F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fingerprint")
        ),
        "fingerprints",
    )
    members = _members(prints, F.col("id"), max_bits, pairwise_group)
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written_once(members.join(lowest, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest ``doc_id``.

    Of repeated rows with that id one stays; a group without any id keeps one
    row too.  Different texts that share an id are told apart by their hash.
    All columns are returned as they came.
    """
    no_id = F.col("doc_id").isNull()
    keys = {
        "__id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        "__text": F.xxhash64(no_id, F.col("text")),
    }
    keyed = docs.withColumns(keys)
    prints = written_once(
        keyed.select(
            F.struct(no_id.alias("no_id"), "doc_id", "__id", "__text").alias("row"),
            fingerprint(F.col("text"), shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    members = _members(prints, F.col("row"), max_bits, PAIRWISE_GROUP)
    first = members.groupBy("root").agg(F.min("first").alias("row"))
    kept = written_once(first.select("row.__id", "row.__text"), "kept")
    return keyed.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).drop(*keys)
