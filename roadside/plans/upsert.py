"""Keyed upsert into a partitioned table, with change images.

Matched target rows take every source column, unmatched source rows are
inserted, and every written row is stamped.  Target rows can also be withdrawn
by key.  Keys compare with plain
equality, so a NULL key never matches and is always inserted.  Only the
partitions that hold a source row, or a target row a source row replaces,
are rewritten; the rest of the table is not read beyond its key column.
Stored rows are wide, so which of them are replaced is found by key alone, and
they are only shuffled where too many are for their keys to reach every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadside.functions.joins import MAX_BROADCAST_ROWS
from roadside.functions.keysets import KeySet
from roadside.functions.text import timestamp_literal
from roadside.session import written_once


class DuplicateSourceKeyError(ValueError):
    """Two different source rows share a non-NULL key."""


def source_profile(source: DataFrame, keys: list[str], partition_col: str) -> dict:
    """How many source rows have a key, the key range of a single numeric key,
    and the partition values present.  Partition values are few (months), so
    collecting them is bounded."""
    present = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aggs = [F.count_if(present).alias("keyed_rows"), F.collect_set(partition_col).alias("partitions")]
    numeric = len(keys) == 1 and isinstance(source.schema[keys[0]].dataType, NumericType)
    if numeric:
        aggs += [F.min(keys[0]).alias("lo"), F.max(keys[0]).alias("hi")]
    row = source.agg(*aggs).first()
    return {
        "keyed_rows": row["keyed_rows"],
        "partitions": set(row["partitions"]),
        "range": (row["lo"], row["hi"]) if numeric else None,
    }


def plan_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    partition_col: str,
    stamp_col: str,
    as_of,
    batch_id: int,
    source_is_distinct: bool = False,
    withdrawn: DataFrame | None = None,
) -> dict:
    """Plan one upsert.

    ``target`` holds the table's rows with ``partition_col``; ``source`` the
    new rows with the same columns except the stamp (exact repeats count
    once; pass ``source_is_distinct`` when they are already removed).
    ``withdrawn`` has keys, none of them in ``source``, whose rows go.  Returns the merged rows
    of the touched partitions, also apart as ``kept`` and ``written`` ones, the
    change images, the touched partition values, whether stored rows are
    replaced and whether the kept ones come ``in_place``, as they are stored.
    Where none is replaced, the kept rows and the images need no join.
    """
    if not source_is_distinct:
        source = source.distinct()
    profile = source_profile(source, keys, partition_col)
    new = KeySet(source, keys, MAX_BROADCAST_ROWS)
    if new.count != profile["keyed_rows"]:
        raise DuplicateSourceKeyError(f"different source rows share a key {keys}")
    stamped = source.withColumn(stamp_col, timestamp_literal(as_of)).select(
        *target.columns
    )
    wanted = new
    if withdrawn is not None:
        withdrawn = withdrawn.select(*keys)
        wanted = KeySet(source.select(*keys).unionByName(withdrawn), keys, MAX_BROADCAST_ROWS)
        if profile["range"] is not None:
            ends = [*profile["range"], *withdrawn.agg(F.min(keys[0]), F.max(keys[0])).first()]
            ends = [end for end in ends if end is not None]
            profile["range"] = (min(ends), max(ends)) if ends else (None, None)
    scan = target
    if profile["range"] is not None:
        # Staged partitions are written sorted by key, so Parquet row-group
        # statistics skip everything outside the source's key range.
        lo, hi = profile["range"]
        scan = target.where(F.col(keys[0]).between(lo, hi)) if lo is not None else target.limit(0)
    found = wanted.mark(scan.select(*keys, partition_col), "_found").where("_found").drop("_found").persist()
    stored_in = {r[0] for r in found.groupBy(partition_col).count().collect()}
    touched = sorted(profile["partitions"] | stored_in)
    kept = target.where(F.col(partition_col).isin(touched))
    if not stored_in:
        images = stamped.select(
            "*",
            F.lit("INSERT").alias("_action"),
            F.lit(False).alias("_is_update"),
            F.lit(batch_id).cast("bigint").alias("_batch_id"),
        )
        return {"merged": kept.unionByName(stamped), "kept": kept, "written": stamped, "images": images,
                "touched": touched, "old": found, "replaces": False, "in_place": True}
    replaced = KeySet(found, keys, MAX_BROADCAST_ROWS)
    marked = replaced.mark(kept, "_matched")
    if not replaced.is_small:
        marked = written_once(marked, "replaced-rows")
    kept = marked.where("NOT _matched").select(*target.columns)
    old = marked.where("_matched").select(*target.columns)
    merged = kept.unionByName(stamped)
    inserts = replaced.mark(stamped, "_is_update").withColumn("_action", F.lit("INSERT"))
    deletes = old.withColumn("_action", F.lit("DELETE")).withColumn("_is_update", F.lit(True))
    if withdrawn is not None:
        deletes = new.mark(deletes.drop("_is_update"), "_is_update")
    images = inserts.unionByName(deletes).withColumn(
        "_batch_id", F.lit(batch_id).cast("bigint")
    )
    return {"merged": merged, "kept": kept, "written": stamped, "images": images,
            "touched": touched, "old": found, "replaces": True, "in_place": replaced.is_small}
