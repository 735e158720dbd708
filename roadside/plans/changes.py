"""Change feeds: the flattened view's, derived from loads, and the orders
table's, written by its upserts.

The view feed needs no stored images.  Raw tables change one committed load at
a time, so the difference of the view between loads ``a`` and ``b`` is the
telescoping sum of delta joins (one term per input that changed)::

    V(b) - V(a) = sum_i  T1(a) .. T(i-1)(a)  x  dTi(a, b]  x  T(i+1)(b) .. T6(b)

This finds lines whose header arrives a load later, which a join of the two
deltas alone would miss, and keeps no join state between batches.  Where a load
replaced rows, a delta also has rows that count negatively; what remains of the
sum below zero are the rows that the view lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions.joins import MAX_BROADCAST_ROWS
from roadside.functions.keysets import KeySet
from roadside.operators.pos import INPUT_COLUMNS, POS_COLUMNS, dimension_frames, flatten_orders
from roadside.plans.lake import Lake
from roadside.sources.loading import (
    LOAD_COL,
    LOAD_LOG,
    committed_load_id,
    committed_row_counts,
    loaded_order_ids,
    raw_changes,
    raw_rows,
    raw_table,
    replaced_since,
)

# Inputs of the flattened view, in the order of the telescoping sum.
VIEW_INPUTS = ["order_detail", "order_header", "truck", "franchise", "locations", "menu"]
FACT_TABLES = {"order_detail": "order_header", "order_header": "order_detail"}
# New order lines or headers, up to which they are sent to every task that reads
# the other table, instead of shuffling both.
SMALL_LOAD = 250_000


def _changed_tables(lake: Lake, after: int, upto: int) -> set[str]:
    """Raw tables that committed loads in (after, upto] changed."""
    changed = set()
    for rec in lake.log_records(LOAD_LOG):
        if after < int(rec["load_id"]) <= upto:
            changed |= {t for t, info in rec["tables"].items() if info["rows"] or info.get("replaces")}
    return changed


def _snapshot(lake: Lake, version: int) -> dict[str, DataFrame]:
    return {t: raw_rows(lake, t, upto=version) for t in VIEW_INPUTS}


def _dims(lake: Lake, frames: dict[str, DataFrame], version: int):
    """Dimensions of the view, broadcast by the row counts the load log
    proves for ``version``."""
    counts = committed_row_counts(lake, version)
    return dimension_frames(
        *[frames[t] for t in VIEW_INPUTS[2:]],
        row_counts=[counts.get(t, 0) for t in VIEW_INPUTS[2:]],
    )


def view_rows(lake: Lake, upto: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The flattened view over the raw tables as of load ``upto``, optionally
    only of the order lines whose ``order_detail_id`` is in ``lines``."""
    upto = committed_load_id(lake) if upto is None else upto
    frames = _snapshot(lake, upto)
    frames["order_header"] = _joined_by_order(frames["order_header"])
    if lines is not None:
        frames["order_detail"] = frames["order_detail"].join(lines, "order_detail_id", "left_semi")
    return flatten_orders(*[frames[t] for t in VIEW_INPUTS], dims=_dims(lake, frames, upto))


def _joined_by_order(header: DataFrame) -> DataFrame:
    """``header``, to be joined by a shuffle of both sides.  The wide rows of the
    view are then dealt out by order already when equal ones are counted."""
    return header.hint("merge")


def _new_orders(lake: Lake, after: int, upto: int, few: bool) -> DataFrame:
    """Rows that the view gained from load ``after`` to ``upto``, where these only
    added order lines and headers: one join of both tables, of whose rows
    those count that have a new line or a new header.  The order ids of these are
    sent to every task, as they are with ``few`` of them, and only rows of these
    orders are shuffled."""
    frames = _snapshot(lake, upto)
    ranges = [loaded_order_ids(lake, table, after, upto) for table in FACT_TABLES]
    ends = None if None in ranges else [i for ids in ranges for i in ids if i is not None]
    for table in FACT_TABLES:
        rows = raw_table(lake, table, upto).withColumn("_new", F.col(LOAD_COL) > after)
        # Loads are written sorted by order_id and ids grow over time, so this
        # skips old files.
        frames[table] = rows.where(F.col("order_id").between(min(ends), max(ends))) if ends else rows
    ids = reduce(DataFrame.unionAll, [frames[t].where("_new").select("order_id") for t in FACT_TABLES])
    if few:
        for table in FACT_TABLES:
            frames[table] = frames[table].join(F.broadcast(ids.distinct()), "order_id", "left_semi")
    elif (concerned := KeySet(ids, ["order_id"], MAX_BROADCAST_ROWS)).is_small:
        for table in FACT_TABLES:
            frames[table] = concerned.mark(frames[table], "_concerned").where("_new OR _concerned")
    frames["order_header"] = _joined_by_order(frames["order_header"])
    return flatten_orders(*[frames[t] for t in VIEW_INPUTS], dims=_dims(lake, frames, upto), marked="_new")


# How an order table is reached from each dimension: its keys, from the
# dimension on, and the tables they lead to.
_PATHS = {
    "truck": [("truck_id", "order_header")],
    "franchise": [("franchise_id", "truck"), ("truck_id", "order_header")],
    "locations": [("location_id", "order_header")],
    "menu": [("menu_item_id", "order_detail")],
}


def _term(
    lake: Lake, table: str, delta: DataFrame, frames: dict[str, DataFrame], upto: int, ids: tuple | None = None
) -> DataFrame:
    """The view over ``frames``, with ``delta`` in place of ``table``.  ``ids``
    is the range of its order ids, where it is known."""
    frames = frames | {table: delta}
    if table in FACT_TABLES:
        # Lines and headers join on order_id, so the other fact table only
        # needs the delta's id range.  Loads are written sorted by
        # order_id and ids grow over time, so this skips old files.
        lo, hi = ids or delta.agg(F.min("order_id"), F.max("order_id")).first()
        other = FACT_TABLES[table]
        frames[other] = (
            frames[other].where(F.col("order_id").between(lo, hi)) if lo is not None else frames[other].limit(0)
        )
    else:
        # Only orders that refer to the changed rows need to be shuffled.
        changed = delta
        for key, referring in _PATHS[table]:
            frames[referring] = frames[referring].join(changed.select(key), key, "left_semi")
            changed = frames[referring]
    return flatten_orders(*[frames[t] for t in VIEW_INPUTS], dims=_dims(lake, frames, upto))


def _redescribed_orders(lake: Lake, after: int, upto: int, changed: set[str]) -> DataFrame:
    """Rows that the view gained and lost from load ``after`` to ``upto``, where
    only the dimensions in ``changed`` did.

    Order lines and headers are joined once, and each line that refers to a
    changed row is looked up in both versions of the dimensions.  A line keeps its
    order, so its two versions meet where the join left them.
    """
    old, new = _snapshot(lake, after), _snapshot(lake, upto)
    before, now = committed_row_counts(lake, after), committed_row_counts(lake, upto)

    def sent_if_few(rows: DataFrame, table: str) -> DataFrame:
        n = now.get(table, 0) + (before.get(table, 0) if table in changed else 0)
        return F.broadcast(rows) if n <= MAX_BROADCAST_ROWS else rows

    frames = {t: new[t].withColumn("_changed", F.lit(False)) for t in FACT_TABLES}
    for table in changed:
        versions = raw_changes(lake, table, after, upto, INPUT_COLUMNS[table])
        rows = reduce(DataFrame.unionAll, [df for df in versions if df is not None])
        *between, (key, referring) = _PATHS[table]
        for through, table in between:
            rows = old[table].unionAll(new[table]).join(rows.select(through), through, "left_semi")
        ids = sent_if_few(rows.select(key).dropna().distinct().withColumn("_refers", F.lit(True)), table)
        frames[referring] = frames[referring].join(ids, key, "left").withColumn(
            "_changed", F.col("_changed") | F.coalesce("_refers", F.lit(False))
        ).drop("_refers")
    frames["order_header"] = _joined_by_order(frames["order_header"])
    versions = [dimension_frames(*[f[t] for t in VIEW_INPUTS[2:]], max_broadcast_rows=None) for f in (old, new)]
    dims = []
    for table, was, is_now in zip(VIEW_INPUTS[2:], *versions):
        if table in changed:
            is_now = was.withColumn("_now", F.lit(False)).unionAll(is_now.withColumn("_now", F.lit(True)))
        dims.append(sent_if_few(is_now, table))
    rows = flatten_orders(
        *[frames.get(t, new[t]) for t in VIEW_INPUTS], dims=tuple(dims), marked="_changed", version="_now"
    )
    signed = rows.withColumn("_n", F.when(F.col("_now"), 1).otherwise(-1))
    return _remaining(signed, "order_id", "order_detail_id")


def view_delta(lake: Lake, after: int, upto: int) -> DataFrame | None:
    """Rows the view gained and lost from load ``after`` to load ``upto`` (a
    bag), as INSERT and DELETE in ``_action``; None when no input changed.
    ``after = 0`` gives every row.

    ``_is_update`` marks both images of a line that was replaced by another
    version.  A row that several loads brought can lose one of its copies
    and still be in the view.
    """
    inserts = [F.lit("INSERT").alias("_action"), F.lit(False).alias("_is_update")]
    if upto <= after:
        return None
    if after <= 0:
        return view_rows(lake, upto).select("*", *inserts)
    changed = _changed_tables(lake, after, upto)
    if not changed & set(VIEW_INPUTS):
        return None
    changed &= set(VIEW_INPUTS)
    counts, before = committed_row_counts(lake, upto), committed_row_counts(lake, after)
    most = max(counts.get(t, 0) - before.get(t, 0) for t in FACT_TABLES)
    added_only = changed <= set(FACT_TABLES) and not any(replaced_since(lake, t, after, upto) for t in changed)
    if added_only and most > SMALL_LOAD:
        return _new_orders(lake, after, upto, most <= MAX_BROADCAST_ROWS).select("*", *inserts)
    if not changed & set(FACT_TABLES):
        return _redescribed_orders(lake, after, upto, changed)
    old, new = _snapshot(lake, after), _snapshot(lake, upto)
    gained, lost = [], []
    for i, table in enumerate(VIEW_INPUTS):
        if table not in changed:
            continue
        frames = {t: old[t] if j < i else new[t] for j, t in enumerate(VIEW_INPUTS)}
        added, removed = raw_changes(lake, table, after, upto, INPUT_COLUMNS[table])
        ids = loaded_order_ids(lake, table, after, upto) if table in FACT_TABLES and removed is None else None
        if added_only:
            added = F.broadcast(added)
        if removed is not None:
            lost.append(_term(lake, table, removed, frames, upto))
        gained.append(_term(lake, table, added, frames, upto, ids))
    rows = reduce(DataFrame.unionAll, gained)
    if not lost:
        return rows.select("*", *inserts)
    return _net_changes(rows, reduce(DataFrame.unionAll, lost))


def _net_changes(gained: DataFrame, lost: DataFrame) -> DataFrame:
    """What remains of gained and lost rows after equal ones cancel out.

    They are shuffled once, by line, for both groupings here and any later one
    by the view's columns.
    """
    signed = gained.withColumn("_n", F.lit(1)).unionAll(lost.withColumn("_n", F.lit(-1)))
    return _remaining(signed.repartition("order_detail_id"), "order_detail_id")


def _remaining(signed: DataFrame, *line_keys: str) -> DataFrame:
    """What is left of rows that count ``_n`` times.  ``line_keys`` tell lines apart."""
    net = signed.groupBy(*POS_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    line = Window.partitionBy(*line_keys)
    both = F.col("order_detail_id").isNotNull() & (F.max("_n").over(line) > 0) & (F.min("_n").over(line) < 0)
    return net.withColumn("_is_update", both).select(
        *POS_COLUMNS,
        F.when(F.col("_n") > 0, "INSERT").otherwise("DELETE").alias("_action"),
        "_is_update",
        F.explode(F.array_repeat(F.lit(1), F.abs("_n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def view_inputs_ready(lake: Lake) -> bool:
    """Whether every input of the view has a raw table yet."""
    from roadside.sources.loading import _layer_of

    return all(lake.exists(_layer_of(t), t) for t in VIEW_INPUTS)


class ViewChangeFeed:
    """Change feed of the flattened view for one reader.

    The reader's position is the last load it consumed; the first read shows
    every existing row.  Reading does not move the position: the consumer
    passes the returned position to its own commit once its write is done.
    """

    def __init__(self, lake: Lake, position: int):
        self.lake = lake
        self.position = int(position or 0)

    def pending(self) -> tuple[DataFrame | None, int]:
        """(images of gained and lost rows, position after consuming them)."""
        if not view_inputs_ready(self.lake):
            return None, self.position
        upto = committed_load_id(self.lake)
        delta = view_delta(self.lake, self.position, upto)
        if delta is None:
            return None, self.position
        return (
            delta.select(
                *POS_COLUMNS,
                "_action",
                "_is_update",
                F.lit(upto).cast("bigint").alias("_batch_id"),
            ),
            upto,
        )

    def pending_count(self) -> int:
        rows, _ = self.pending()
        return 0 if rows is None else rows.count()


def net_changes(images: DataFrame, key: str) -> DataFrame:
    """One change per row instead of every image written since the last read.

    ``images`` come from a :class:`TableChangeFeed`.  A row that was there before
    the first of them has a DELETE image in its first batch, and one that is
    there now an INSERT image in its last.  A row that is new or gone gives one
    image, a changed one both with ``_is_update``, one that came and went none.
    Rows without a key cannot be followed and keep all their images.
    """
    columns = [c for c in images.columns if c not in ("_action", "_is_update", "_batch_id")]
    row, batch = F.struct(*columns), F.col("_batch_id")

    def only(action: str, value: Column) -> Column:
        return F.when(F.col("_action") == action, value)

    ends = (
        images.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(batch).alias("first"),
            F.max(batch).alias("last"),
            F.min(only("DELETE", F.struct("_batch_id", row.alias("row")))).alias("old"),
            F.max(only("INSERT", F.struct("_batch_id", row.alias("row")))).alias("new"),
        )
        .select(
            F.when(F.col("old._batch_id") == F.col("first"), F.col("old.row")).alias("old"),
            F.when(F.col("new._batch_id") == F.col("last"), F.col("new.row")).alias("new"),
        )
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    sides = [
        F.struct(F.col(side).alias("row"), F.lit(action).alias("_action"), both.alias("_is_update"))
        for side, action in (("old", "DELETE"), ("new", "INSERT"))
    ]
    net = ends.select(F.inline(F.array(*sides))).where("row IS NOT NULL").select("row.*", "_action", "_is_update")
    return net.unionByName(images.where(F.col(key).isNull()).drop("_batch_id"))


class TableChangeFeed:
    """Change feed of a table whose upserts write images to a change table
    partitioned by ``_batch_id``; a reader sees committed batches after its
    position."""

    def __init__(self, lake: Lake, layer: str, table: str, committed: int, position: int):
        self.lake = lake
        self.layer = layer
        self.table = table
        self.committed = int(committed or 0)
        self.position = int(position or 0)

    def pending(self) -> tuple[DataFrame | None, int]:
        if self.committed <= self.position or not self.lake.exists(self.layer, self.table):
            return None, self.position
        rows = self.lake.table(self.layer, self.table).where(
            (F.col("_batch_id") > self.position) & (F.col("_batch_id") <= self.committed)
        )
        return rows, self.committed

    def pending_count(self) -> int:
        rows, _ = self.pending()
        return 0 if rows is None else rows.count()
