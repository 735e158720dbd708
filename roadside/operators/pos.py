"""The flattened point-of-sale view: one row per order line with its header,
truck, franchisee, location and menu item.

Only the order line and header tables grow with the business; the four
dimensions are small, so each is broadcast after a row-count check and the
only shuffle is the line-to-header join on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.functions.joins import MAX_BROADCAST_ROWS, broadcast_small
from roadside.session import ROWS_PER_TASK, tasks_for

# Up to so many lines Spark chooses the number of tasks itself.
SMALL_ORDERS = 5 * ROWS_PER_TASK

# Columns of the flattened view, in order.
POS_COLUMNS = [
    "order_id", "truck_id", "order_ts", "order_ts_date", "order_detail_id",
    "line_number", "truck_brand_name", "menu_type", "primary_city", "region",
    "country", "franchise_flag", "franchise_id", "franchisee_first_name",
    "franchisee_last_name", "location_id", "menu_item_id", "menu_item_name",
    "quantity", "unit_price", "price", "order_amount", "order_tax_amount",
    "order_discount_amount", "order_total",
]

DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "menu_item_id", "line_number", "quantity",
    "unit_price", "price",
]
HEADER_COLUMNS = [
    "order_id", "truck_id", "location_id", "order_ts", "order_amount",
    "order_tax_amount", "order_discount_amount", "order_total",
]
# The columns of each input that the view depends on.
INPUT_COLUMNS = {
    "order_detail": DETAIL_COLUMNS,
    "order_header": HEADER_COLUMNS,
    "truck": ["truck_id", "primary_city", "region", "country", "franchise_flag", "franchise_id"],
    "franchise": ["franchise_id", "first_name", "last_name"],
    "locations": ["location_id"],
    "menu": ["menu_item_id", "truck_brand_name", "menu_type", "menu_item_name"],
}


def dimension_frames(
    truck: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS,
    row_counts: list[int] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Project the dimensions to the columns the view needs and mark the ones
    within the row bound for broadcast (no check and no hint when the bound
    is None).  ``row_counts``, when the caller knows them (for example from a
    load log), replace the counting job."""
    truck_d = truck.select(*INPUT_COLUMNS["truck"])
    franchise_d = franchise.select(
        "franchise_id",
        F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"),
    )
    locations_d = locations.select("location_id")
    menu_d = menu.select(*INPUT_COLUMNS["menu"])
    if max_broadcast_rows is None:
        return truck_d, franchise_d, locations_d, menu_d
    if row_counts is not None:
        return tuple(
            F.broadcast(d) if n <= max_broadcast_rows else d
            for d, n in zip((truck_d, franchise_d, locations_d, menu_d), row_counts)
        )
    return tuple(
        broadcast_small(truck_d, franchise_d, locations_d, menu_d, max_rows=max_broadcast_rows)
    )


def flatten_orders(
    detail: DataFrame,
    header: DataFrame,
    truck: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
    dims: tuple[DataFrame, DataFrame, DataFrame, DataFrame] | None = None,
    marked: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Inner-join lines to header, truck, franchise, location and menu item.

    A line without a partner in any join is dropped; repeated rows multiply
    as joins do.  Values are copied unchanged.  With ``marked``, a boolean column
    of lines and headers, only rows count whose line or header has it set.  With
    ``version``, a boolean column of some of ``dims``, each order line is joined to
    either version of these and the column is kept.
    """
    truck_d, franchise_d, locations_d, menu_d = dims or dimension_frames(
        truck, franchise, locations, menu
    )
    lines = detail.select(*DETAIL_COLUMNS)
    headers = header.select(*HEADER_COLUMNS)
    if marked is None:
        orders = lines.join(headers, "order_id")
    else:
        lines = detail.select(*DETAIL_COLUMNS, F.col(marked).alias("_line_marked"))
        headers = header.select(*HEADER_COLUMNS, F.col(marked).alias("_header_marked"))
        orders = lines.join(headers, "order_id").where("_line_marked OR _header_marked")
    kept = [version] if version else []
    if version:
        orders = orders.withColumn(version, F.explode(F.array(F.lit(False), F.lit(True))))
    joined = orders
    for key, dim in zip(("truck_id", "franchise_id", "location_id", "menu_item_id"),
                        (truck_d, franchise_d, locations_d, menu_d)):
        joined = joined.join(dim, [key, *(c for c in kept if c in dim.columns)])
    return joined.select(
        *[
            F.to_date("order_ts").alias("order_ts_date") if c == "order_ts_date" else F.col(c)
            for c in POS_COLUMNS + kept
        ]
    )


def distinct_orders(detail: DataFrame, header: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``distinct_lines`` and ``distinct_headers``, dealt out alike by order to
    a number of tasks that grows with the lines, so that no task needs more
    memory when the tables grow.  Counting the lines of Parquet files only
    reads their footers."""
    rows = detail.count()
    if rows > SMALL_ORDERS:
        detail, header = (df.repartition(tasks_for(rows), "order_id") for df in (detail, header))
    else:
        detail = detail.repartition("order_id")
    return distinct_lines(detail), distinct_headers(header)


def distinct_lines(detail: DataFrame) -> DataFrame:
    """One row per order line id.

    Rows sharing an ``order_detail_id`` are redelivered copies, so any one of
    them stands for the line.  Grouping on (order_id, order_detail_id) after a
    hash repartition on ``order_id`` lets the later join to headers reuse the
    same partitioning instead of shuffling the lines a second time.
    """
    return detail.dropDuplicates(["order_id", "order_detail_id"])


def distinct_headers(header: DataFrame) -> DataFrame:
    """One row per order id; rows sharing an ``order_id`` are copies."""
    return header.dropDuplicates(["order_id"])


def sales_lines(
    detail: DataFrame,
    header: DataFrame,
    truck: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
) -> DataFrame:
    """The flattened view with each ``order_detail_id`` once.

    Deduplicating both inputs before the join gives the same rows as
    deduplicating the view, but shuffles narrow inputs instead of wide output.
    """
    lines, headers = distinct_orders(detail.select(*DETAIL_COLUMNS), header.select(*HEADER_COLUMNS))
    return flatten_orders(lines, headers, truck, franchise, locations, menu)


def pos_preview(pos: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the view, for a quick look."""
    return pos.limit(n)
