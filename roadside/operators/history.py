"""Past versions of dimension rows, and sales under the version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions.joins import broadcast_small
from roadside.operators import metrics
from roadside.operators.pos import distinct_orders


def periods(deliveries: DataFrame, key: str, since: str) -> DataFrame:
    """One row per key and period in which its row stayed the same.

    ``deliveries`` holds every delivered file, with the date ``since`` which it
    is in force, null for the first.  Each row is in force from ``valid_from``
    (null: from the start) until before ``valid_to`` (null: to this day).  A row
    equal to the one in force starts no period, and a key that a later file
    leaves out stays in force.  If a file has different rows for one key, the
    smallest one counts.
    """
    columns = [c for c in deliveries.columns if c != since]
    row = F.struct(*columns)
    versions = deliveries.groupBy(key, since).agg(F.min(row).alias("row"))
    by_time = Window.partitionBy(key).orderBy(F.asc_nulls_first(since))
    new = (F.row_number().over(by_time) == 1) | ~F.col("row").eqNullSafe(F.lag("row").over(by_time))
    return (
        versions.withColumn("new", new)
        .where("new")
        .select("row.*", F.col(since).alias("valid_from"), F.lead(since).over(by_time).alias("valid_to"))
    )


def daily_sales_in_force(
    detail: DataFrame,
    header: DataFrame,
    truck_history: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
) -> DataFrame:
    """Daily sales per city, where each sale belongs to the city that its truck
    served at the time.  An order without a time goes to the first period.

    The same lines count as in ``metrics.daily_sales`` over the flattened view.
    """
    trucks, franchises, places, items = broadcast_small(
        truck_history.select("truck_id", "franchise_id", "primary_city", "country", "valid_from", "valid_to"),
        franchise.select("franchise_id").distinct(),
        locations.select("location_id").distinct(),
        menu.select("menu_item_id").distinct(),
    )
    lines, headers = distinct_orders(
        detail.select("order_detail_id", "order_id", "menu_item_id", "price"),
        header.select("order_id", "truck_id", "location_id", "order_ts"),
    )
    in_force = (
        (headers["truck_id"] == trucks["truck_id"])
        & (F.col("valid_from").isNull() | (F.col("order_ts") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | F.col("order_ts").isNull() | (F.col("order_ts") < F.col("valid_to")))
    )
    sales = (
        headers.join(trucks, in_force)
        .join(franchises, "franchise_id", "left_semi")
        .join(places, "location_id", "left_semi")
        .select("order_id", F.to_date("order_ts").alias("order_ts_date"), "primary_city", "country")
    )
    return metrics.daily_sales(lines.join(items, "menu_item_id", "left_semi").join(sales, "order_id"))
