"""Order totals spread over order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.operators.pos import distinct_orders

# Amounts have four decimal places; shares are computed in whole steps of
# 0.0001, so that no division rounds.
_STEPS = 10_000


def _steps(amount: str) -> Column:
    return (F.col(amount) * _STEPS).cast("decimal(38,0)")


def order_totals_by_line(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Each line's part of its order's total, in proportion to its price.

    The parts of an order add up to exactly its ``order_total``.  They are
    rounded down, and the steps missing then go one by one to the lines that
    lost most, at first to smaller ids.  A null price counts as 0; where an
    order's prices add up to 0, its lines share the total equally.  Repeated
    deliveries count once, and lines without a header have no row.

    Lines are shuffled once, by order, for the join and both windows.
    """
    lines, headers = distinct_orders(
        detail.select("order_detail_id", "order_id", "menu_item_id", "price"), header.select("order_id", "order_total")
    )
    order = Window.partitionBy("order_id")
    price = F.coalesce(_steps("price"), F.lit(0).cast("decimal(38,0)"))
    prices = F.sum("price").over(order).cast("decimal(38,0)")
    weighted = (
        lines.join(headers, "order_id")
        .withColumn("price", price)
        .withColumn("prices", prices)
        .withColumn("weight", F.when(F.col("prices") == 0, 1).otherwise(F.col("price") * F.signum("prices").cast("int")))
        .withColumn("weights", F.when(F.col("prices") == 0, F.count("*").over(order)).otherwise(F.abs("prices")))
    )
    exact = (_steps("order_total") * F.col("weight").cast("decimal(38,0)")).cast("decimal(38,0)")
    lost = F.pmod("exact", F.col("weights").cast("decimal(38,0)"))
    floored = weighted.withColumn("exact", exact).withColumn("lost", lost).withColumn(
        "share", ((F.col("exact") - F.col("lost")) / F.col("weights")).cast("decimal(38,0)")
    )
    missing = _steps("order_total") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "order_detail_id"))
    share = F.col("share") + F.when(place <= missing, 1).otherwise(0)
    return floored.select(
        "order_detail_id", "order_id", "menu_item_id", (share / _STEPS).cast("decimal(38,4)").alias("total_share")
    )
