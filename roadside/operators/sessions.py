"""Orders over time: service sessions, hourly windows and waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from roadside.functions.text import parse_timestamp

SALES_TYPE = DecimalType(38, 4)
SESSION_GAP_MINUTES = 30


def truck_service_sessions(header: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a truck's orders with no gap longer than ``gap_minutes``.

    A window over a truck's whole history would put a busy truck's orders in
    one task.  Instead sessions are first found within each truck-day, where
    the row count is bounded by a day's trade, and then stitched across
    midnight over the much smaller list of per-day sessions: only a day's
    first session can continue the previous day's last one.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    orders = (
        header.where(F.col("truck_id").isNotNull())
        .select("order_id", "truck_id", "order_ts", "order_amount")
        .dropDuplicates(["order_id"])
        .withColumn("_day", F.to_date("order_ts"))
    )
    in_day = Window.partitionBy("truck_id", "_day").orderBy("order_ts")
    prev = F.lag("order_ts").over(in_day)
    flagged = orders.withColumn(
        "_new", F.when(prev.isNull() | (F.col("order_ts") > prev + gap), 1).otherwise(0)
    ).withColumn(
        "_local", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    local = flagged.groupBy("truck_id", "_day", "_local").agg(
        F.min("order_ts").alias("_start"),
        F.max("order_ts").alias("_last"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("order_amount").alias("_amount"),
    )
    by_truck = Window.partitionBy("truck_id").orderBy("_start")
    prev_last = F.lag("_last").over(by_truck)
    stitched = local.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_start") > prev_last + gap), 1).otherwise(0)
    ).withColumn(
        "_session", F.sum("_new").over(by_truck.rowsBetween(Window.unboundedPreceding, 0))
    )
    return stitched.groupBy("truck_id", "_session").agg(
        F.min("_start").alias("session_start"),
        (F.max("_last") + gap).alias("session_end"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_amount").cast(SALES_TYPE).alias("amount"),
    ).drop("_session")


def hourly_truck_sales(lines: DataFrame) -> DataFrame:
    """Sales per truck in tumbling one-hour windows of order time."""
    w = F.window("order_ts", "1 hour")
    return lines.groupBy("truck_id", w.alias("_w")).agg(
        F.zeroifnull(F.sum("price")).cast(SALES_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    ).select(
        "truck_id",
        F.col("_w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("_w.end").cast("timestamp_ntz").alias("window_end"),
        "sales", "lines", "orders",
    )


def truck_wait_times(header: DataFrame) -> DataFrame:
    """How long customers wait, by how many orders their truck has still open.

    An order is open from its time until it is served.  Orders without a truck
    or a serving time, or served before they were placed, are left out, and
    repeated deliveries count once.

    Open orders are the running sum of orders placed less orders served.  As
    with sessions, it runs within truck-days, on top of the number of orders
    that each day takes over from those before.
    """
    served_at, _ = parse_timestamp("served_ts")
    orders = (
        header.where("truck_id IS NOT NULL")
        .select("order_id", "truck_id", "order_ts", served_at.alias("served_at"))
        .where("served_at >= order_ts")
        .dropDuplicates(["order_id"])
    )
    wait = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("served_at"))
    nothing = F.lit(None).cast("bigint")
    # An order served at once is never open for another one.
    stays = F.when(wait > 0, 1).otherwise(0)
    placed = F.struct(F.col("order_ts").alias("at"), stays.alias("placed"), F.lit(0).alias("served"), wait.alias("wait"))
    served = F.struct(F.col("served_at").alias("at"), F.lit(0).alias("placed"), stays.alias("served"), nothing.alias("wait"))
    moments = (
        orders.select("truck_id", F.inline(F.array(placed, served)))
        .groupBy("truck_id", F.to_date("at").alias("day"), "at")
        .agg(
            F.sum("placed").alias("placed"),
            F.sum("served").alias("served"),
            F.count("wait").alias("orders"),
            F.sum("wait").alias("wait"),
            F.max("wait").alias("longest"),
        )
    )
    change = F.col("placed") - F.col("served")
    earlier = Window.partitionBy("truck_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moments.groupBy("truck_id", "day")
        .agg(F.sum(change).alias("change"))
        .select("truck_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("taken_over"))
    )
    before = Window.partitionBy("truck_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.col("taken_over") + F.coalesce(F.sum(change).over(before), F.lit(0)) - F.col("served")
    return (
        moments.join(days, ["truck_id", "day"])
        .withColumn("open_orders", still_open)
        .where("orders > 0")
        .groupBy("truck_id", "open_orders")
        .agg(
            F.sum("orders").alias("orders"),
            (F.sum("wait") / F.sum("orders") / 1e6).alias("avg_wait_seconds"),
            (F.max("longest") / 1e6).alias("max_wait_seconds"),
        )
    )
