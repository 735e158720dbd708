"""Approximate and heavy-hitter summaries.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna style percentile sketch; both merge partial sketches across
tasks, so memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.functions.joins import broadcast_small

# Registers of the distinct-count sketch, as a power of two: an error of about 0.8%.
DISTINCT_LOG_REGISTERS = 14
# Accuracy of the percentile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _orders_by_truck_city(header: DataFrame, truck: DataFrame) -> DataFrame:
    orders = header.dropDuplicates(["order_id"])
    (trucks,) = broadcast_small(truck.select("truck_id", "primary_city", "country"))
    return orders.join(trucks, "truck_id")


def approx_distinct_customers(header: DataFrame, truck: DataFrame) -> DataFrame:
    """Estimated distinct loyalty customers per truck city and month."""
    orders = _orders_by_truck_city(header, truck)
    return orders.groupBy(
        "primary_city", "country", F.trunc("order_ts", "month").alias("month")
    ).agg(
        F.count("order_id").alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LOG_REGISTERS))
        .cast("double")
        .alias("customers_estimate"),
    )


def approx_order_total_quantiles(header: DataFrame, truck: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order totals per city."""
    orders = _orders_by_truck_city(header, truck)
    q = F.percentile_approx(
        F.col("order_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return orders.groupBy("primary_city", "country").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select(
        "primary_city", "country", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_items(detail: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Menu items on at least ``min_share`` of all order lines.

    Per-item counts are exact: a grouped count combines map-side, so each
    task ships one row per item it saw, however hot an item is.  The total is
    a scalar subquery over the same lines.
    """
    spark = detail.sparkSession
    return spark.sql(
        """
        SELECT menu_item_id, count(*) AS lines_estimate
        FROM {lines}
        GROUP BY menu_item_id
        HAVING count(*) >= {share} * (SELECT count(*) FROM {lines})
        """,
        lines=detail.select("menu_item_id"),
        share=float(min_share),
    )
