"""Sales reports over the flattened lines and the daily metrics.

Every report aggregates partially before its shuffle, so hot keys (a truck or
a menu item taking a large share of all lines) cost one row per map task.
Windows only ever run over already-aggregated rows (items per city, days per
city, locations per city-year), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SALES_TYPE = DecimalType(38, 4)


def _sales(c: str = "price"):
    """Sum of prices, NULLs ignored, 0 when there are none."""
    return F.zeroifnull(F.sum(c)).cast(SALES_TYPE)


def _month(ts: str):
    return F.trunc(F.col(ts), "month")


def monthly_brand_sales(lines: DataFrame) -> DataFrame:
    """Monthly sales, lines, orders and units per truck brand."""
    return lines.groupBy(
        _month("order_ts").alias("month"), "truck_brand_name"
    ).agg(
        _sales().alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def top_menu_items_per_city(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling menu items per truck city, ties kept."""
    per_item = lines.groupBy("primary_city", "country", "menu_item_id", "menu_item_name").agg(
        _sales().alias("sales")
    )
    w = Window.partitionBy("primary_city", "country").orderBy(F.col("sales").desc())
    return (
        per_item.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("primary_city", "country", "menu_item_id", "menu_item_name", "sales", "rank")
    )


def truck_daily_sales(lines: DataFrame) -> DataFrame:
    """Daily sales, orders, lines and first/last order time per truck."""
    return lines.groupBy("truck_id", "order_ts_date").agg(
        _sales().alias("sales"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


def _trim_ws(c: str):
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def franchise_sales(lines: DataFrame) -> DataFrame:
    """Yearly sales per franchisee, with the trucks and orders behind them."""
    name = F.concat_ws(" ", _trim_ws("franchisee_first_name"), _trim_ws("franchisee_last_name"))
    return lines.groupBy(
        "franchise_id",
        F.year("order_ts").cast("int").alias("year"),
        F.when(name != "", name).alias("franchisee_name"),
    ).agg(
        _sales().alias("sales"),
        F.countDistinct("truck_id").alias("trucks"),
        F.countDistinct("order_id").alias("orders"),
    ).select("franchise_id", "year", "franchisee_name", "sales", "trucks", "orders")


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Each hour's share of a city's sales."""
    hourly = lines.groupBy(
        "primary_city", "country", F.hour("order_ts").cast("int").alias("hour")
    ).agg(_sales().alias("sales"), F.countDistinct("order_id").alias("orders"))
    total = F.sum("sales").over(Window.partitionBy("primary_city", "country"))
    return hourly.withColumn(
        "share",
        F.when(total != 0, F.col("sales").cast("double") / total.cast("double")),
    )


def sales_by_weather_band(city_metrics: DataFrame) -> DataFrame:
    """City-day sales grouped by 10 °F temperature band and wet or dry day."""
    rows = city_metrics.where(F.col("avg_temperature_fahrenheit").isNotNull())
    return rows.groupBy(
        (F.floor(F.col("avg_temperature_fahrenheit") / 10) * 10).cast("int").alias("band"),
        (F.col("avg_precipitation_inches") > F.lit(0.1).cast("decimal(2,1)")).alias("wet"),
    ).agg(
        F.count(F.lit(1)).alias("city_days"),
        F.sum("daily_sales").cast(SALES_TYPE).alias("total_sales"),
        F.avg(F.col("daily_sales").cast("double")).alias("avg_daily_sales"),
    )


def city_sales_rolling_7d(sales: DataFrame) -> DataFrame:
    """Seven calendar-day rolling sales per city, one row per day with sales."""
    day = F.unix_date("date")
    w = (
        Window.partitionBy("city_name", "country_desc")
        .orderBy(day)
        .rangeBetween(-6, 0)
    )
    return sales.select(
        "date", "city_name", "country_desc", "daily_sales",
        F.sum("daily_sales").over(w).cast(SALES_TYPE).alias("sales_7d"),
        F.count(F.lit(1)).over(w).alias("days_with_sales"),
    )


def sales_yoy_growth(sales: DataFrame) -> DataFrame:
    """Yearly sales per city and growth over the previous calendar year."""
    yearly = sales.groupBy(
        "city_name", "country_desc", F.year("date").cast("int").alias("year")
    ).agg(F.sum("daily_sales").cast(SALES_TYPE).alias("sales"))
    prev = yearly.select(
        F.col("city_name").alias("_c"),
        F.col("country_desc").alias("_k"),
        (F.col("year") + 1).alias("_y"),
        F.col("sales").alias("prev_sales"),
    )
    joined = yearly.join(
        prev,
        (yearly["city_name"].eqNullSafe(prev["_c"]))
        & (yearly["country_desc"].eqNullSafe(prev["_k"]))
        & (yearly["year"] == prev["_y"]),
        "left",
    )
    return joined.select(
        "city_name", "country_desc", "year", "sales", "prev_sales",
        F.when(
            F.col("prev_sales") != 0,
            (F.col("sales") - F.col("prev_sales")).cast("double")
            / F.col("prev_sales").cast("double"),
        ).alias("growth"),
    )


def loyalty_member_sales(header: DataFrame, customer_loyalty: DataFrame) -> DataFrame:
    """Orders, spend, activity span and favourite truck of each ordering member."""
    orders = header.select(
        "order_id", "customer_id", "truck_id", "order_ts", "order_total"
    ).dropDuplicates(["order_id"])
    members = customer_loyalty.select("customer_id")
    member_orders = orders.join(members, "customer_id", "left_semi")
    totals = member_orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("order_total").cast(SALES_TYPE).alias("total_spent"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    per_truck = (
        member_orders.where(F.col("truck_id").isNotNull())
        .groupBy("customer_id", "truck_id")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    favourite = per_truck.groupBy("customer_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("truck_id")).alias("neg_truck"))).alias("best")
    ).select("customer_id", (-F.col("best.neg_truck")).alias("favourite_truck_id"))
    return totals.join(favourite, "customer_id", "left").select(
        "customer_id", "orders", "total_spent", "first_order_ts", "last_order_ts",
        "favourite_truck_id",
    )


def menu_item_margin(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Yearly units, sales, cost of goods and margin per menu item."""
    from roadside.functions.joins import broadcast_small

    (costs,) = broadcast_small(menu.select("menu_item_id", "cost_of_goods_usd"))
    priced_cost = F.when(
        F.col("price").isNotNull(), F.col("quantity") * F.col("cost_of_goods_usd")
    )
    agg = lines.join(costs, "menu_item_id", "left").groupBy(
        "menu_item_id", F.year("order_ts").cast("int").alias("year"), "menu_item_name"
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        _sales().alias("sales"),
        F.zeroifnull(F.sum(priced_cost)).cast(SALES_TYPE).alias("cost"),
    )
    return agg.withColumn(
        "margin", (F.col("sales") - F.col("cost")).cast(SALES_TYPE)
    ).select("menu_item_id", "year", "menu_item_name", "units", "sales", "cost", "margin")


def location_sales_rank(lines: DataFrame) -> DataFrame:
    """Locations ranked by yearly sales within each truck city."""
    per_loc = lines.groupBy(
        "primary_city", "country", F.year("order_ts").cast("int").alias("year"), "location_id"
    ).agg(_sales().alias("sales"), F.countDistinct("order_id").alias("orders"))
    w = Window.partitionBy("primary_city", "country", "year").orderBy(F.col("sales").desc())
    return per_loc.withColumn("rank", F.rank().over(w).cast("int"))


def order_channel_mix(header: DataFrame) -> DataFrame:
    """Monthly order count and value per ordering channel and currency."""
    orders = header.distinct()
    return orders.groupBy(
        _month("order_ts").alias("month"), "order_channel", "order_currency"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(SALES_TYPE).alias("order_total_sum"),
        F.avg(F.col("order_total").cast("double")).alias("avg_order_total"),
    )
