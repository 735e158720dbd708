"""Data-quality checks on the raw deliveries.

The raw tables are dirty by nature: files are redelivered, late rows land in
the next year's folder, references dangle and text columns hold junk.  These
checks find and count such rows without dropping or capping anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from roadside.functions.joins import broadcast_small
from roadside.functions.text import parse_amount, parse_timestamp

SALES_TYPE = DecimalType(38, 4)


def dedupe_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def unmatched_order_lines(
    detail: DataFrame,
    header: DataFrame,
    truck: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
) -> DataFrame:
    """Order lines the flattened view drops, with the first failing check.

    Checks, in order: no_header, no_truck, no_franchise, no_location,
    no_menu_item.  A header check passes when any header row of the order
    passes it.  Header checks are evaluated once per order and then joined to
    the lines on ``order_id``.
    """
    trucks, franchises, locs, items = broadcast_small(
        truck.select("truck_id", "franchise_id"),
        franchise.select("franchise_id").distinct().withColumn("_f", F.lit(True)),
        locations.select("location_id").distinct().withColumn("_l", F.lit(True)),
        menu.select("menu_item_id").distinct().withColumn("_m", F.lit(True)),
    )
    trucks = trucks.withColumn("_t", F.lit(True))
    checks = (
        header.select("order_id", "truck_id", "location_id")
        .join(trucks, "truck_id", "left")
        .join(franchises, "franchise_id", "left")
        .join(locs, "location_id", "left")
        .groupBy("order_id")
        .agg(
            F.bool_or(F.coalesce("_t", F.lit(False))).alias("has_truck"),
            F.bool_or(F.coalesce("_t", F.lit(False)) & F.coalesce("_f", F.lit(False))).alias(
                "has_franchise"
            ),
            F.bool_or(F.coalesce("_l", F.lit(False))).alias("has_location"),
        )
        .withColumn("_h", F.lit(True))
    )
    lines = detail.select("order_detail_id", "order_id", "menu_item_id", "year")
    joined = lines.join(checks, "order_id", "left").join(items, "menu_item_id", "left")
    reason = (
        F.when(F.col("_h").isNull(), "no_header")
        .when(~F.col("has_truck"), "no_truck")
        .when(~F.col("has_franchise"), "no_franchise")
        .when(~F.col("has_location"), "no_location")
        .when(F.col("_m").isNull(), "no_menu_item")
    )
    return joined.select(
        "order_detail_id", "order_id", "menu_item_id", "year", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def late_arrivals(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Rows delivered in a yearly folder other than their order's year."""
    headers = header.select(
        "order_id", "year", F.year("order_ts").cast("int").alias("event_year")
    )
    header_rows = headers.where(F.col("year").isNotNull())
    order_years = header.groupBy("order_id").agg(
        F.year(F.min("order_ts")).cast("int").alias("event_year")
    )
    detail_rows = (
        detail.select("order_id", "year")
        .where(F.col("year").isNotNull())
        .join(order_years, "order_id")
    )

    def summarize(rows: DataFrame, table: str) -> DataFrame:
        return (
            rows.where(F.col("year") != F.col("event_year"))
            .groupBy("event_year", "year")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("order_id").alias("orders"),
            )
            .select(F.lit(table).alias("table_name"), "event_year", "year", "rows", "orders")
        )

    return summarize(header_rows, "order_header").unionByName(
        summarize(detail_rows, "order_detail")
    )


def header_line_reconciliation(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders whose amount differs from their line total, or with unpriced lines.

    Lines are reduced to one row per order before the join.
    """
    # Hash-partitioning both inputs on order_id satisfies the deduplication,
    # the per-order aggregate and the join at once: one shuffle per input.
    headers = header.select("order_id", "order_amount").repartition("order_id").distinct()
    per_order = detail.repartition("order_id").distinct().groupBy("order_id").agg(
        F.zeroifnull(F.sum("price")).cast(SALES_TYPE).alias("line_total"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_price_lines"),
    )
    joined = headers.join(per_order, "order_id", "left").select(
        "order_id",
        "order_amount",
        F.coalesce("line_total", F.lit(0).cast(SALES_TYPE)).alias("line_total"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce("null_price_lines", F.lit(0).cast("bigint")).alias("null_price_lines"),
    )
    out = joined.withColumn(
        "difference", (F.col("order_amount") - F.col("line_total")).cast(SALES_TYPE)
    )
    return out.where((F.col("difference") != 0) | (F.col("null_price_lines") > 0))


def parse_order_text_fields(header: DataFrame) -> DataFrame:
    """Typed amounts and service time of each header row, with unparsable
    source columns listed in ``bad_fields``."""
    tax_value, tax_bad = parse_amount("order_tax_amount")
    disc_value, disc_bad = parse_amount("order_discount_amount")
    served_value, served_bad = parse_timestamp("served_ts")
    bad = F.concat_ws(
        ",",
        F.when(tax_bad, F.lit("order_tax_amount")),
        F.when(disc_bad, F.lit("order_discount_amount")),
        F.when(served_bad, F.lit("served_ts")),
    )
    return header.select(
        "order_id",
        "year",
        tax_value.alias("tax_amount"),
        disc_value.alias("discount_amount"),
        served_value.alias("served_at"),
        F.when(bad != "", bad).alias("bad_fields"),
    )


def weather_coverage_gaps(
    sales: DataFrame, weather: DataFrame, postal_codes: DataFrame, country: DataFrame
) -> DataFrame:
    """Sales city-days without weather, and why the weather is missing."""
    keys = ["date", "city_name", "country_desc"]
    gaps = sales.join(weather.select(*keys), keys, "left_anti")
    postal, cities = broadcast_small(
        postal_codes.select(
            F.col("city_name").alias("_pc_city"), F.col("country").alias("_pc_iso")
        ).distinct(),
        country.select(
            F.col("city").alias("_city"),
            F.col("country").alias("_country"),
            F.col("iso_country").alias("_iso"),
        ).distinct(),
    )
    city_status = (
        cities.join(
            postal,
            (cities["_city"] == postal["_pc_city"]) & (cities["_iso"] == postal["_pc_iso"]),
            "left",
        )
        .groupBy("_city", "_country")
        .agg(F.bool_or(F.col("_pc_city").isNotNull()).alias("_has_postal"))
    )
    (city_status,) = broadcast_small(city_status)
    joined = gaps.join(
        city_status,
        (gaps["city_name"] == city_status["_city"])
        & (gaps["country_desc"] == city_status["_country"]),
        "left",
    )
    reason = (
        F.when(F.col("_city").isNull(), "no_city")
        .when(~F.col("_has_postal"), "no_postal_code")
        .otherwise("no_reading")
    )
    return joined.select(*keys, "daily_sales", reason.alias("reason"))


def repeated_weather_readings(history_day: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Postal-code days with two or more readings, and whether they agree."""
    keys = ["postal_code", "country", "date_valid_std"]
    distinct_rows = dedupe_rows(history_day, "_n")
    per_key = (
        distinct_rows.groupBy(*keys)
        .agg(
            F.sum("_n").cast("bigint").alias("readings"),
            F.count(F.lit(1)).alias("distinct_readings"),
        )
        .where(F.col("readings") >= 2)
    )
    listings = postal_codes.groupBy("postal_code", "country").agg(
        F.count(F.lit(1)).alias("postal_code_listings")
    )
    (listings,) = broadcast_small(listings)
    return per_key.join(listings, ["postal_code", "country"], "left").select(
        *keys,
        "readings",
        "distinct_readings",
        F.coalesce("postal_code_listings", F.lit(0).cast("bigint")).alias(
            "postal_code_listings"
        ),
    )


def _reference_check(
    name: str, rows: DataFrame, cols: list[str], target: DataFrame, target_cols: list[str]
) -> DataFrame:
    keys = target.select(
        *[F.col(t).alias(f"_k{i}") for i, t in enumerate(target_cols)]
    ).distinct().withColumn("_hit", F.lit(True))
    cond = None
    for i, c in enumerate(cols):
        part = F.col(c) == F.col(f"_k{i}")
        cond = part if cond is None else cond & part
    any_null = None
    for c in cols:
        part = F.col(c).isNull()
        any_null = part if any_null is None else any_null | part
    # Rows are counted per key first, so that a frequent key, NULL above all,
    # enters the join once.
    joined = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).join(keys, cond, "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(~any_null & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("dangling_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_rows"),
    ).select(F.lit(name).alias("check_name"), "dangling_rows", "null_rows")


def dimension_reference_check(
    detail: DataFrame,
    header: DataFrame,
    truck: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    menu: DataFrame,
    customer_loyalty: DataFrame,
    country: DataFrame,
) -> DataFrame:
    """Counts of dangling and NULL references, one row per reference."""
    checks = [
        ("order_detail.order_id", detail, ["order_id"], header, ["order_id"]),
        ("order_detail.menu_item_id", detail, ["menu_item_id"], menu, ["menu_item_id"]),
        ("order_header.truck_id", header, ["truck_id"], truck, ["truck_id"]),
        ("order_header.location_id", header, ["location_id"], locations, ["location_id"]),
        ("order_header.customer_id", header, ["customer_id"], customer_loyalty, ["customer_id"]),
        ("truck.franchise_id", truck, ["franchise_id"], franchise, ["franchise_id"]),
        ("truck.primary_city,country", truck, ["primary_city", "country"], country,
         ["city", "country"]),
    ]
    frames = [_reference_check(*c) for c in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
