"""Read-only jobs over a source root of raw deliveries.

Each function takes a session and the folder holding the raw Parquet tables
and returns a DataFrame.  Nothing is written but for results that a report
uses several times, which go to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadside.functions import units
from roadside.operators import (
    allocation, analytics, metrics, modeling, planning, pos, quality, runlog, sessions, sketches, suggestions,
)
from roadside.session import written_once
from roadside.sources.raw import Sources, scan_year_partitions

INITIAL_YEARS = (2021, 2022, 2023)


def _flatten(src: Sources) -> DataFrame:
    return pos.flatten_orders(
        src.order_detail, src.order_header, src.truck, src.franchise, src.locations, src.menu
    )


def _sales_lines(src: Sources) -> DataFrame:
    return pos.sales_lines(
        src.order_detail, src.order_header, src.truck, src.franchise, src.locations, src.menu
    )


def _readings(src: Sources) -> DataFrame:
    return metrics.city_weather_readings(src.history_day, src.postal_codes, src.country)


def pos_flattened(spark: SparkSession, root: str) -> DataFrame:
    """Every order line flattened with its header and dimensions."""
    return _flatten(Sources(spark, root))


def pos_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few rows of the flattened view."""
    return pos.pos_preview(pos_flattened(spark, root), n)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Line sales per order date, truck city and country."""
    return metrics.daily_sales(_sales_lines(Sources(spark, root)))


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather averaged over each city's postal codes per day."""
    return metrics.daily_weather(_readings(Sources(spark, root)))


def daily_city_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily city sales with the city's weather for that day."""
    src = Sources(spark, root)
    return metrics.daily_city_metrics(
        metrics.daily_sales(_sales_lines(src)), metrics.daily_weather(_readings(src))
    )


def scan_initial_years(spark: SparkSession, root: str) -> DataFrame:
    """Order lines delivered in the initial load years (2021 to 2023)."""
    return scan_year_partitions(spark, root, "order_detail", INITIAL_YEARS)


def fahrenheit_to_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Each daily average temperature converted to Celsius (double)."""
    h = Sources(spark, root).history_day
    return h.select(
        "postal_code", "country", "date_valid_std", "avg_temperature_air_2m_f",
        units.fahrenheit_to_celsius("avg_temperature_air_2m_f").alias("celsius"),
    )


def fahrenheit_to_celsius_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Each daily average temperature converted to Celsius at 4 decimal places."""
    h = Sources(spark, root).history_day
    return h.select(
        "postal_code", "country", "date_valid_std", "avg_temperature_air_2m_f",
        units.fahrenheit_to_celsius_decimal("avg_temperature_air_2m_f").alias("celsius"),
    )


def inch_to_millimeter(spark: SparkSession, root: str) -> DataFrame:
    """Each daily precipitation total converted to millimetres."""
    h = Sources(spark, root).history_day
    return h.select(
        "postal_code", "country", "date_valid_std", "tot_precipitation_in",
        units.inch_to_millimeter("tot_precipitation_in").alias("millimeters"),
    )


# -- sales reports -----------------------------------------------------------




def monthly_brand_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, lines, orders and units per truck brand."""
    return analytics.monthly_brand_sales(_sales_lines(Sources(spark, root)))


def top_menu_items_per_city(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Best-selling menu items per truck city, ties kept."""
    return analytics.top_menu_items_per_city(_sales_lines(Sources(spark, root)), k)


def truck_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales and activity span per truck."""
    return analytics.truck_daily_sales(_sales_lines(Sources(spark, root)))


def franchise_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per franchisee."""
    return analytics.franchise_sales(_sales_lines(Sources(spark, root)))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each city's sales by hour of day."""
    return analytics.hourly_sales_profile(_sales_lines(Sources(spark, root)))


def sales_by_weather_band(spark: SparkSession, root: str) -> DataFrame:
    """Daily city sales by temperature band and rain."""
    return analytics.sales_by_weather_band(daily_city_metrics(spark, root))


def city_sales_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling sales per city."""
    return analytics.city_sales_rolling_7d(daily_sales(spark, root))


def sales_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly city sales and growth over the year before."""
    return analytics.sales_yoy_growth(daily_sales(spark, root))


def loyalty_member_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend and favourite truck of each ordering loyalty member."""
    src = Sources(spark, root)
    return analytics.loyalty_member_sales(src.order_header, src.customer_loyalty)


def menu_item_margin(spark: SparkSession, root: str) -> DataFrame:
    """Yearly gross margin per menu item."""
    src = Sources(spark, root)
    return analytics.menu_item_margin(_sales_lines(src), src.menu)


def location_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Selling locations ranked by yearly sales within each truck city."""
    return analytics.location_sales_rank(_sales_lines(Sources(spark, root)))


def order_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders and value by channel and currency."""
    return analytics.order_channel_mix(Sources(spark, root).order_header)


def order_totals_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total spread over its lines."""
    src = Sources(spark, root)
    return allocation.order_totals_by_line(src.order_header, src.order_detail)


# -- data quality ------------------------------------------------------------


def dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their number of deliveries."""
    return quality.dedupe_rows(Sources(spark, root).order_detail)


def unmatched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines the flattened view drops, with the reason."""
    src = Sources(spark, root)
    return quality.unmatched_order_lines(
        src.order_detail, src.order_header, src.truck, src.franchise, src.locations, src.menu
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Order rows delivered in another year's folder."""
    src = Sources(spark, root)
    return quality.late_arrivals(src.order_header, src.order_detail)


def header_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose amount disagrees with their lines."""
    src = Sources(spark, root)
    return quality.header_line_reconciliation(src.order_header, src.order_detail)


def parse_order_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed header text fields with parse failures flagged."""
    return quality.parse_order_text_fields(Sources(spark, root).order_header)


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sales city-days without weather, with the reason."""
    src = Sources(spark, root)
    return quality.weather_coverage_gaps(
        metrics.daily_sales(_sales_lines(src)),
        metrics.daily_weather(_readings(src)),
        src.postal_codes,
        src.country,
    )


def repeated_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Postal-code days with several readings."""
    src = Sources(spark, root)
    return quality.repeated_weather_readings(src.history_day, src.postal_codes)


def dimension_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Dangling and NULL references between raw tables."""
    src = Sources(spark, root)
    return quality.dimension_reference_check(
        src.order_detail, src.order_header, src.truck, src.franchise, src.locations,
        src.menu, src.customer_loyalty, src.country,
    )


# -- run log -----------------------------------------------------------------


def runs_recent(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Runs scheduled in the day before ``as_of`` (default: the latest
    scheduled time in the log), newest first, at most 100."""
    th = Sources(spark, root).task_history
    return runlog.runs_recent(th, as_of or runlog.latest(th, "scheduled_time"))


def runs_upcoming(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Scheduled runs with seconds until due, as seen at ``as_of`` (default:
    the latest completion in the log)."""
    th = Sources(spark, root).task_history
    return runlog.runs_upcoming(th, as_of or runlog.latest(th, "completed_time"))


def run_graphs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of the task chain."""
    return runlog.run_graphs(Sources(spark, root).task_history)


def queries_recent(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The newest statements of the hour before ``as_of`` (default: the
    latest statement start in the log)."""
    qh = Sources(spark, root).query_history
    return runlog.queries_recent(qh, as_of or runlog.latest(qh, "start_time"))


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily task outcomes and failure rates."""
    return runlog.task_failure_summary(Sources(spark, root).task_history)


def task_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Durations and waits of finished task runs."""
    return runlog.task_run_durations(Sources(spark, root).task_history)


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest statements of each user."""
    return runlog.slow_queries(Sources(spark, root).query_history)


def query_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Statements grouped by text shape."""
    return runlog.query_patterns(Sources(spark, root).query_history)


# -- sketches, sessions and models -------------------------------------------


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct loyalty customers per city and month."""
    src = Sources(spark, root)
    return sketches.approx_distinct_customers(src.order_header, src.truck)


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated order-total percentiles per city."""
    src = Sources(spark, root)
    return sketches.approx_order_total_quantiles(src.order_header, src.truck)


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Menu items on at least 1% of order lines."""
    return sketches.approx_top_items(Sources(spark, root).order_detail)


def truck_service_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Service sessions per truck."""
    return sessions.truck_service_sessions(Sources(spark, root).order_header)


def truck_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Waiting times per truck and number of open orders."""
    return sessions.truck_wait_times(Sources(spark, root).order_header)


def hourly_truck_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tumbling-window sales per truck, over all lines at once."""
    return sessions.hourly_truck_sales(_sales_lines(Sources(spark, root)))


def sales_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per-city least-squares fit of sales on weather."""
    return modeling.sales_weather_regression(daily_city_metrics(spark, root))


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day sales forecast per city."""
    weather = written_once(metrics.daily_weather(_readings(Sources(spark, root))), "city-weather")
    sales = metrics.daily_sales(_sales_lines(Sources(spark, root)))
    cm = written_once(metrics.daily_city_metrics(sales, weather), "city-metrics")
    return modeling.daily_sales_forecast(cm, weather)


def city_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of cities with similar hourly and weather demand."""
    src = Sources(spark, root)
    lines = _sales_lines(src)
    cm = metrics.daily_city_metrics(
        metrics.daily_sales(lines), metrics.daily_weather(_readings(src))
    )
    profiles = written_once(modeling.city_demand_profiles(lines, cm), "city-profiles")
    return modeling.city_demand_clusters(profiles)


def loyalty_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members who keep ordering after their first month, per monthly cohort."""
    src = Sources(spark, root)
    return planning.loyalty_retention(src.order_header, src.customer_loyalty)


def menu_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Menu items bought together in one order, with their lift."""
    src = Sources(spark, root)
    return planning.menu_item_pairs(_flatten(src), src.menu)


def ingredient_demand(spark: SparkSession, root: str) -> DataFrame:
    """Monthly portions of every ingredient per truck city."""
    src = Sources(spark, root)
    return planning.ingredient_demand(_sales_lines(src), src.menu)


def member_item_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Menu items to suggest to each loyalty member."""
    src = Sources(spark, root)
    return suggestions.member_item_suggestions(
        src.order_header, src.order_detail, src.customer_loyalty, src.menu
    )
