"""Replays of the pipeline on a fresh lake, one per stateful job.

Each function takes a session and a source root, builds a new lake below the
session's checkpoint folder, runs the pipeline up to the point the job is
about, and returns that job's result as a DataFrame.  They are how the jobs
are exercised end to end against a given set of deliveries: the same inputs
always replay to the same lake state (apart from stamps).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.operators import metrics, quality
from roadside.plans import jobs, reports
from roadside.plans.lake import Lake
from roadside.sources import loading
from roadside.sources.raw import Sources

NEXT_YEAR = 2024
REFRESH_DATES = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(31)]


def _later_years(spark: SparkSession, root: str) -> list[int]:
    return loading.delivery_years(spark, root)


def _chain(lake: Lake, root: str, metrics_too: bool) -> None:
    """Initial load, then every later year, running the refresh jobs after each."""
    loading.load_raw_tables(lake, root)
    jobs.orders_update(lake)
    if metrics_too:
        jobs.daily_city_metrics_update(lake, root)
    for year in _later_years(lake.spark, root):
        loading.load_next_year(lake, root, year)
        jobs.orders_update(lake)
        if metrics_too:
            jobs.daily_city_metrics_update(lake, root)


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended per raw table by the initial load."""
    lake = Lake.fresh(spark, "load")
    return loading.load_raw_tables(lake, root)


def validate_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and fill counts of the raw tables after the initial load."""
    lake = Lake.fresh(spark, "validate")
    loading.load_raw_tables(lake, root)
    return loading.validate_raw_tables(lake)


def load_next_year(spark: SparkSession, root: str, year: int = NEXT_YEAR) -> DataFrame:
    """Rows appended by loading one more delivery year after the initial load."""
    lake = Lake.fresh(spark, "next-year")
    loading.load_raw_tables(lake, root)
    return loading.load_next_year(lake, root, year)


def pos_flattened_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of the view's change feed, consumed after the initial
    load and after each later year's load."""
    lake = Lake.fresh(spark, "view-feed")
    loading.load_raw_tables(lake, root)
    jobs.archive_view_changes(lake)
    for year in _later_years(spark, root):
        loading.load_next_year(lake, root, year)
        jobs.archive_view_changes(lake)
    return jobs.view_changes_table(lake)


def create_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """The orders table right after it is created (empty)."""
    lake = Lake.fresh(spark, "orders-create")
    loading.load_raw_tables(lake, root)
    jobs.create_orders_table(lake)
    jobs.create_orders_table(lake)
    return jobs.orders_table(lake)


def orders_update(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after the orders refresh ran after every load."""
    lake = Lake.fresh(spark, "orders")
    _chain(lake, root, metrics_too=False)
    return jobs.orders_table(lake)


def orders_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change image the orders refreshes wrote."""
    lake = Lake.fresh(spark, "orders-feed")
    _chain(lake, root, metrics_too=False)
    return jobs.orders_changes_table(lake)


def orders_changes_by_reader(spark: SparkSession, root: str) -> DataFrame:
    """What three readers of the orders feed receive: one reads after every
    refresh, one only at the end, and one joins after the first refresh."""
    lake = Lake.fresh(spark, "readers")
    loading.load_raw_tables(lake, root)
    jobs.add_orders_reader(lake, "every_run")
    jobs.add_orders_reader(lake, "at_end")
    jobs.orders_update(lake)
    jobs.read_orders_changes(lake, "every_run")
    jobs.add_orders_reader(lake, "joined_late")
    for year in _later_years(spark, root):
        loading.load_next_year(lake, root, year)
        jobs.orders_update(lake)
        jobs.read_orders_changes(lake, "every_run")
    jobs.read_orders_changes(lake, "at_end")
    jobs.read_orders_changes(lake, "joined_late")
    return jobs.orders_changes_read(lake)


def unmatched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines the flattened view drops, with the reason, as written to
    their quarantine table."""
    lake = Lake.fresh(spark, "unmatched")
    return lake.save("harmonized", "unmatched_order_lines", reports.unmatched_order_lines(spark, root))


def parse_order_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed header text fields; rows with a field that does not parse are also
    written to ``harmonized.order_headers_bad_fields``."""
    parsed = reports.parse_order_text_fields(spark, root)
    lake = Lake.fresh(spark, "bad-fields")
    lake.save("harmonized", "order_headers_bad_fields", parsed.where("bad_fields IS NOT NULL"))
    return parsed


def dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their number of deliveries; headers, reduced
    the same way, are written to ``harmonized.order_headers_distinct``."""
    lake = Lake.fresh(spark, "distinct")
    lake.save("harmonized", "order_headers_distinct", quality.dedupe_rows(Sources(spark, root).order_header))
    return reports.dedupe_order_lines(spark, root)


def daily_city_metrics_update(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after both refreshes ran after every load."""
    lake = Lake.fresh(spark, "metrics")
    _chain(lake, root, metrics_too=True)
    return jobs.metrics_table(lake)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table at the end of the whole chain."""
    return jobs.incremental_refresh(Lake.fresh(spark, "chain"), root)


def refresh_if_changed(spark: SparkSession, root: str) -> DataFrame:
    """The guarded orders refresh right after the initial load."""
    lake = Lake.fresh(spark, "guard")
    loading.load_raw_tables(lake, root)
    return jobs.refresh_if_changed(lake, "orders_update", root)


def backfill_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after replaying orders month by month."""
    return jobs.backfill_by_month(Lake.fresh(spark, "backfill"), root)


def refresh_metrics_for_dates(spark: SparkSession, root: str,
                              dates: list[dt.date] = REFRESH_DATES) -> DataFrame:
    """Stored metrics of ``dates`` (January 2024 by default) after
    recomputing them in place at the end of the chain."""
    lake = Lake.fresh(spark, "dates")
    _chain(lake, root, metrics_too=True)
    jobs.refresh_metrics_for_dates(lake, root, dates)
    return jobs.metrics_table(lake).where(F.col("date").isin(dates)).drop(jobs.STAMP)


def undo_delivery_year(spark: SparkSession, root: str, year: int = NEXT_YEAR) -> DataFrame:
    """The metrics table after the whole chain ran and a delivery year was
    taken back."""
    lake = Lake.fresh(spark, "undo")
    jobs.incremental_refresh(lake, root)
    loading.undo_delivery_year(lake, year)
    jobs.orders_update(lake)
    jobs.daily_city_metrics_update(lake, root)
    return jobs.metrics_table(lake).drop(jobs.STAMP)


def late_weather_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored city-days that change when revised weather arrives after the
    whole chain ran, with their new values."""
    lake = Lake.fresh(spark, "late-weather")
    jobs.incremental_refresh(lake, root)
    return jobs.late_weather_refresh(lake, root, Sources(spark, root).history_day_revisions)


def count_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows of the view's change feed after the initial load."""
    lake = Lake.fresh(spark, "pending")
    loading.load_raw_tables(lake, root)
    feed = jobs.view_feed(lake)
    rows, _ = feed.pending()
    count = rows.agg(F.count(F.lit(1)).alias("pending_rows")) if rows is not None else None
    if count is None:
        return spark.createDataFrame([(0,)], "pending_rows bigint")
    return count


def _after_first_orders_update(spark: SparkSession, root: str, label: str) -> Lake:
    lake = Lake.fresh(spark, label)
    loading.load_raw_tables(lake, root)
    jobs.orders_update(lake)
    return lake


def distinct_change_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order dates among the orders feed's pending images."""
    lake = _after_first_orders_update(spark, root, "dates-feed")
    images, _ = jobs.orders_feed(lake).pending()
    return images.select(F.col("order_ts_date").alias("date")).distinct()


def weather_for_changed_dates(spark: SparkSession, root: str) -> DataFrame:
    """City weather readings on the dates of the pending orders changes."""
    lake = _after_first_orders_update(spark, root, "weather-feed")
    images, _ = jobs.orders_feed(lake).pending()
    readings = jobs._readings(lake, root)
    return metrics.readings_for_dates(readings, images, "order_ts_date")


def table_exists(spark: SparkSession, root: str, database: str = "harmonized",
                 table: str = "orders") -> DataFrame:
    """Whether ``database.table`` exists once the orders job has bootstrapped it."""
    lake = Lake.fresh(spark, "exists")
    loading.load_raw_tables(lake, root)
    jobs.create_orders_table(lake)
    found = lake.exists(database.lower(), table)
    return spark.createDataFrame(
        [(database, table, found)], "database_name string, table_name string, table_exists boolean"
    )
