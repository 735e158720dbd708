"""Loads and refreshes that stop half-way, and rows at the edges of the data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadside.functions.text import statement_fingerprint, timestamp_literal
from roadside.operators.modeling import sales_weather_regression
from roadside.plans import jobs
from roadside.plans.lake import Lake
from roadside.sources import loading
from roadside.sources.raw import read_source
from roadside.streaming import refresh


def test_stopped_load_leaves_no_rows(spark, data_root, stop_at):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-stopped-load")
    stop_at(loading.LOAD_LOG)
    with pytest.raises(RuntimeError):
        loading.load_tables(lake, root, [("truck", None)])
    loading.load_tables(lake, root, [("menu", None)])
    assert loading.raw_rows(lake, "truck").count() == 0
    assert spark.sql(loading.committed_rows_sql(lake, "truck")).count() == 0
    loading.load_tables(lake, root, [("truck", None)])
    trucks = read_source(spark, root, "truck").count()
    assert loading.raw_rows(lake, "truck").count() == trucks
    assert spark.sql(loading.committed_rows_sql(lake, "truck")).count() == trucks


def test_streaming_aggregate_catches_up_after_a_stop(spark, data_root, stop_at):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-stopped-aggregate")
    loading.load_raw_tables(lake, root)
    consume = refresh.lines_consumer(daily=True)
    stop_at(refresh.DAILY_LOG)
    with pytest.raises(RuntimeError):
        consume(lake)
    consume(lake)
    sales = refresh.daily_city_sales_table(lake).agg(F.sum("daily_sales")).first()[0]
    assert sales == jobs.pos_lines_table(lake).agg(F.sum("price")).first()[0] > 0


def test_every_delivery_year_is_loaded(spark, data_root, tmp_path):
    """Also one before the initial years, and rows without a year."""
    source = f"{data_root}/sf0.001"
    for table in ("order_header", "order_detail"):
        rows = read_source(spark, source, table)
        moved = F.when(F.col("year") == 2024, 2019).when(F.col("year") == 2025, None).otherwise(F.col("year"))
        rows.withColumn("year", moved.cast("int")).write.parquet(f"{tmp_path}/{table}.parquet")
    years = loading.delivery_years(spark, str(tmp_path))
    assert years[0] == 2019 and years[-1] is None
    lake = Lake.fresh(spark, "test-years")
    loading.load_tables(lake, str(tmp_path), [(t, loading.INITIAL_YEARS) for t in ("order_header", "order_detail")])
    for year in years:
        loading.load_next_year(lake, str(tmp_path), year)
    for table in ("order_header", "order_detail"):
        assert loading.raw_rows(lake, table).count() == read_source(spark, source, table).count()


def test_timestamp_literal_ignores_time_zones(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamp = dt.datetime(2024, 7, 1, 18, 32)
        literals = spark.range(1).select(timestamp_literal(stamp).cast("string"), timestamp_literal("2024-07-01 18:32:00").cast("string"))
        assert set(literals.first()) == {"2024-07-01 18:32:00"}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_fingerprint_of_a_long_quoted_text(spark):
    text = "select 'it''s " + "x" * 300_000 + "' , 'b', 12"
    df = spark.createDataFrame([(text,)], "q string")
    assert df.select(statement_fingerprint("q")).first()[0] == "SELECT ? , ?, ?"


def test_fit_with_one_varying_regressor(spark):
    """Rain never varies, so coefficients are open but the fit's quality is not."""
    days = spark.range(60).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("date"),
        F.lit("A").alias("city_name"), F.lit("B").alias("country_desc"),
        (F.col("id") % 7 * 10 + F.col("id") % 2 * 40).cast("decimal(38,4)").alias("daily_sales"),
        (F.col("id") % 7).cast("decimal(38,2)").alias("avg_temperature_fahrenheit"),
        (F.col("id") % 7).cast("decimal(38,2)").alias("avg_temperature_celsius"),
        F.lit(0).cast("decimal(38,2)").alias("avg_precipitation_inches"),
        F.lit(0).cast("decimal(38,2)").alias("avg_precipitation_millimeters"),
        F.lit(0).cast("decimal(38,2)").alias("max_wind_speed_100m_mph"),
    )
    row = sales_weather_regression(days).first()
    assert row["b_temp"] is None and 0.3 < row["r2"] < 0.8
