"""Corrected deliveries and revised weather, carried into orders and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadside.operators import metrics
from roadside.operators.pos import flatten_orders
from roadside.plans import jobs
from roadside.plans.changes import VIEW_INPUTS
from roadside.plans.lake import Lake
from roadside.sources import loading
from roadside.sources.raw import read_source, source_path

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def _refresh(lake, root, as_of):
    jobs.orders_update(lake, as_of)
    jobs.daily_city_metrics_update(lake, root, as_of)


def _refreshed_lake(spark, root, label):
    lake = Lake.fresh(spark, label)
    loading.load_raw_tables(lake, root)
    _refresh(lake, root, FIRST)
    return lake


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _check(lake, spark, root, corrected):
    """Orders and metrics equal those computed from the corrected tables."""
    frames = {t: corrected[t] if t in corrected else loading.raw_rows(lake, t) for t in VIEW_INPUTS}
    lines = flatten_orders(*[frames[t] for t in VIEW_INPUTS]).distinct()
    assert _same(jobs.orders_table(lake).drop(jobs.STAMP), lines)
    readings = metrics.city_weather_readings(
        *(read_source(spark, root, t) for t in ("history_day", "postal_codes", "country"))
    )
    want = metrics.daily_city_metrics(metrics.daily_sales(lines), metrics.daily_weather(readings))
    assert _same(jobs.metrics_table(lake).drop(jobs.STAMP), want)


def test_corrected_year_after_stops(spark, data_root, tmp_path, stop_at):
    root, again = f"{data_root}/sf0.001", str(tmp_path / "again")
    lake = _refreshed_lake(spark, root, "test-year")
    old = read_source(spark, root, "order_detail")
    # Made up for the test: prices doubled, lines left out, and a copy less of others.
    fixed = (
        old.where("year = 2023 AND order_detail_id % 10 <> 3")
        .withColumn("price", F.when(F.col("order_detail_id") % 10 == 5, F.col("price") * 2)
                    .otherwise(F.col("price")).cast(old.schema["price"].dataType))
        .distinct()
    )
    fixed.write.parquet(source_path(again, "order_detail"))
    for log in (loading.LOAD_LOG, jobs.ORDERS_LOG, jobs.METRICS_LOG):
        stop_at(log)
        with pytest.raises(RuntimeError):
            loading.replace_delivery_year(lake, again, "order_detail", 2023)
            _refresh(lake, root, SECOND)
    loading.replace_delivery_year(lake, again, "order_detail", 2023)
    _refresh(lake, root, SECOND)
    kept = old.where(F.col("year").isin(2021, 2022))
    _check(lake, spark, root, {"order_detail": kept.unionByName(spark.read.parquet(source_path(again, "order_detail")))})
    changed = jobs.orders_table(lake).where(F.col(jobs.STAMP) == SECOND)
    assert {r[0] % 10 for r in changed.select("order_detail_id").collect()} == {5}
    images = jobs.orders_changes_table(lake).where("_batch_id = 2").groupBy("_action", "_is_update")
    counts = {(r[0], r[1]): r[2] for r in images.count().collect()}
    assert set(counts) == {("DELETE", False), ("DELETE", True), ("INSERT", True)}
    loading.replace_delivery_year(lake, again, "order_detail", 2023)
    assert jobs.orders_update(lake).startswith("No changes")


def test_corrected_dimensions_and_a_later_year(spark, data_root, tmp_path):
    root, corrected = f"{data_root}/sf0.001", str(tmp_path / "corrected")
    lake = _refreshed_lake(spark, root, "test-dimensions")
    menu = read_source(spark, root, "menu").withColumn("menu_item_name", F.upper("menu_item_name"))
    menu.where("menu_item_id % 7 <> 0").write.parquet(source_path(corrected, "menu"))
    truck = read_source(spark, root, "truck")
    truck.withColumn("primary_city", F.lit("Elsewhere")).write.parquet(source_path(corrected, "truck"))
    loading.replace_dimensions(lake, corrected, ["menu", "truck"])
    _refresh(lake, root, SECOND)
    loading.load_next_year(lake, root, 2024)
    _refresh(lake, root, SECOND)
    _check(lake, spark, root, {})
    assert loading.raw_rows(lake, "truck").count() == truck.count()
    view = spark.table(jobs.create_pos_view(lake))
    assert _same(jobs.orders_table(lake).drop(jobs.STAMP), view.distinct())
    with pytest.raises(ValueError):
        loading.replace_dimensions(lake, corrected, ["order_detail"])


def test_revised_weather(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = _refreshed_lake(spark, root, "test-weather")
    history = read_source(spark, root, "history_day")
    stored = jobs.metrics_table(lake).where("max_wind_speed_100m_mph IS NOT NULL").orderBy("date", "city_name").first()
    reading = history.where((F.col("date_valid_std") == stored["date"]) & (F.col("city_name") == stored["city_name"]))
    # Made up for the test: two revisions of one reading, the first one void.
    revisions = reading.limit(1).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("revision_id"), "*").withColumn(
        "max_wind_speed_100m_mph", (F.col("revision_id") * 400).cast(history.schema["max_wind_speed_100m_mph"].dataType)
    )
    changed = jobs.late_weather_refresh(lake, root, revisions, SECOND).collect()
    assert [(r["date"], r["city_name"], r["max_wind_speed_100m_mph"]) for r in changed] == [
        (stored["date"], stored["city_name"], 800)
    ]
    assert changed[0]["daily_sales"] == stored["daily_sales"]
    assert jobs.metrics_table(lake).where(F.col(jobs.STAMP) == SECOND).count() == 1
    assert jobs.late_weather_refresh(lake, root, revisions).count() == 0
    before = jobs.metrics_table(lake).drop(jobs.STAMP).collect()
    jobs.refresh_metrics_for_dates(lake, root, [stored["date"]])
    assert sorted(before, key=str) == sorted(jobs.metrics_table(lake).drop(jobs.STAMP).collect(), key=str)


def test_undone_year_and_net_changes(spark, data_root, stop_at):
    """A year is taken back and loaded again; a reader that missed it all gets
    the changes from the table it knows to the present one."""
    root = f"{data_root}/sf0.001"
    lake = _refreshed_lake(spark, root, "test-undo")
    for reader in ("folded", "other"):
        jobs.add_orders_reader(lake, reader)
    known = spark.createDataFrame(jobs.orders_table(lake).collect(), jobs.orders_table(lake).schema)
    loading.load_next_year(lake, root, 2024)
    _refresh(lake, root, SECOND)
    full = jobs.orders_table(lake).drop(jobs.STAMP).collect()
    stop_at(jobs.ORDERS_LOG)
    with pytest.raises(RuntimeError):
        loading.undo_delivery_year(lake, 2024)
        _refresh(lake, root, SECOND)
    loading.undo_delivery_year(lake, 2024)
    _refresh(lake, root, SECOND)
    _check(lake, spark, root, {t: read_source(spark, root, t).where("year < 2024") for t in ("order_detail", "order_header")})
    assert _same(jobs.orders_table(lake), known)
    jobs.read_orders_changes(lake, "folded", net=True)
    assert jobs.orders_changes_read(lake, net=True).count() == 0

    loading.load_next_year(lake, root, 2024)
    _refresh(lake, root, SECOND)
    assert sorted(jobs.orders_table(lake).drop(jobs.STAMP).collect(), key=str) == sorted(full, key=str)
    loading.undo_delivery_year(lake, 2021)
    _refresh(lake, root, SECOND)
    assert jobs.read_orders_changes(lake, "other", net=True) == 1
    net = jobs.orders_changes_read(lake, net=True).where("reader = 'other'")
    assert net.groupBy("order_detail_id", "_action").count().where("count > 1").isEmpty()
    columns = known.columns
    applied = known.exceptAll(net.where("_action = 'DELETE'").select(*columns))
    assert _same(applied.unionAll(net.where("_action = 'INSERT'").select(*columns)), jobs.orders_table(lake))
