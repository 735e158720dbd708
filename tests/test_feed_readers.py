"""Readers of the orders feed, rows without a date, and side tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadside.operators import quality
from roadside.plans import jobs, runs
from roadside.plans.lake import Lake
from roadside.sources import loading
from roadside.sources.raw import Sources


def _images(rows):
    return rows.drop("reader", "read_number")


def test_each_reader_sees_every_image_once(spark, data_root):
    read = runs.orders_changes_by_reader(spark, f"{data_root}/sf0.001")
    every, end, late = (_images(read.where(F.col("reader") == r)) for r in ("every_run", "at_end", "joined_late"))
    assert every.count() > late.count() > 0
    assert every.exceptAll(end).isEmpty() and end.exceptAll(every).isEmpty()
    later = end.where("_batch_id > 1")
    assert later.exceptAll(late).isEmpty() and late.exceptAll(later).isEmpty()


def test_stopped_read_is_repeated(spark, data_root, monkeypatch):
    lake = Lake.fresh(spark, "reader-stop")
    loading.load_raw_tables(lake, f"{data_root}/sf0.001")
    jobs.add_orders_reader(lake, "reader")
    jobs.orders_update(lake)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "commit", stopped)
        with pytest.raises(RuntimeError):
            jobs.read_orders_changes(lake, "reader")
    assert jobs.read_orders_changes(lake, "reader") == 1
    assert jobs.orders_changes_read(lake).count() == jobs.orders_changes_table(lake).count()
    assert jobs.read_orders_changes(lake, "reader") == 2
    assert jobs.orders_changes_read(lake).count() == jobs.orders_changes_table(lake).count()


def test_orders_without_a_date_reach_the_metrics(spark, data_root):
    """Order times are removed from one truck's orders for the test."""
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "undated")
    src = Sources(spark, root)
    truck = src.order_header.groupBy("truck_id").count().orderBy(F.desc("count")).first()["truck_id"]
    undated = F.when(~F.col("truck_id").eqNullSafe(truck), F.col("order_ts"))
    frames = {
        "order_header": src.order_header.withColumn("order_ts", undated).withColumn(loading.FILE_COL, F.lit("h")),
        "order_detail": src.order_detail.withColumn(loading.FILE_COL, F.lit("d")),
    }
    loading.load_tables(lake, root, [(t, None) for t in jobs.BACKFILL_DIMENSIONS], job="dimensions")
    loading.load_tables(lake, root, [(t, None) for t in frames], job="orders", frames=frames)
    jobs.orders_update(lake)
    jobs.daily_city_metrics_update(lake, root)
    orders = jobs.orders_table(lake)
    assert orders.where("order_ts IS NULL").count() > 0
    total = orders.agg(F.sum("price")).first()[0]
    assert jobs.metrics_table(lake).agg(F.sum("daily_sales")).first()[0] == total
    jobs.refresh_metrics_for_dates(lake, root, [dt.date(2023, 1, 1)])
    assert jobs.metrics_table(lake).agg(F.sum("daily_sales")).first()[0] == total


def test_saved_table_is_replaced_as_a_whole(spark):
    lake = Lake.fresh(spark, "saved")
    assert lake.save("harmonized", "numbers", spark.range(3)).count() == 3
    assert lake.save("harmonized", "numbers", spark.range(5)).count() == 5


def test_quarantined_lines_are_a_table(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    saved = {}
    save = Lake.save

    def remember(self, layer, table, df):
        saved[table] = save(self, layer, table, df)
        return saved[table]

    monkeypatch.setattr(Lake, "save", remember)
    lines = runs.unmatched_order_lines(spark, root)
    parsed = runs.parse_order_text_fields(spark, root)
    runs.dedupe_order_lines(spark, root)
    assert saved["unmatched_order_lines"].count() == lines.count() > 0
    assert saved["order_headers_bad_fields"].count() == parsed.where("bad_fields IS NOT NULL").count() > 0
    headers = quality.dedupe_rows(Sources(spark, root).order_header)
    assert saved["order_headers_distinct"].exceptAll(headers).isEmpty()
    assert saved["order_headers_distinct"].count() == headers.count()
