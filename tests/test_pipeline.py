"""The stateful jobs: loads, change feeds, upserts and refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadside.operators.pos import pos_preview
from roadside.plans import jobs, reports, runs
from roadside.plans.lake import Lake
from roadside.plans.upsert import DuplicateSourceKeyError, plan_upsert
from roadside.sources import loading
from roadside.sources.raw import read_source


def _same_bag(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_chain_equals_one_shot(spark, data_root):
    root = f"{data_root}/odd"
    lake = Lake.fresh(spark, "test-chain")
    final = jobs.incremental_refresh(lake, root, as_of="2024-01-01 00:00:00")
    _same_bag(final, reports.daily_city_metrics(spark, root))
    orders = jobs.orders_table(lake)
    assert orders.count() == orders.select("order_detail_id").distinct().count()
    _same_bag(
        orders.drop("meta_updated_at"),
        reports.pos_flattened(spark, root).distinct(),
    )
    again = loading.load_raw_tables(lake, root).collect()
    assert len(again) == 8 and all(r["rows_loaded"] == 0 for r in again)
    status = jobs.refresh_if_changed(lake, "orders_update", root).first()
    assert (status["has_data"], status["ran"], status["rows_pending"]) == (False, False, 0)
    # The last INSERT image of each line equals its orders row.
    images = jobs.orders_changes_table(lake).where(F.col("_action") == "INSERT")
    latest = images.groupBy("order_detail_id").agg(F.max("_batch_id").alias("_batch_id"))
    _same_bag(images.join(latest, ["order_detail_id", "_batch_id"]).drop(
        "_action", "_is_update", "_batch_id").select(*orders.columns), orders)


def _split_load(lake, root, step, header_filter, detail_filter):
    frames = {
        "order_header": read_source(lake.spark, root, "order_header").where(header_filter),
        "order_detail": read_source(lake.spark, root, "order_detail").where(detail_filter),
    }
    frames = {t: df.withColumn(loading.FILE_COL, F.lit(f"{root}/{t}#part{step}"))
              for t, df in frames.items()}
    return loading.load_tables(
        lake, root, [("order_header", None), ("order_detail", None)], frames=frames
    )


def test_late_headers_and_split_days_converge(spark, data_root):
    """Lines arrive before their headers and city-days straddle batches."""
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-split")
    dims = [n for n, _, yearly in loading.RAW_TABLES if not yearly]
    loading.load_tables(lake, root, [(n, None) for n in dims])
    first_headers = F.col("order_id") % 2 == 0
    first_lines = F.col("line_number") == 1
    _split_load(lake, root, 1, first_headers, first_lines)
    jobs.orders_update(lake, "2024-01-01 00:00:00")
    jobs.daily_city_metrics_update(lake, root, "2024-01-01 00:00:00")
    _split_load(lake, root, 2, ~first_headers, ~first_lines)
    feed_rows, _ = jobs.view_feed(lake).pending()
    jobs.orders_update(lake, "2024-01-02 00:00:00")
    jobs.daily_city_metrics_update(lake, root, "2024-01-02 00:00:00")
    _same_bag(jobs.metrics_table(lake).drop("meta_updated_at"),
              reports.daily_city_metrics(spark, root))
    # The second batch holds old lines whose header arrived now.
    assert feed_rows.where(first_lines & ~first_headers).count() > 0
    stamps = {r[0] for r in jobs.metrics_table(lake).select("meta_updated_at").distinct().collect()}
    assert stamps <= {dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)}


def test_retry_after_failed_publish_applies_batch_once(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-retry")
    loading.load_raw_tables(lake, root)
    original = Lake.publish
    calls = {"n": 0}

    def failing(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost")  # made up for the test
        return original(self, *args, **kwargs)

    monkeypatch.setattr(Lake, "publish", failing)
    with pytest.raises(RuntimeError):
        jobs.orders_update(lake, "2024-01-01 00:00:00")
    monkeypatch.setattr(Lake, "publish", original)
    retry = Lake(spark, lake.root, lake.suffix)
    jobs.orders_update(retry, "2024-01-01 00:00:00")
    images = jobs.orders_changes_table(retry)
    assert images.where(F.col("_is_update")).count() == 0
    assert images.count() == jobs.orders_table(retry).count()
    assert "No changes" in jobs.orders_update(retry)


def _target(spark, rows):
    return spark.createDataFrame(
        rows, "k bigint, v string, meta_updated_at timestamp_ntz, m date"
    )


def test_upsert_semantics(spark):
    t0 = dt.datetime(2024, 1, 1)
    target = _target(spark, [
        (1, "a", t0, dt.date(2024, 1, 1)),
        (2, "b", t0, dt.date(2024, 2, 1)),
        (None, "n", t0, dt.date(2024, 2, 1)),
    ])
    source = spark.createDataFrame(
        [(1, "a2", dt.date(2024, 3, 1)), (3, "c", dt.date(2024, 3, 1)),
         (None, "n2", dt.date(2024, 3, 1)), (3, "c", dt.date(2024, 3, 1))],
        "k bigint, v string, m date",
    )
    plan = plan_upsert(target, source, ["k"], "m", "meta_updated_at", dt.datetime(2024, 5, 1), 7)
    merged = {(r["k"], r["v"], r["m"]) for r in plan["merged"].collect()}
    # Row 1 moved from January to March; its old partition is touched.
    assert dt.date(2024, 1, 1) in plan["touched"]
    assert merged == {(1, "a2", dt.date(2024, 3, 1)), (3, "c", dt.date(2024, 3, 1)),
                      (None, "n2", dt.date(2024, 3, 1))}
    images = {(r["k"], r["v"], r["_action"], r["_is_update"]) for r in plan["images"].collect()}
    assert images == {(1, "a", "DELETE", True), (1, "a2", "INSERT", True),
                      (3, "c", "INSERT", False), (None, "n2", "INSERT", False)}
    plan["old"].unpersist()


def test_upsert_rejects_different_rows_with_one_key(spark):
    target = _target(spark, [])
    source = spark.createDataFrame(
        [(1, "x", dt.date(2024, 1, 1)), (1, "y", dt.date(2024, 1, 1))], "k bigint, v string, m date"
    )
    with pytest.raises(DuplicateSourceKeyError):
        plan_upsert(target, source, ["k"], "m", "meta_updated_at", dt.datetime(2024, 1, 1), 1)


def test_copy_by_name_binds_exact_names(spark):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("a bigint, B string, c int")
    df = spark.createDataFrame([("7", "x", 1.0, "extra")], "c string, b string, A double, z string")
    out = loading.align_by_name(df, schema).first()
    assert (out["a"], out["B"], out["c"]) == (None, None, 7)


def test_refresh_metrics_for_dates_updates_in_place(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-dates")
    loading.load_raw_tables(lake, root)
    jobs.orders_update(lake)
    jobs.daily_city_metrics_update(lake, root, as_of="2024-01-01 00:00:00")
    before = jobs.metrics_table(lake)
    day = before.orderBy("date").first()["date"]
    n_before = before.count()
    jobs.refresh_metrics_for_dates(lake, root, [day], as_of="2024-02-01 00:00:00")
    after = jobs.metrics_table(lake)
    assert after.count() == n_before
    stamped = after.where(F.col("meta_updated_at") == dt.datetime(2024, 2, 1))
    assert {r["date"] for r in stamped.select("date").distinct().collect()} == {day}
    _same_bag(after.drop("meta_updated_at"), before.drop("meta_updated_at"))


def test_persistent_view_equals_flattened_view(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-view")
    loading.load_raw_tables(lake, root)
    name = jobs.create_pos_view(lake)
    initial = reports.pos_flattened(spark, root).where(F.year("order_ts") > 0)
    expected = jobs.view_feed(lake).pending()[0].drop("_action", "_is_update", "_batch_id")
    _same_bag(spark.table(name), expected)
    assert initial.count() >= expected.count()


def test_guarded_refresh_changes_nothing_without_data(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-guard")
    loading.load_raw_tables(lake, root)
    first = jobs.refresh_if_changed(lake, "orders_update", root).first()
    assert first["has_data"] and first["ran"] and first["rows_pending"] > 0
    commits = len(lake.log_records(jobs.ORDERS_LOG))
    second = jobs.refresh_if_changed(lake, "orders_update", root).first()
    assert (second["has_data"], second["ran"], second["rows_pending"]) == (False, False, 0)
    assert len(lake.log_records(jobs.ORDERS_LOG)) == commits
    empty = Lake.fresh(spark, "test-guard-empty")
    status = jobs.refresh_if_changed(empty, "orders_update", root).first()
    assert not status["has_data"] and not empty.exists("harmonized", "orders")


def test_preview_fill_counts_and_change_dates(spark, data_root):
    root = f"{data_root}/sf0.001"
    lines = reports.pos_flattened(spark, root)
    preview = pos_preview(lines, 7)
    assert preview.count() == 7 and preview.exceptAll(lines).isEmpty()
    dates = runs.distinct_change_dates(spark, root)
    early = lines.join(read_source(spark, root, "order_detail").where("year <= 2023"), "order_detail_id", "left_semi")
    early = early.join(read_source(spark, root, "order_header").where("year <= 2023"), "order_id", "left_semi")
    assert sorted(r[0] for r in dates.collect()) == sorted(
        r[0] for r in early.select("order_ts_date").distinct().collect()
    )
    trucks = read_source(spark, root, "truck")
    rows = runs.validate_raw_tables(spark, root).where("table_name = 'truck'").collect()
    assert {r["column_name"]: r["data_type"] for r in rows} == dict(trucks.dtypes)
    for row in rows:
        filled = trucks.where(trucks[row["column_name"]].isNotNull()).count()
        assert (row["non_null_rows"], row["row_count"]) == (filled, trucks.count())
