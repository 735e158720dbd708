"""Refreshes and reports keep their tasks small and their steps few when tables grow."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from roadside import session
from roadside.operators import pos
from roadside.plans import changes, jobs, reports, upsert
from roadside.plans.lake import Lake
from roadside.plans.upsert import plan_upsert
from roadside.sources import loading
from roadside.sources.raw import Sources


def _same_bag(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_more_order_lines_get_more_tasks(spark, monkeypatch):
    lines = spark.range(300).select((F.col("id") % 100).alias("order_id"), F.col("id").alias("order_detail_id"))
    headers = spark.range(100).select(F.col("id").alias("order_id"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(pos, "SMALL_ORDERS", 50)
    distinct, orders = pos.distinct_orders(lines.unionAll(lines), headers.unionAll(headers))
    assert distinct.rdd.getNumPartitions() == orders.rdd.getNumPartitions() == 60
    assert distinct.join(orders, "order_id").count() == 300


def test_task_sizes_are_put_back(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    with pytest.raises(RuntimeError), session.tasks_sized_for(spark, 995):
        assert spark.conf.get(names[0]) == "100"
        raise RuntimeError
    assert [spark.conf.get(name) for name in names] == before


@pytest.mark.parametrize("small_load", [0, 10**9])
def test_large_and_small_loads_refresh_alike(spark, data_root, monkeypatch, small_load):
    monkeypatch.setattr(changes, "SMALL_LOAD", small_load)
    root = f"{data_root}/odd"
    lake = Lake.fresh(spark, "test-load-size")
    final = jobs.incremental_refresh(lake, root)
    _same_bag(final, reports.daily_city_metrics(spark, root))
    _same_bag(jobs.orders_table(lake).drop("meta_updated_at"), reports.pos_flattened(spark, root).distinct())


def test_new_rows_leave_stored_ones_in_place(spark):
    day, stamp = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = spark.createDataFrame([(1, stamp, day)], "k int, stamp timestamp_ntz, m date")
    new = spark.createDataFrame([(2, day), (None, day)], "k int, m date")
    plan = plan_upsert(target, new, ["k"], "m", "stamp", stamp, 1)
    assert not plan["replaces"] and plan["merged"].count() == 3
    for part in ("merged", "images"):
        assert "Join" not in plan[part]._jdf.queryExecution().optimizedPlan().toString()
    again = plan_upsert(target, new.replace(2, 1), ["k"], "m", "stamp", stamp, 1)
    assert again["replaces"] and again["merged"].count() == 2


def test_replaced_rows_are_found_by_key_alone(spark):
    """Stored rows are wide: shuffling them to find replaced ones costs more than
    the rest of a refresh."""
    day, stamp = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = spark.createDataFrame([(1, "a", stamp, day), (2, "b", stamp, day)], "k int, v string, stamp timestamp_ntz, m date")
    new = spark.createDataFrame([(2, "c", day), (3, "d", day)], "k int, v string, m date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_upsert(target, new, ["k"], "m", "stamp", stamp, 1, source_is_distinct=True)
        assert plan["old"].columns == ["k", "m"]
        assert re.search(r"BroadcastHashJoin .*LeftOuter", _plan(plan["merged"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {(r["k"], r["v"]) for r in plan["merged"].collect()} == {(1, "a"), (2, "c"), (3, "d")}


@pytest.mark.parametrize("most", [0, 10**6])
def test_many_and_few_replaced_rows_merge_alike(spark, monkeypatch, most):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_ROWS", most)
    days, stamp = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)], dt.datetime(2024, 1, 2)
    old = [(1, "a", stamp, days[0]), (2, "b", stamp, days[0]), (None, "n", stamp, days[0]), (4, "x", stamp, days[1])]
    target = spark.createDataFrame(old, "k int, v string, stamp timestamp_ntz, m date")
    new = spark.createDataFrame([(2, "c", days[1]), (None, "o", days[0])], "k int, v string, m date")
    gone = spark.createDataFrame([(1,)], "k int")
    plan = plan_upsert(target, new, ["k"], "m", "stamp", stamp, 1, withdrawn=gone)
    assert plan["in_place"] == (most > 0)
    merged = {(r["k"], r["v"], r["m"]) for r in plan["merged"].collect()}
    assert merged == {(2, "c", days[1]), (None, "n", days[0]), (None, "o", days[0]), (4, "x", days[1])}
    images = {(r["k"], r["v"], r["_action"], r["_is_update"]) for r in plan["images"].collect()}
    assert images == {
        (2, "c", "INSERT", True), (None, "o", "INSERT", False), (2, "b", "DELETE", True), (1, "a", "DELETE", False),
    }


def test_few_new_orders_shuffle_only_their_rows(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-few-orders")
    loading.load_raw_tables(lake, root)
    loading.load_next_year(lake, root, 2024)
    few, many = (changes._new_orders(lake, 1, 2, few) for few in (True, False))
    assert _plan(few).count("LeftSemi") == 2 and "LeftSemi" not in _plan(many)
    _same_bag(few, many)


def test_loads_note_their_order_ids(spark, data_root):
    """Refreshes then need no job to find which orders a load can concern."""
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-order-ids")
    for year in (2023, 2024):
        loading.load_tables(lake, root, [("order_header", [year])])
    for after in (0, 1):
        new = loading.raw_table(lake, "order_header", 2, after)
        ends = tuple(new.agg(F.min("order_id"), F.max("order_id")).first())
        assert loading.loaded_order_ids(lake, "order_header", after, 2) == ends


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_partition_is_written_as_it_comes(spark, data_root):
    """Sorting rows by a partition that they all share takes memory for nothing."""
    lake = Lake.fresh(spark, "test-stage-one")
    rows = spark.range(1000).select((-F.col("id")).alias("id"), F.lit(7).alias("part"))
    path, n, seen = lake.stage_one(rows.coalesce(1), "harmonized", "t", "batch", "part", 7, F.max("id").alias("most"))
    assert (n, seen["most"]) == (1000, 0)
    stored = spark.read.parquet(path)
    assert stored.where("part = 7").count() == 1000
    assert stored.first()["id"] == 0


def test_new_images_are_written_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-images-once")
    loading.load_raw_tables(lake, root)
    jobs.orders_update(lake)
    images = jobs.orders_changes_table(lake)
    stored = lake.spark.read.option("recursiveFileLookup", "true").parquet(lake.staging_path(*jobs.ORDERS_CHANGES, ""))
    assert images.count() == stored.count() == jobs.orders_table(lake).count()
    assert images.where("_action = 'INSERT' AND NOT _is_update AND _batch_id = 1").count() == images.count()
    _same_bag(images.select(*jobs.ORDERS_COLUMNS), jobs.orders_table(lake))


def test_gained_and_lost_lines_are_shuffled_once(spark):
    def line(i, name):
        return spark.range(1).select(
            *[F.lit({"order_detail_id": str(i), "menu_item_name": name}.get(c)).alias(c) for c in pos.POS_COLUMNS]
        )

    gained = line(1, "new").unionAll(line(2, "same")).unionAll(line(3, "more")).unionAll(line(3, "more"))
    lost = line(1, "old").unionAll(line(2, "same")).unionAll(line(4, "gone"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        net = changes._net_changes(gained, lost)
        counted = net.groupBy(*pos.POS_COLUMNS, "_action", "_is_update").count()
        assert _plan(counted).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    found = {(r["order_detail_id"], r["menu_item_name"], r["_action"], r["_is_update"], r["count"]) for r in counted.collect()}
    assert found == {
        ("1", "new", "INSERT", True, 1), ("1", "old", "DELETE", True, 1),
        ("3", "more", "INSERT", False, 2), ("4", "gone", "DELETE", False, 1),
    }


def test_corrected_dimensions_shuffle_only_lines_and_headers(spark, data_root):
    """The wide rows before and after a correction meet without a shuffle."""
    root = f"{data_root}/sf0.001"
    lake = Lake.fresh(spark, "test-redescribed")
    loading.load_raw_tables(lake, root)
    before = changes.view_rows(lake, 1)
    menu = Sources(spark, root).menu
    menu.withColumn("menu_item_name", F.when(F.col("menu_item_id") % 2 == 0, "new").otherwise(F.col("menu_item_name"))).write.parquet(
        f"{lake.root}/corrected/menu.parquet"
    )
    loading.replace_dimensions(lake, f"{lake.root}/corrected", ["menu"])
    delta = changes.view_delta(lake, 1, 2)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", _plan(changes.view_delta(lake, 1, 2)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert shuffles.count("order_id") == 2 and "order_detail_id" not in shuffles
    after = changes.view_rows(lake, 2)
    assert delta.count() > 0 and delta.where("NOT _is_update").isEmpty()
    for action, rows, others in (("INSERT", after, before), ("DELETE", before, after)):
        _same_bag(delta.where(F.col("_action") == action).select(*pos.POS_COLUMNS), rows.exceptAll(others))
