"""The pipeline's stateful jobs over a lake.

* ``orders_update`` keeps ``harmonized.orders`` current from the flattened
  view's change feed (upsert on ``order_detail_id``) and writes the orders
  change feed.
* ``daily_city_metrics_update`` keeps ``analytics.daily_city_metrics``
  current from the orders change feed by recomputing every city-day the feed
  touches from the whole orders table, which stays right however late rows
  split a city-day.
* ``incremental_refresh`` chains loads and both jobs, skipping a job whose
  feed is empty.

Every job stages its output under its batch id before publishing it and
commits a log record last; rerunning a job after a failure reuses the staged
output, so no batch is applied twice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from roadside.functions.joins import MAX_BROADCAST_ROWS
from roadside.functions.text import timestamp_literal
from roadside.operators import metrics
from roadside.operators.pos import POS_COLUMNS, dimension_frames, flatten_orders
from roadside.plans.changes import (
    VIEW_INPUTS,
    TableChangeFeed,
    ViewChangeFeed,
    net_changes,
    view_inputs_ready,
    view_rows,
)
from roadside.plans.lake import Lake
from roadside.plans.upsert import plan_upsert
from roadside.session import tasks_sized_for, written_once
from roadside.sources import loading
from roadside.sources.raw import Sources

ORDERS = ("harmonized", "orders")
ORDERS_CHANGES = ("harmonized", "orders_changes")
METRICS = ("analytics", "daily_city_metrics")
ORDERS_LOG = "orders"
METRICS_LOG = "daily_city_metrics"
WEATHER_REVISIONS = ("harmonized", "weather_revisions")
PART = "_month"
# Month partition of rows without a date.
UNDATED = dt.date(1900, 1, 1)
STAMP = "meta_updated_at"
ORDER_KEYS = ["order_detail_id"]
# Lines of an order share most of their columns, so they take less space, stored
# and shuffled, next to each other.  Both ids grow over time.
STORED_ORDER = ["order_id", *ORDER_KEYS]
METRICS_KEYS = metrics.KEYS
ORDERS_COLUMNS = POS_COLUMNS + [STAMP]
METRICS_TABLE_COLUMNS = metrics.METRICS_COLUMNS + [STAMP]

METRICS_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("city_name", StringType()),
        StructField("country_desc", StringType()),
        StructField("daily_sales", metrics.SALES_TYPE),
    ]
    + [StructField(c, metrics.METRIC_TYPE) for c in metrics.WEATHER_METRICS]
    + [StructField(STAMP, TimestampNTZType())]
)


def month_of(date: str) -> Column:
    """The month partition of a date or timestamp column."""
    return F.coalesce(F.trunc(date, "month"), F.lit(UNDATED))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_of_time(value) -> dt.datetime:
    if value is None:
        return _now()
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


# -- bootstrap ----------------------------------------------------------------


def _view_schema(lake: Lake) -> StructType:
    frames = [loading.raw_rows(lake, t) for t in VIEW_INPUTS]
    dims = dimension_frames(*frames[2:], max_broadcast_rows=None)
    return flatten_orders(*frames, dims=dims).schema


def create_orders_table(lake: Lake) -> bool:
    """Create ``harmonized.orders`` (the view's columns plus the update
    stamp) and its change table when absent; returns whether it created."""
    if lake.exists(*ORDERS) and lake.exists(*ORDERS_CHANGES):
        return False
    view = _view_schema(lake)
    orders_schema = StructType(view.fields + [StructField(STAMP, TimestampNTZType())])
    created = lake.create_table(*ORDERS, orders_schema, PART, "date")
    changes_schema = StructType(
        orders_schema.fields
        + [StructField("_action", StringType()), StructField("_is_update", BooleanType())]
    )
    lake.create_table(*ORDERS_CHANGES, changes_schema, "_batch_id", "bigint")
    return created


def create_metrics_table(lake: Lake) -> bool:
    """Create ``analytics.daily_city_metrics`` with its declared schema when
    absent; returns whether it created."""
    return lake.create_table(*METRICS, METRICS_SCHEMA, PART, "date")


def orders_table(lake: Lake) -> DataFrame:
    return lake.table(*ORDERS).select(*ORDERS_COLUMNS)


def metrics_table(lake: Lake) -> DataFrame:
    return lake.table(*METRICS).select(*METRICS_TABLE_COLUMNS)


def orders_changes_table(lake: Lake) -> DataFrame:
    return lake.table(*ORDERS_CHANGES).select(
        *ORDERS_COLUMNS, "_action", "_is_update", "_batch_id"
    )


def create_pos_view(lake: Lake) -> str:
    """Publish the flattened view as a persistent catalog view over the raw
    tables, so SQL users can query ``harmonized.pos_flattened_v``."""
    lake.ensure_database("harmonized")
    t = {name: f"({loading.committed_rows_sql(lake, name)})" for name in VIEW_INPUTS}
    name = lake.name("harmonized", "pos_flattened_v")
    lake.spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT h.order_id, h.truck_id, h.order_ts, to_date(h.order_ts) AS order_ts_date,
               d.order_detail_id, d.line_number, m.truck_brand_name, m.menu_type,
               t.primary_city, t.region, t.country, t.franchise_flag, t.franchise_id,
               f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
               h.location_id, d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price,
               d.price, h.order_amount, h.order_tax_amount, h.order_discount_amount,
               h.order_total
        FROM {t['order_detail']} d
        JOIN {t['order_header']} h ON d.order_id = h.order_id
        JOIN {t['truck']} t ON h.truck_id = t.truck_id
        JOIN {t['franchise']} f ON t.franchise_id = f.franchise_id
        JOIN {t['locations']} l ON h.location_id = l.location_id
        JOIN {t['menu']} m ON d.menu_item_id = m.menu_item_id
    """)
    return name


# -- feeds and positions -------------------------------------------------------


def _last(lake: Lake, log: str) -> dict:
    return lake.last_record(log) or {}


def view_feed(lake: Lake) -> ViewChangeFeed:
    """The view feed as the orders job reads it."""
    return ViewChangeFeed(lake, _last(lake, ORDERS_LOG).get("view_position", 0))


def orders_feed(lake: Lake) -> TableChangeFeed:
    """The orders change feed as the metrics job reads it."""
    committed = _last(lake, ORDERS_LOG).get("batch", 0)
    position = _last(lake, METRICS_LOG).get("orders_position", 0)
    return TableChangeFeed(lake, *ORDERS_CHANGES, committed, position)


# -- orders_update ---------------------------------------------------------------


def orders_update(lake: Lake, as_of=None) -> str:
    """Upsert the view's pending changes into the orders table."""
    if view_inputs_ready(lake):
        create_orders_table(lake)
    done = _upsert_pending(lake, as_of)
    if done is None:
        return f"No changes pending for {lake.name(*ORDERS)}."
    return f"{lake.name(*ORDERS)}: {done['rows']} pending rows, {len(done['partitions'])} months rewritten"


def _upsert_pending(lake: Lake, as_of) -> dict | None:
    """Run the orders refresh if the view's feed has rows, and return the
    batch's manifest; without rows nothing changes and None is returned.

    The feed's join runs once: its rows are counted while they are written.
    """
    with tasks_sized_for(lake.spark, loading.committed_row_counts(lake).get("order_detail", 0)):
        return _upsert(lake, as_of)


def _upsert(lake: Lake, as_of) -> dict | None:
    last = _last(lake, ORDERS_LOG)
    batch = int(last.get("batch", 0)) + 1
    staged = lake.staged_complete(*ORDERS, f"batch-{batch}")
    if staged is None:
        rows, position = ViewChangeFeed(lake, last.get("view_position", 0)).pending()
        if rows is None:
            return None
        stamp = as_of_time(as_of)
        images = rows.groupBy(*POS_COLUMNS, "_action", "_is_update").agg(F.count("*").alias("_copies"))
        images = images.withColumn(STAMP, timestamp_literal(stamp))
        lost = F.expr("_action = 'DELETE' AND NOT _is_update")
        # Where no stored row is replaced, these are the feed's images already.
        images_path, n_images, seen = lake.stage_one(
            images, *ORDERS_CHANGES, f"batch-{batch}/new", "_batch_id", batch,
            F.sum("_copies").alias("rows"), F.count_if(lost).alias("lost"),
            F.count_if(F.expr("_action = 'DELETE' OR _is_update")).alias("other"),
        )
        images = lake.spark.read.schema(images.schema).parquet(f"{images_path}/_batch_id={batch}")
        n_pending, n_lost = seen.get("rows"), seen.get("lost")
        if not n_pending:
            return None
        create_orders_table(lake)
        withdrawn = _withdrawn_lines(lake, images.where(lost), position) if n_lost else None
        source = images.where("_action = 'INSERT'").select(*POS_COLUMNS, month_of("order_ts_date").alias(PART))
        target = lake.table(*ORDERS)
        plan = plan_upsert(target, source, ORDER_KEYS, PART, STAMP, stamp, batch,
                           source_is_distinct=True, withdrawn=withdrawn)
        if plan["in_place"]:
            # Stored rows are in order already, and go back without a shuffle.
            merged = plan["kept"].unionByName(plan["written"].repartitionByRange(PART, *STORED_ORDER))
            merged = merged.sortWithinPartitions(PART, *STORED_ORDER)
        else:
            merged = _by_month(plan["merged"], STORED_ORDER)
        with ThreadPoolExecutor(max_workers=2) as pool:
            write = pool.submit(lake.stage, merged, *ORDERS, f"batch-{batch}/merged", PART)
            if plan["replaces"] or seen.get("other"):
                images_path, n_images, _ = lake.stage_one(
                    plan["images"], *ORDERS_CHANGES, f"batch-{batch}/merged", "_batch_id", batch
                )
            merged_path, _, present = write.result()
        plan["old"].unpersist()
        staged = {
            "batch": batch,
            "rows": n_pending,
            "view_position": position,
            "as_of": stamp,
            "merged_path": merged_path,
            "images_path": images_path,
            "images": n_images,
            "partitions": [v.isoformat() for v in sorted(present)],
            "dropped": [v.isoformat() for v in plan["touched"] if v not in present],
        }
        lake.mark_staged(*ORDERS, f"batch-{batch}", staged)
    lake.publish(
        *ORDERS, PART, staged["merged_path"],
        [dt.date.fromisoformat(v) for v in staged["partitions"]],
        [dt.date.fromisoformat(v) for v in staged["dropped"]],
    )
    lake.publish(*ORDERS_CHANGES, "_batch_id", staged["images_path"],
                 [batch] if staged.get("images", 1) else [])
    lake.commit(ORDERS_LOG, batch, {"batch": batch, "view_position": staged["view_position"],
                                    "as_of": staged["as_of"]})
    return staged


def _by_month(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` in tasks that each hold a range of a month's keys, in order.  A
    month then gets as many files as its size needs, however many tasks there
    are, and a later upsert skips files outside its key range."""
    return rows.repartitionByRange(PART, *keys).sortWithinPartitions(PART, *keys)


def _withdrawn_lines(lake: Lake, lost: DataFrame, version: int) -> DataFrame:
    """Ids of the order lines in ``lost`` that the view no longer has; others
    only lost a repeated copy."""
    ids = lost.select(*ORDER_KEYS).dropna().distinct()
    present = view_rows(lake, version, ids).select(*ORDER_KEYS)
    return written_once(ids.join(present, ORDER_KEYS, "left_anti"), "withdrawn-lines")


# -- daily_city_metrics_update -----------------------------------------------------


def _readings(lake: Lake, weather_root: str) -> DataFrame:
    """Weather readings of cities, with the revisions that the lake knows."""
    src = Sources(lake.spark, weather_root)
    history = src.history_day
    if lake.exists(*WEATHER_REVISIONS):
        history = metrics.revised_history(history, lake.table(*WEATHER_REVISIONS))
    return metrics.city_weather_readings(history, src.postal_codes, src.country)


def _write_keys(lake: Lake, layer: str, table: str, keys: DataFrame, date_col: str) -> tuple[DataFrame, int, list]:
    """The distinct ``keys`` as written to a new folder, their number and the
    months of their dates."""
    path = lake.staging_path(layer, table, f"keys-{uuid.uuid4().hex}")
    seen = Observation(f"keys_{uuid.uuid4().hex}")
    keys = keys.distinct()
    keys.observe(
        seen, F.count("*").alias("n"), F.collect_set(month_of(date_col)).alias("months")
    ).write.parquet(path)
    stored = lake.spark.read.schema(keys.schema).parquet(path)
    return stored, seen.get.get("n") or 0, sorted(seen.get.get("months") or [])


def recompute_metrics(
    orders: DataFrame, readings: DataFrame, keys: DataFrame, n_keys: int, months: list[dt.date]
) -> DataFrame:
    """daily_city_metrics for the ``n_keys`` city-days in ``keys`` (date,
    city_name, country_desc), which lie in ``months``, from the whole orders
    table and the weather."""
    k = keys.select(
        F.col("date").alias("_d"), F.col("city_name").alias("_c"), F.col("country_desc").alias("_k")
    )
    if n_keys <= MAX_BROADCAST_ROWS:
        k = F.broadcast(k)
    lines = orders.where(F.col(PART).isin(months)) if PART in orders.columns else orders
    lines = lines.join(
        k,
        lines["order_ts_date"].eqNullSafe(k["_d"])
        & lines["primary_city"].eqNullSafe(k["_c"])
        & lines["country"].eqNullSafe(k["_k"]),
        "left_semi",
    )
    weather = metrics.daily_weather(metrics.readings_for_dates(readings, k, "_d"))
    return metrics.daily_city_metrics(metrics.daily_sales(lines), weather)


def replace_groups(
    lake: Lake,
    layer: str,
    table: str,
    log: str,
    key_cols: list[str],
    date_col: str,
    keys: DataFrame,
    fresh: DataFrame,
    stamp,
    batch: int,
    extra: dict,
    only_existing: bool = False,
    months: list[dt.date] | None = None,
) -> None:
    """Replace the rows of the groups in ``keys`` with ``fresh`` rows,
    stamped, in a table partitioned by the month of ``date_col``; commit
    record ``batch`` of ``log``.

    Groups in ``keys`` without a fresh row disappear (a group can lose all
    its rows when they move to another day).  With ``only_existing`` no group
    is added.  The fresh rows are a pure recomputation, so a retry after a
    failure simply recomputes them; each attempt stages into its own folder,
    so a folder that readers may already see is never rewritten.  ``months``
    are those of ``keys`` that are written and distinct already.
    """
    label = f"batch-{batch}-{uuid.uuid4().hex[:8]}"
    target = lake.table(layer, table)
    touched = months
    if touched is None:
        keys, _, touched = _write_keys(lake, layer, table, keys.select(*key_cols), date_col)
    if only_existing:
        fresh = fresh.join(keys, key_cols, "left_semi")
    data_cols = [c for c in target.columns if c not in (STAMP, PART)]
    stamped = fresh.select(
        *data_cols,
        timestamp_literal(stamp).alias(STAMP),
        month_of(date_col).alias(PART),
    ).select(*target.columns)
    renamed = keys.select(*[F.col(c).alias(f"_k_{c}") for c in key_cols])
    cond = None
    for c in key_cols:
        part = target[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    kept = target.where(F.col(PART).isin(touched)).join(renamed, cond, "left_anti")
    merged_path, _, present = lake.stage(
        _by_month(kept.unionByName(stamped), key_cols), layer, table, label, PART
    )
    lake.publish(layer, table, PART, merged_path, sorted(present),
                 [v for v in touched if v not in present])
    lake.commit(log, batch, dict(extra, batch=batch, as_of=stamp))


def _merge_metrics(lake: Lake, keys, fresh, stamp, batch: int, extra: dict,
                   only_existing: bool = False, months: list[dt.date] | None = None) -> str:
    replace_groups(lake, *METRICS, METRICS_LOG, METRICS_KEYS, "date", keys, fresh, stamp,
                   batch, extra, only_existing, months)
    return f"{lake.name(*METRICS)}: refreshed by batch {batch}"


def daily_city_metrics_update(lake: Lake, weather_root: str, as_of=None,
                              extra_dates: Iterable[dt.date] = ()) -> str:
    """Recompute every city-day touched by pending orders changes.

    Touched keys come from before and after images alike, so a row that
    moved to another day refreshes both days.  ``extra_dates`` also refreshes
    the stored rows of those dates, for weather that arrived late.
    """
    create_metrics_table(lake)
    last = _last(lake, METRICS_LOG)
    batch = int(last.get("batch", 0)) + 1
    images, position = orders_feed(lake).pending()
    extra = list(extra_dates)
    if images is None:
        if extra:
            return refresh_metrics_for_dates(lake, weather_root, extra, as_of)
        return f"No changes pending for {lake.name(*METRICS)}."
    keys = images.select(
        F.col("order_ts_date").alias("date"),
        F.col("primary_city").alias("city_name"),
        F.col("country").alias("country_desc"),
    )
    if extra:
        keys = keys.unionByName(
            lake.table(*METRICS).where(F.col("date").isin(extra)).select(*METRICS_KEYS)
        )
    return _recompute(lake, weather_root, keys, as_of, batch, position)


def _recompute(lake: Lake, weather_root: str, keys: DataFrame, as_of, batch: int, position: int,
               only_existing: bool = False) -> str:
    """Recompute the city-days in ``keys`` and store them as ``batch``."""
    with tasks_sized_for(lake.spark, loading.committed_row_counts(lake).get("order_detail", 0)):
        keys, n_keys, months = _write_keys(lake, *METRICS, keys, "date")
        fresh = recompute_metrics(lake.table(*ORDERS), _readings(lake, weather_root), keys, n_keys, months)
        return _merge_metrics(lake, keys, fresh, as_of_time(as_of), batch,
                              {"orders_position": position}, only_existing, months)


def refresh_metrics_for_dates(lake: Lake, weather_root: str, dates: Iterable[dt.date],
                              as_of=None) -> str:
    """Recompute the stored metrics rows of ``dates`` in place; no row is
    added or removed.  The orders feed position does not move."""
    create_metrics_table(lake)
    last = _last(lake, METRICS_LOG)
    batch = int(last.get("batch", 0)) + 1
    dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    keys = lake.table(*METRICS).where(F.col("date").isin(dates)).select(*METRICS_KEYS)
    return _recompute(lake, weather_root, keys, as_of, batch, last.get("orders_position", 0), only_existing=True)


def late_weather_refresh(lake: Lake, weather_root: str, revisions: DataFrame, as_of=None) -> DataFrame:
    """Take in revised weather readings and update the stored city-days whose
    weather they change; returns those rows without their stamp.

    ``revisions`` has the columns of ``history_day`` and a ``revision_id``.  The
    last revision of a postal code's day counts, also for later refreshes, and
    revisions of earlier runs stay.  Sales are kept as stored, no city-day is
    added or removed, and a second run with the same revisions changes nothing.
    """
    create_metrics_table(lake)
    if lake.exists(*WEATHER_REVISIONS):
        revisions = revisions.unionByName(lake.table(*WEATHER_REVISIONS))
    latest = lake.save(*WEATHER_REVISIONS, metrics.latest_revisions(revisions))
    dates = latest.select(F.col("date_valid_std").alias("date")).distinct()
    weather = metrics.daily_weather(metrics.readings_for_dates(_readings(lake, weather_root), dates))
    stored = lake.table(*METRICS).join(dates, "date", "left_semi")
    before, after = F.struct(*metrics.WEATHER_METRICS), F.struct(*(F.col(f"new.{c}") for c in metrics.WEATHER_METRICS))
    same_day = [F.col(f"stored.{c}") == F.col(f"new.{c}") for c in METRICS_KEYS]
    compared = stored.alias("stored").join(weather.alias("new"), same_day, "left")
    compared = compared.select("stored.*", after.alias("_new")).withColumn("_old", before)
    changed = written_once(
        compared.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*METRICS_KEYS, "daily_sales", "_new.*"),
        "changed-weather",
    )
    if not changed.isEmpty():
        last = _last(lake, METRICS_LOG)
        _merge_metrics(lake, changed.select(*METRICS_KEYS), changed, as_of_time(as_of), int(last.get("batch", 0)) + 1,
                       {"orders_position": last.get("orders_position", 0)})
    return changed


# -- chaining --------------------------------------------------------------------


def refresh_if_changed(lake: Lake, job: str, weather_root: str, as_of=None) -> DataFrame:
    """Run ``job`` only when its input feed has pending rows.

    ``job`` is ``orders_update`` or ``daily_city_metrics_update``.  Returns one
    row: job_name, has_data, ran, rows_pending.  With nothing pending no table,
    stamp or feed position changes.
    """
    if job == "orders_update":
        done = _upsert_pending(lake, as_of)
        pending = done["rows"] if done else 0
    elif job == "daily_city_metrics_update":
        pending = orders_feed(lake).pending_count()
        if pending:
            daily_city_metrics_update(lake, weather_root, as_of)
    else:
        raise ValueError(f"unknown job: {job}")
    return lake.spark.createDataFrame(
        [(job, pending > 0, pending > 0, int(pending))],
        "job_name string, has_data boolean, ran boolean, rows_pending bigint",
    )


def incremental_refresh(lake: Lake, source_root: str, as_of=None,
                        initial_years: Iterable[int] = loading.INITIAL_YEARS) -> DataFrame:
    """Initial load and refresh, then every later delivery year in turn.

    Each step is safe to rerun: loads skip committed files, and each job
    continues from its committed feed position.  Returns the metrics table
    without its stamp.
    """
    initial_years = list(initial_years)
    loading.load_raw_tables(lake, source_root, initial_years)
    orders_update(lake, as_of)
    daily_city_metrics_update(lake, source_root, as_of)
    for year in loading.delivery_years(lake.spark, source_root, initial_years):
        loading.load_next_year(lake, source_root, year)
        status = refresh_if_changed(lake, "orders_update", source_root, as_of).first()
        if status["ran"] or orders_feed(lake).pending_count() > 0:
            refresh_if_changed(lake, "daily_city_metrics_update", source_root, as_of)
    return metrics_table(lake).drop(STAMP)


# -- readers of the orders feed ---------------------------------------------------

CHANGES_READ = ("harmonized", "orders_changes_read")
NET_CHANGES_READ = ("harmonized", "orders_net_changes_read")


def _reader_log(reader: str) -> str:
    return f"orders_readers/{reader}"


def add_orders_reader(lake: Lake, reader: str) -> None:
    """Create a reader of the orders feed that sees every image written from
    now on.  ``reader`` is letters, digits and underscores; an existing reader
    keeps its position."""
    if not re.fullmatch(r"\w+", reader, re.ASCII):
        raise ValueError(f"not a reader name: {reader!r}")
    if lake.last_record(_reader_log(reader)) is None:
        start = _last(lake, ORDERS_LOG).get("batch", 0)
        lake.commit(_reader_log(reader), 0, {"reads": 0, "position": start})


def read_orders_changes(lake: Lake, reader: str, net: bool = False) -> int:
    """Copy the images that ``reader`` has not seen to
    ``harmonized.orders_changes_read``; returns the number of this read.  With
    ``net``, each order line's images are folded into one change first, which
    goes to ``harmonized.orders_net_changes_read``.

    The position moves once the images are written.  A read that stopped
    before is repeated under its number and takes the place of what it wrote.
    """
    last = lake.last_record(_reader_log(reader))
    if last is None:
        raise ValueError(f"no such reader: {reader}")
    number = last["reads"] + 1
    committed = _last(lake, ORDERS_LOG).get("batch", 0)
    images, position = TableChangeFeed(lake, *ORDERS_CHANGES, committed, last["position"]).pending()
    if images is not None:
        table = NET_CHANGES_READ if net else CHANGES_READ
        images = images.select(*ORDERS_COLUMNS, "_action", "_is_update", "_batch_id")
        received = (net_changes(images, *ORDER_KEYS) if net else images).select(
            F.lit(reader).alias("reader"), F.lit(number).alias("read_number"), "*"
        )
        lake.create_table(*table, received.schema, "_read", "string")
        read = f"{reader}-{number}"
        with tasks_sized_for(lake.spark, loading.committed_row_counts(lake).get("order_detail", 0)):
            path, n, _ = lake.stage_one(received, *table, f"{read}-{uuid.uuid4().hex[:8]}", "_read", read)
        lake.publish(*table, "_read", path, [read] if n else [], [] if n else [read])
    lake.commit(_reader_log(reader), number, {"reads": number, "position": position})
    return number


def orders_changes_read(lake: Lake, net: bool = False) -> DataFrame:
    """Every image, or net change, that readers received, with the reader and
    its read."""
    return lake.table(*(NET_CHANGES_READ if net else CHANGES_READ)).drop("_read")


# -- other consumers of the view feed -------------------------------------------

VIEW_CHANGES = ("harmonized", "pos_flattened_changes")
VIEW_CHANGES_LOG = "view_changes"
POS_LINES = ("harmonized", "pos_lines")
POS_LINES_LOG = "pos_lines"


def archive_view_changes(lake: Lake) -> int:
    """Consume the view feed into ``harmonized.pos_flattened_changes``, one
    ``_batch_id`` partition per consumed read; returns rows archived."""
    last = _last(lake, VIEW_CHANGES_LOG)
    seq = int(last.get("seq", 0)) + 1
    rows, upto = ViewChangeFeed(lake, last.get("view_position", 0)).pending()
    if rows is None:
        return 0
    schema = StructType([f for f in rows.schema.fields if f.name != "_batch_id"])
    lake.create_table(*VIEW_CHANGES, schema, "_batch_id", "bigint")
    staged, n, _ = lake.stage_one(rows, *VIEW_CHANGES, f"batch-{seq}", "_batch_id", upto)
    lake.publish(*VIEW_CHANGES, "_batch_id", staged, [upto] if n else [])
    lake.commit(VIEW_CHANGES_LOG, seq, {"seq": seq, "view_position": upto, "rows": n})
    return n


def view_changes_table(lake: Lake) -> DataFrame:
    return lake.table(*VIEW_CHANGES).select(*POS_COLUMNS, "_action", "_is_update", "_batch_id")


def emit_new_lines(lake: Lake) -> DataFrame | None:
    """Consume the view feed and append each order line not emitted before to
    ``harmonized.pos_lines``; returns the newly emitted lines (or None).

    A line is emitted once its header (and dimensions) are present, however
    late either arrives; a redelivered copy is not emitted again.
    """
    last = _last(lake, POS_LINES_LOG)
    seq = int(last.get("seq", 0)) + 1
    label = f"batch-{seq}"
    staged = lake.staged_complete(*POS_LINES, label)
    if staged is None:
        rows, upto = ViewChangeFeed(lake, last.get("view_position", 0)).pending()
        if rows is None:
            return None
        schema = StructType([f for f in rows.schema.fields if f.name in POS_COLUMNS])
        lake.create_table(*POS_LINES, schema, "_batch_id", "bigint")
        emitted = lake.table(*POS_LINES).select("order_detail_id")
        new = (
            rows.where("_action = 'INSERT'")
            .select(*POS_COLUMNS)
            .dropDuplicates(["order_detail_id"])
            .join(emitted, "order_detail_id", "left_anti")
            .select(*POS_COLUMNS)
            .sortWithinPartitions("order_ts_date")
        )
        path, n, _ = lake.stage_one(new, *POS_LINES, label, "_batch_id", seq)
        staged = {"seq": seq, "view_position": upto, "path": path, "rows": n}
        lake.mark_staged(*POS_LINES, label, staged)
    lake.publish(*POS_LINES, "_batch_id", staged["path"], [seq] if staged["rows"] else [])
    lake.commit(POS_LINES_LOG, seq, {k: staged[k] for k in ("seq", "view_position", "rows")})
    if not staged["rows"]:
        return None
    return lake.table(*POS_LINES).where(F.col("_batch_id") == seq).select(*POS_COLUMNS)


def pos_lines_table(lake: Lake, after: int = 0) -> DataFrame:
    """Emitted lines, optionally only those of the batches after ``after``."""
    return lake.table(*POS_LINES).where(F.col("_batch_id") > after).select(*POS_COLUMNS)


# -- replaying history month by month ------------------------------------------------

BACKFILL_DIMENSIONS = ["country", "franchise", "locations", "menu", "truck", "customer_loyalty"]


def backfill_by_month(lake: Lake, source_root: str, as_of=None) -> DataFrame:
    """Replay all orders one calendar month of ``order_ts`` at a time.

    Dimensions load whole first.  A single pass assigns every header its
    month and every line its order's month (lines without a header go to a
    final step) and writes that plan partitioned by step, so each step reads
    one partition instead of rescanning the sources.  Both refresh jobs run
    after each step.  Returns the final metrics table without its stamp.
    """
    from roadside.sources.raw import read_source

    spark = lake.spark
    loading.load_tables(
        lake, source_root, [(t, None) for t in BACKFILL_DIMENSIONS], job="backfill_dimensions"
    )
    plan_root = f"{lake.root}/_backfill"
    plan = lake.last_record("backfill_plan")
    if plan is None:
        header = read_source(spark, source_root, "order_header").withColumn(
            "_step", F.trunc("order_ts", "month")
        )
        steps_of_orders = header.groupBy("order_id").agg(F.min("_step").alias("_step"))
        detail = read_source(spark, source_root, "order_detail").join(
            steps_of_orders, "order_id", "left"
        )
        header.write.mode("overwrite").partitionBy("_step").parquet(f"{plan_root}/order_header")
        detail.write.mode("overwrite").partitionBy("_step").parquet(f"{plan_root}/order_detail")
        months = sorted(
            r[0] for r in spark.read.parquet(f"{plan_root}/order_header")
            .select("_step").distinct().collect() if r[0] is not None
        )
        plan = {"steps": [m.isoformat() for m in months]}
        lake.commit("backfill_plan", 0, plan)
    steps = [dt.date.fromisoformat(m) for m in plan["steps"]] + [None]
    planned = {table: spark.read.parquet(f"{plan_root}/{table}") for table in ("order_header", "order_detail")}
    for step in steps:
        frames = {}
        for table, df in planned.items():
            df = df.where(F.col("_step").isNull() if step is None else F.col("_step") == step)
            frames[table] = df.drop("_step").withColumn(
                loading.FILE_COL, F.lit(f"{plan_root}/{table}#{step or 'unmatched'}")
            )
        loading.load_tables(
            lake, source_root, [("order_header", None), ("order_detail", None)],
            job="backfill_month", frames=frames,
        )
        orders_update(lake, as_of)
        daily_city_metrics_update(lake, source_root, as_of)
    return metrics_table(lake).drop(STAMP)
