"""Streaming refresh of the lake from newly arrived order files.

Order headers and lines arrive as Parquet files in landing folders.  Each is
read as a file stream with a fixed schema; every micro-batch is appended to
its raw table as one load and then handed to the consumers (the orders
refresh, the line emitter, the aggregates).

Exactly-once in effect: a micro-batch records the files it loaded, so a
batch replayed after a stop (even one stopped mid-batch) finds its files
loaded and appends nothing, and every consumer continues from its own
committed feed position.  The stream's checkpoint keeps which files were
seen, so a restart with no new files runs no batch.

No stream-stream join is used: a line may wait for its header without bound,
and join state would then grow without bound.  The flattened view's change
feed pairs late headers and lines from the raw tables instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadside.functions.joins import broadcast_small
from roadside.operators import metrics as metric_ops
from roadside.operators.sessions import hourly_truck_sales
from roadside.plans import jobs
from roadside.plans.lake import Lake
from roadside.sources import loading

# Parquet files that one micro-batch takes in.
MAX_BATCH_BYTES = 256 << 30

STREAMED_TABLES = ("order_header", "order_detail")
DAILY_SALES = ("analytics", "daily_city_sales")
HOURLY_SALES = ("analytics", "hourly_truck_sales")
DAILY_LOG = "daily_city_sales"
HOURLY_LOG = "hourly_truck_sales"


def load_dimensions(lake: Lake, source_root: str) -> DataFrame:
    """Load the static tables (everything but the streamed order tables)."""
    names = [name for name, _, yearly in loading.RAW_TABLES if not yearly]
    return loading.load_tables(lake, source_root, [(n, None) for n in names], job="dimensions")


def drain_order_files(
    lake: Lake,
    landing_root: str,
    checkpoint_dir: str,
    schemas: dict[str, StructType],
    consumers: Iterable[Callable[[Lake], object]],
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> int:
    """Process every order file not yet seen, then stop (``availableNow``).

    ``landing_root`` holds ``order_header/`` and ``order_detail/`` with any
    number of sub-folders of Parquet files.  A backlog is taken in micro-batches
    of about ``max_batch_bytes``, at least one file each, so that a stop loses
    one batch's work at most.  Returns the number of micro-batches run.
    """
    spark = lake.spark
    consumers = list(consumers)
    batches = 0
    for table in STREAMED_TABLES:
        stream = (
            spark.readStream.schema(schemas[table])
            .option("recursiveFileLookup", "true")
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(f"{landing_root}/{table}")
            .withColumn(loading.FILE_COL, F.col("_metadata.file_path"))
        )

        def apply(batch: DataFrame, epoch: int, table: str = table) -> None:
            nonlocal batches
            loading.load_tables(
                lake, landing_root, [(table, None)], job=f"stream_{table}", frames={table: batch}
            )
            for consume in consumers:
                consume(lake)
            batches += 1

        query = (
            stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{checkpoint_dir}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return batches


def orders_consumer(as_of=None) -> Callable[[Lake], object]:
    """Run the orders refresh after each micro-batch."""
    return lambda lake: jobs.orders_update(lake, as_of)


def lines_consumer(weather_root: str | None = None, daily: bool = False, hourly: bool = False,
                   as_of=None) -> Callable[[Lake], object]:
    """Emit newly complete lines, then refresh the streaming aggregates for
    the groups those lines touch, recomputed from all emitted lines so late
    rows are never dropped.

    Each aggregate keeps its own position over the emitted batches and commits
    it with its refresh, so that one stopped in between catches up on the next
    run, whether or not new lines arrive then."""

    def consume(lake: Lake):
        new = jobs.emit_new_lines(lake)
        stamp = jobs.as_of_time(as_of)
        if daily:
            _catch_up(lake, DAILY_LOG, _refresh_daily_sales, stamp)
        if hourly:
            _catch_up(lake, HOURLY_LOG, _refresh_hourly_sales, stamp)
        return new

    return consume


def _catch_up(lake: Lake, log: str, refresh: Callable, stamp) -> None:
    """Refresh an aggregate for the lines emitted since its last refresh."""
    emitted = int((lake.last_record(jobs.POS_LINES_LOG) or {}).get("seq", 0))
    done = int((lake.last_record(log) or {}).get("lines_position", 0))
    if emitted <= done:
        return
    new = jobs.pos_lines_table(lake, after=done)
    # Emitted batches are written sorted by date, so limiting the scan to
    # the new lines' date range skips most row groups of older batches.
    lo, hi, undated = new.agg(
        F.min("order_ts_date"), F.max("order_ts_date"), F.count_if(F.isnull("order_ts_date"))
    ).first()
    if lo is None and not undated:
        return
    in_range = F.lit(False) if lo is None else F.col("order_ts_date").between(lo, hi)
    if undated:
        in_range = in_range | F.isnull("order_ts_date")
    refresh(lake, new, jobs.pos_lines_table(lake).where(in_range), stamp, {"lines_position": emitted})


def _next_batch(lake: Lake, log: str) -> int:
    last = lake.last_record(log) or {}
    return int(last.get("batch", 0)) + 1


def _refresh_daily_sales(lake: Lake, new: DataFrame, all_lines: DataFrame, stamp, position: dict) -> None:
    schema = StructType(
        metric_ops.daily_sales(all_lines.limit(0)).schema.fields
        + [f for f in jobs.METRICS_SCHEMA.fields if f.name == jobs.STAMP]
    )
    lake.create_table(*DAILY_SALES, schema, jobs.PART, "date")
    keys = new.select(
        F.col("order_ts_date").alias("date"),
        F.col("primary_city").alias("city_name"),
        F.col("country").alias("country_desc"),
    )
    (k,) = broadcast_small(keys.distinct())
    touched = all_lines.join(
        k,
        all_lines["order_ts_date"].eqNullSafe(k["date"])
        & all_lines["primary_city"].eqNullSafe(k["city_name"])
        & all_lines["country"].eqNullSafe(k["country_desc"]),
        "left_semi",
    )
    jobs.replace_groups(
        lake, *DAILY_SALES, DAILY_LOG, metric_ops.KEYS, "date", keys,
        metric_ops.daily_sales(touched), stamp, _next_batch(lake, DAILY_LOG), position,
    )


HOURLY_KEYS = ["truck_id", "window_start"]


def _refresh_hourly_sales(lake: Lake, new: DataFrame, all_lines: DataFrame, stamp, position: dict) -> None:
    schema = StructType(
        hourly_truck_sales(all_lines.limit(0)).schema.fields
        + [f for f in jobs.METRICS_SCHEMA.fields if f.name == jobs.STAMP]
    )
    lake.create_table(*HOURLY_SALES, schema, jobs.PART, "date")
    hour = F.date_trunc("hour", F.col("order_ts")).cast("timestamp_ntz")
    keys = new.select("truck_id", hour.alias("window_start")).distinct()
    (touched_hours,) = broadcast_small(keys)
    touched = all_lines.withColumn("_h", hour).join(
        touched_hours,
        all_lines["truck_id"].eqNullSafe(touched_hours["truck_id"])
        & F.col("_h").eqNullSafe(touched_hours["window_start"]),
        "left_semi",
    ).drop("_h")
    jobs.replace_groups(
        lake, *HOURLY_SALES, HOURLY_LOG, HOURLY_KEYS, "window_start", keys,
        hourly_truck_sales(touched), stamp, _next_batch(lake, HOURLY_LOG), position,
    )


def daily_city_sales_table(lake: Lake) -> DataFrame:
    return lake.table(*DAILY_SALES).select(*metric_ops.KEYS, "daily_sales")


def hourly_truck_sales_table(lake: Lake) -> DataFrame:
    return lake.table(*HOURLY_SALES).select(
        "truck_id", "window_start", "window_end", "sales", "lines", "orders"
    )
