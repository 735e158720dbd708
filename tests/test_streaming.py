"""The streaming refresh over order files landing year by year."""

from pyspark.sql import functions as F

from roadside.plans import jobs, reports
from roadside.plans.lake import Lake
from roadside.sources.raw import read_source
from roadside.streaming import refresh


def test_streamed_orders_equal_the_flattened_lines(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    lake = Lake.fresh(spark, "test-stream")
    refresh.load_dimensions(lake, root)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    schemas = {t: read_source(spark, root, t).schema for t in refresh.STREAMED_TABLES}
    years = sorted(r[0] for r in read_source(spark, root, "order_header").select("year").distinct().collect())

    def land(selected):
        for table in refresh.STREAMED_TABLES:
            src = read_source(spark, root, table)
            for y in selected:
                src.where(F.col("year") == y).write.mode("overwrite").parquet(f"{landing}/{table}/{y}")

    land(years[:2])
    first = refresh.drain_order_files(lake, landing, checkpoint, schemas, [refresh.orders_consumer()])
    land(years[2:])
    second = refresh.drain_order_files(
        lake, landing, checkpoint, schemas, [refresh.orders_consumer()], max_batch_bytes=1
    )
    # A backlog beyond the batch size arrives as several batches.
    assert first == 2 and second >= 2 * len(years[2:]) > 2
    assert refresh.drain_order_files(lake, landing, checkpoint, schemas, [refresh.orders_consumer()]) == 0
    orders = jobs.orders_table(lake).drop("meta_updated_at")
    expected = reports.pos_flattened(spark, root).distinct()
    assert orders.exceptAll(expected).count() == 0 and expected.exceptAll(orders).count() == 0
