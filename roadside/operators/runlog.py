"""Queries over the run history of the refresh tasks and the statement log.

``as_of`` stands in for the clock, so a query answers the same whenever it
runs.  Top-k queries break every tie explicitly, and per-user top-k uses a
ranking filter that Spark applies partially before the shuffle, so a user
with a large share of the log ships only k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions.text import statement_fingerprint, timestamp_literal


def runs_recent(task_history: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """Runs scheduled within the day before ``as_of``, newest first."""
    t = timestamp_literal(as_of)
    window = F.col("scheduled_time").between(F.timestamp_add("DAY", F.lit(-1), t), t)
    return (
        task_history.where(window)
        .orderBy(F.col("scheduled_time").desc(), F.col("task_run_id").desc())
        .limit(limit)
    )


def runs_upcoming(task_history: DataFrame, as_of) -> DataFrame:
    """Runs scheduled but not started, with whole seconds until each is due."""
    t = F.date_trunc("second", timestamp_literal(as_of)).cast("timestamp_ntz")
    due = F.date_trunc("second", F.col("scheduled_time")).cast("timestamp_ntz")
    return task_history.where(F.col("state") == "SCHEDULED").select(
        F.timestamp_diff("SECOND", t, due).cast("bigint").alias("next_run"),
        "scheduled_time",
        "name",
        "state",
    )


def run_graphs(task_history: DataFrame) -> DataFrame:
    """One row per run of the task chain: span, size and overall outcome."""
    last_attempt = task_history.groupBy("graph_run_id", "name").agg(
        F.max_by("state", F.struct("attempt_number", "task_run_id")).alias("final_state")
    ).groupBy("graph_run_id").agg(
        F.bool_or(F.col("final_state") == "FAILED").alias("_failed")
    )
    spans = task_history.groupBy("graph_run_id").agg(
        F.min("scheduled_time").alias("scheduled_time"),
        F.max("completed_time").alias("_max_done"),
        F.count(F.when(F.col("completed_time").isNull(), 1)).alias("_open"),
        F.count(F.lit(1)).alias("task_runs"),
        F.bool_and(F.col("state") == "SCHEDULED").alias("_all_scheduled"),
    )
    joined = spans.join(last_attempt, "graph_run_id")
    state = (
        F.when(F.col("_all_scheduled"), "SCHEDULED")
        .when(F.col("_open") > 0, "EXECUTING")
        .when(F.col("_failed"), "FAILED")
        .otherwise("SUCCEEDED")
    )
    return joined.select(
        "graph_run_id",
        "scheduled_time",
        F.when(F.col("_open") == 0, F.col("_max_done")).alias("completed_time"),
        "task_runs",
        state.alias("state"),
        state.isin("FAILED", "SUCCEEDED").alias("is_complete"),
    )


def queries_recent(query_history: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """Statements started in the hour before ``as_of``, newest first."""
    t = timestamp_literal(as_of)
    window = F.col("start_time").between(F.timestamp_add("HOUR", F.lit(-1), t), t)
    return (
        query_history.where(window)
        .orderBy(F.col("start_time").desc(), F.col("query_id").desc())
        .limit(limit)
    )


def task_failure_summary(task_history: DataFrame) -> DataFrame:
    """Daily outcome counts, retries and failure rate per task."""
    runs = task_history.where(F.col("state") != "SCHEDULED")

    def n(cond):
        return F.count(F.when(cond, 1))

    out = runs.groupBy(F.to_date("scheduled_time").alias("run_date"), "name").agg(
        n(F.col("state") == "SUCCEEDED").alias("succeeded"),
        n(F.col("state") == "FAILED").alias("failed"),
        n(F.col("state") == "SKIPPED").alias("skipped"),
        n(F.col("attempt_number") > 1).alias("retries"),
    )
    finished = F.col("succeeded") + F.col("failed")
    return out.withColumn(
        "failure_rate",
        F.when(finished > 0, F.col("failed").cast("double") / finished.cast("double")),
    )


def _seconds_between(a: str, b: str):
    return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)).cast("double") / 1e6


def task_run_durations(task_history: DataFrame) -> DataFrame:
    """How long finished runs took and waited to start, per task."""
    runs = task_history.where(
        F.col("state").isin("SUCCEEDED", "FAILED")
        & F.col("query_start_time").isNotNull()
        & F.col("completed_time").isNotNull()
    ).select(
        "name",
        _seconds_between("query_start_time", "completed_time").alias("d"),
        _seconds_between("scheduled_time", "query_start_time").alias("w"),
    )
    summary = runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("d").alias("avg_seconds"),
        F.max("d").alias("max_seconds"),
        F.avg("w").alias("avg_wait_seconds"),
    )
    return summary.join(_medians(runs), summary["name"].eqNullSafe(F.col("of"))).select(
        "name", "runs", "avg_seconds", "max_seconds", "median_seconds", "avg_wait_seconds"
    )


def _medians(runs: DataFrame) -> DataFrame:
    """The exact lower median ``median_seconds`` of ``d`` for each ``name``, as ``of``.

    Durations are counted by whole second first, which tells the second that
    holds the median; only that second's durations are then ranked.
    """
    runs = runs.select(F.col("name").alias("of"), "d", F.floor("d").alias("second"))
    by_name = Window.partitionBy("of")
    n = F.sum("n").over(by_name)
    upto = F.sum("n").over(by_name.orderBy("second"))
    middle = (
        runs.groupBy("of", "second")
        .agg(F.count("*").alias("n"))
        .select(F.col("of").alias("name"), F.col("second").alias("s"), ((n + 1) / 2).cast("bigint").alias("rank"),
                (upto - F.col("n")).alias("before"), upto.alias("upto"))
        .where("before < rank AND rank <= upto")
    )
    reached = F.col("before") + F.sum("n").over(by_name.orderBy("d"))
    return (
        runs.join(middle, F.expr("of <=> name AND second = s"))
        .groupBy("of", "d", "rank", "before")
        .agg(F.count("*").alias("n"))
        .withColumn("reached", reached)
        .where("reached >= rank")
        .groupBy("of")
        .agg(F.min("d").alias("median_seconds"))
    )


def slow_queries(query_history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest finished statements of each user."""
    rows = query_history.where(F.col("total_elapsed_time").isNotNull())
    w = Window.partitionBy("user_name").orderBy(
        F.col("total_elapsed_time").desc(), F.col("query_id").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "user_name",
            F.col("rank").cast("int"),
            "query_id",
            "query_type",
            "total_elapsed_time",
            "start_time",
            F.substring("query_text", 1, 200).alias("query_text_prefix"),
        )
    )


def query_patterns(query_history: DataFrame) -> DataFrame:
    """Statements grouped by text shape, with their cost and failures."""
    return query_history.groupBy(statement_fingerprint("query_text").alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.zeroifnull(F.sum("total_elapsed_time")).cast("bigint").alias("total_elapsed_ms"),
        F.count(F.when(F.col("execution_status") == "FAIL", 1)).alias("failed"),
        F.min("start_time").alias("first_seen"),
    )


def latest(df: DataFrame, column: str):
    """The latest value of a timestamp column: one scalar, used as a default
    ``as_of`` so that a report describes the end of the log it is given."""
    return df.agg(F.max(column)).first()[0]
