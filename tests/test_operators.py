"""Operators without reference SQL, checked against brute force, exact
answers or known fits; and the shape of the flagship plan."""

import contextlib
import datetime as dt
import io
import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadside.operators import modeling, sessions, sketches, suggestions
from roadside.plans import reports
from roadside.sources.raw import Sources


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    df = pd.DataFrame(rows, columns=["order_id", "truck_id", "order_ts", "order_amount"])
    df = df.drop_duplicates("order_id")
    df = df[df.truck_id.notna()]
    for truck, g in df.groupby("truck_id"):
        g = g.sort_values("order_ts")
        start = last = None
        n, amount = 0, Decimal(0)
        for ts, amt in zip(g.order_ts, g.order_amount):
            if last is not None and ts - last > gap:
                out.append((truck, start, last + gap, n, amount))
                start, n, amount = None, 0, Decimal(0)
            start = start or ts
            last, n, amount = ts, n + 1, amount + amt
        out.append((truck, start, last + gap, n, amount))
    return sorted((int(t), s, e, n, a) for t, s, e, n, a in out)


def test_truck_sessions_match_brute_force_across_midnight(spark):
    base = dt.datetime(2024, 3, 1, 23, 20)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, 1, base, Decimal("1.0")),
        (2, 1, base + 30 * m, Decimal("2.0")),            # gap of exactly 30 min: same session
        (3, 1, base + 60 * m + dt.timedelta(microseconds=1), Decimal("3.0")),  # new, next day
        (4, 1, base + 60 * m + dt.timedelta(microseconds=1), Decimal("4.0")),  # equal time
        (4, 1, base + 60 * m + dt.timedelta(microseconds=1), Decimal("4.0")),  # repeated row
        (5, 2, base + 39 * m, Decimal("5.0")),            # another truck, after midnight
        (6, 2, base + 70 * m, Decimal("6.0")),
        (7, None, base, Decimal("7.0")),                  # no truck: left out
        (8, 1, base + 24 * 60 * m, Decimal("8.0")),       # a day later
    ]
    header = spark.createDataFrame(
        rows, "order_id bigint, truck_id bigint, order_ts timestamp_ntz, order_amount decimal(38,4)"
    )
    got = sorted(tuple(r) for r in sessions.truck_service_sessions(header).select(
        "truck_id", "session_start", "session_end", "orders", "amount").collect())
    assert got == _brute_sessions(rows)


def test_sketches_within_their_bounds(spark, data_root):
    src = Sources(spark, f"{data_root}/sf0.01")
    orders = src.order_header.dropDuplicates(["order_id"]).join(
        src.truck.select("truck_id", "primary_city", "country"), "truck_id")
    exact = orders.groupBy("primary_city", "country", F.trunc("order_ts", "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact"))
    est = sketches.approx_distinct_customers(src.order_header, src.truck)
    for r in est.join(exact, ["primary_city", "country", "month"]).collect():
        tol = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["customers_estimate"] - r["exact"]) <= tol

    q = sketches.approx_order_total_quantiles(src.order_header, src.truck)
    totals = orders.select("primary_city", "country", F.col("order_total").cast("double").alias("t")).toPandas()
    for r in q.collect():
        values = np.sort(totals[(totals.primary_city == r["primary_city"])
                                & (totals.country == r["country"])].t.to_numpy())
        n = len(values)
        assert r["orders"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_v = values[math.ceil(p * n) - 1]
            ranks = np.nonzero(values == r[col])[0]
            rank_ok = len(ranks) and min(abs(k + 1 - math.ceil(p * n)) for k in ranks) <= 0.01 * n
            assert rank_ok or abs(r[col] - exact_v) <= 0.05 * abs(exact_v)

    top = {r["menu_item_id"]: r["lines_estimate"] for r in sketches.approx_top_items(src.order_detail).collect()}
    counts = src.order_detail.groupBy("menu_item_id").count().toPandas()
    n = counts["count"].sum()
    for item, c in zip(counts.menu_item_id, counts["count"]):
        if c >= 0.01 * n:
            assert abs(top[item] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert item not in top


def _metrics_frame(spark, rows):
    return spark.createDataFrame(rows, "city_name string, country_desc string, date date, "
                                       "daily_sales decimal(38,4), avg_temperature_fahrenheit decimal(18,2), "
                                       "avg_precipitation_inches decimal(18,2)")


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    rows, xs = [], []
    start = dt.date(2024, 1, 1)
    for i in range(60):
        t, p = float(rng.uniform(30, 90)), float(rng.uniform(0, 2))
        y = 500 + 4.0 * t - 120 * p + float(rng.normal(0, 5))
        rows.append(("A", "X", start + dt.timedelta(days=i), Decimal(f"{y:.4f}"),
                     Decimal(f"{t:.2f}"), Decimal(f"{p:.2f}")))
        xs.append((float(Decimal(f"{t:.2f}")), float(Decimal(f"{p:.2f}")), float(Decimal(f"{y:.4f}"))))
    # A city whose precipitation is constant: its fit is not unique.
    for i in range(40):
        rows.append(("B", "X", start + dt.timedelta(days=i), Decimal("100"), Decimal(f"{50 + i}.00"),
                     Decimal("0.50")))
    # A city with too few rows is left out.
    rows.append(("C", "X", start, Decimal("1"), Decimal("50.00"), Decimal("0.10")))
    fit = {r["city_name"]: r for r in modeling.sales_weather_regression(_metrics_frame(spark, rows)).collect()}
    assert set(fit) == {"A", "B"}
    a = np.array(xs)
    design = np.column_stack([np.ones(len(a)), a[:, 0], a[:, 1]])
    coef, *_ = np.linalg.lstsq(design, a[:, 2], rcond=None)
    resid = a[:, 2] - design @ coef
    r2 = 1 - resid @ resid / ((a[:, 2] - a[:, 2].mean()) @ (a[:, 2] - a[:, 2].mean()))
    got = fit["A"]
    assert got["n"] == 60
    assert np.allclose([got["intercept"], got["b_temp"], got["b_precip"], got["r2"]],
                       [coef[0], coef[1], coef[2], r2], rtol=1e-6)
    assert fit["B"]["b_temp"] is None and fit["B"]["b_precip"] is None


def test_forecast_repeats_a_weekly_pattern(spark):
    start = dt.date(2024, 1, 1)
    rows = [("A", "X", start + dt.timedelta(days=i), Decimal(100 + 10 * ((start + dt.timedelta(days=i)).weekday())),
             Decimal("60.00"), Decimal("0.00")) for i in range(70)]
    metrics = _metrics_frame(spark, rows)
    weather = metrics.select("city_name", "country_desc", "date", "avg_temperature_fahrenheit",
                             "avg_precipitation_inches").limit(0)
    out = modeling.daily_sales_forecast(metrics, weather).orderBy("horizon").collect()
    assert [r["horizon"] for r in out] == list(range(1, 8))
    for r in out:
        assert abs(r["forecast_sales"] - (100 + 10 * r["forecast_date"].weekday())) < 1e-9


def test_clusters_separate_distinct_profiles(spark):
    rows = []
    for i in range(6):
        share = [0.0] * 24
        share[8 if i < 3 else 20] = 1.0
        rows.append((f"c{i}", "X", *share, 0.0, 0.0))
    cols = ["city_name", "country_desc"] + [f"h{h:02d}" for h in range(24)] + ["temp_corr", "precip_corr"]
    profiles = spark.createDataFrame(rows, cols)
    got = {r["city_name"]: (r["cluster"], r["peak_hour"])
           for r in modeling.city_demand_clusters(profiles, k=2).collect()}
    assert len({got[f"c{i}"][0] for i in range(3)}) == 1
    assert len({got[f"c{i}"][0] for i in range(3, 6)}) == 1
    assert got["c0"][0] != got["c5"][0] and got["c0"][1] == 8 and got["c5"][1] == 20


def test_flagship_plan_prunes_and_stays_native(spark, data_root):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        reports.daily_city_metrics(spark, f"{data_root}/sf0.01").explain()
    plan = buffer.getvalue()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    history_scan = [line for line in plan.splitlines() if "history_day" in line]
    assert history_scan and all("doy_std" not in line and "tot_snowfall_in" not in line
                                for line in history_scan)


def test_forecast_holds_up_on_held_out_days(spark, data_root):
    """Forecast the week after a cut-off from the data before it; the error is
    no worse than a trailing eight-week mean's (within 5%)."""
    root = f"{data_root}/sf0.01"
    metrics_all = reports.daily_city_metrics(spark, root)
    cut = dt.date(2024, 11, 30)
    train = metrics_all.where(F.col("date") <= F.lit(cut))
    forecast = modeling.daily_sales_forecast(train, reports.daily_weather(spark, root))
    actual = metrics_all.where(F.col("date") > F.lit(cut)).select(
        "city_name", "country_desc", F.col("date").alias("forecast_date"),
        F.col("daily_sales").cast("double").alias("actual"))
    mean = train.where(F.col("date") > F.date_sub(F.lit(cut), 56)).groupBy(
        "city_name", "country_desc").agg(F.avg(F.col("daily_sales").cast("double")).alias("mean"))
    scored = forecast.join(actual, ["city_name", "country_desc", "forecast_date"]).join(
        mean, ["city_name", "country_desc"])
    r = scored.agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] > 0 and r["mae"] <= 1.05 * r["baseline"]


def test_waits_by_open_orders(spark):
    """An order open since the day before, one served at once, equal times,
    and rows that do not count."""
    day = dt.datetime(2024, 3, 1)
    rows = [
        (1, 1, day, "2024-03-03 00:00:00"),
        (2, 1, day + dt.timedelta(days=1), "2024-03-02 00:00:30"),
        (3, 1, day + dt.timedelta(days=1), "2024-03-02 00:00:00"),
        (4, 1, day + dt.timedelta(days=1, seconds=30), "2024-03-02 00:00:30.5"),
        (4, 1, day + dt.timedelta(days=1, seconds=30), "2024-03-02 00:00:30.5"),
        (5, 1, day + dt.timedelta(days=1), "2024-03-01 23:59:59"),
        (6, 1, day, "soon"),
        (7, None, day, "2024-03-03 00:00:00"),
        (8, 2, day, "2024-03-01 00:01:00"),
    ]
    header = spark.createDataFrame(rows, "order_id long, truck_id long, order_ts timestamp_ntz, served_ts string")
    assert sorted(tuple(r) for r in sessions.truck_wait_times(header).collect()) == [
        (1, 0, 1, 172800.0, 172800.0), (1, 1, 3, 30.5 / 3, 30.0), (2, 0, 1, 60.0, 60.0),
    ]


def test_suggestions_follow_taste(spark):
    """Made up for the test: members who eat soups or cakes are offered the
    item of their kind that they have not bought; a new member, what is popular."""
    soups, cakes = [1, 2, 3], [11, 12, 13]
    bought = {m: [i for i in (soups if m % 2 else cakes) if i % 10 != m % 3 + 1] for m in range(1, 13)}
    bought[13] = soups
    orders = [(m, m) for m in bought]
    lines = [(100 * m + i, m, i, 1) for m, items in bought.items() for i in items] + [(9999, 2, 1, -1)]
    got = suggestions.member_item_suggestions(
        spark.createDataFrame(orders, "order_id long, customer_id long"),
        spark.createDataFrame(lines, "order_detail_id long, order_id long, menu_item_id long, quantity long"),
        spark.createDataFrame([(m,) for m in [*bought, 99]], "customer_id long"),
        spark.createDataFrame([(i, str(i)) for i in soups + cakes], "menu_item_id long, menu_item_name string"),
        suggestions=2,
    ).collect()
    offers = {m: [r["menu_item_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["customer_id"] == m] for m in [*bought, 99]}
    for m, items in bought.items():
        assert offers[m] == [i for i in (soups if m % 2 else cakes) if i not in items]
    assert offers[99] == [1, 2]
