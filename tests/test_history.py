"""Truck files kept as a history, and order totals spread over lines."""

import datetime as dt
from decimal import Decimal

from roadside.operators.allocation import order_totals_by_line
from roadside.operators.history import daily_sales_in_force
from roadside.plans import reports
from roadside.plans.history import deliver_trucks
from roadside.plans.lake import Lake
from roadside.sources.raw import Sources

SPRING, AUTUMN = dt.date(2023, 4, 1), dt.date(2023, 10, 1)


def test_truck_periods_do_not_depend_on_the_order_of_files(spark):
    schema = "truck_id long, primary_city string, franchise_id long"
    first = [(1, "Oslo", 7), (2, None, 7), (3, "Rome", 7)]
    second = [(1, "Bonn", 7), (2, None, 7), (4, "Lima", 8), (4, "Lima", 8)]  # without truck 3
    files = {None: first, SPRING: second, AUTUMN: first}
    want = [
        (1, "Bonn", 7, SPRING, AUTUMN), (1, "Oslo", 7, AUTUMN, None), (1, "Oslo", 7, None, SPRING),
        (2, None, 7, None, None), (3, "Rome", 7, None, None), (4, "Lima", 8, SPRING, None),
    ]
    for order in ([None, SPRING, AUTUMN, SPRING, None], [AUTUMN, None, SPRING]):
        lake = Lake.fresh(spark, "test-trucks")
        for since in order:
            history = deliver_trucks(lake, spark.createDataFrame(files[since], schema), since)
        assert sorted((tuple(r) for r in history.collect()), key=str) == sorted(want, key=str)
    history = deliver_trucks(lake, spark.createDataFrame([], schema), SPRING)
    assert history.count() == len(want)


def test_sales_stay_with_the_city_served(spark, data_root):
    src = Sources(spark, f"{data_root}/sf0.001")
    lake = Lake.fresh(spark, "test-cities")
    deliver_trucks(lake, src.truck)
    history = deliver_trucks(lake, src.truck.selectExpr("* EXCEPT (primary_city)", "'Elsewhere' AS primary_city"), SPRING)
    sales = daily_sales_in_force(
        src.order_detail, src.order_header, history, src.franchise, src.locations, src.menu
    )
    usual = reports.daily_sales(spark, f"{data_root}/sf0.001")
    assert {r[0] for r in sales.where(f"date >= '{SPRING}'").select("city_name").distinct().collect()} == {"Elsewhere"}
    before = f"date < '{SPRING}'"
    assert sorted(sales.where(before).collect()) == sorted(usual.where(before).collect())
    per_date = [sorted(map(tuple, s.groupBy("date").agg({"daily_sales": "sum"}).collect())) for s in (sales, usual)]
    assert per_date[0] == per_date[1]


def test_shares_add_up_to_the_total(spark):
    headers = [(1, "10"), (1, "10"), (2, "-0.0001"), (3, "1"), (4, "-9.99"), (5, "3"), (6, "8")]
    lines = [
        (10, 1, "1"), (11, 1, "1"), (12, 1, "1"), (12, 1, "1"),
        (20, 2, "5"), (21, 2, "5"),
        (30, 3, None), (31, 3, "0"), (32, 3, None),
        (40, 4, "-3"), (41, 4, "-6"), (42, 4, None),
        (50, 5, "4"), (51, 5, "-1"),
        (90, 9, "1"),
    ]
    header = spark.createDataFrame(headers, "order_id long, order_total string").selectExpr(
        "order_id", "CAST(order_total AS DECIMAL(38,4)) AS order_total")
    detail = spark.createDataFrame(lines, "order_detail_id long, order_id long, price string").selectExpr(
        "order_detail_id", "order_id", "1L AS menu_item_id", "CAST(price AS DECIMAL(38,4)) AS price")
    got = {r["order_detail_id"]: r["total_share"] for r in order_totals_by_line(header, detail).collect()}
    want = {
        10: "3.3334", 11: "3.3333", 12: "3.3333", 20: "0", 21: "-0.0001", 30: "0.3334", 31: "0.3333", 32: "0.3333",
        40: "-3.33", 41: "-6.66", 42: "0", 50: "4", 51: "-1",
    }
    assert got == {line: Decimal(share) for line, share in want.items()}
