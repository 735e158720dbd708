"""Unit conversions and text parsing on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadside.functions.keysets import KeySet
from roadside.functions import text, units


def test_temperature_and_precipitation_conversions(spark):
    df = spark.createDataFrame(
        [(Decimal("32.0"),), (Decimal("212.0"),), (Decimal("-40.0"),), (Decimal("35.0"),), (None,)],
        "f decimal(4,1)",
    )
    rows = df.select(
        units.fahrenheit_to_celsius("f").alias("c"),
        units.fahrenheit_to_celsius_decimal("f").alias("cd"),
    ).collect()
    assert rows[0]["c"] == 0.0 and rows[1]["c"] == 100.0 and rows[2]["c"] == -40.0
    assert abs(rows[3]["c"] - 1.6667) < 1e-4 and rows[4]["c"] is None
    assert [r["cd"] for r in rows] == [
        Decimal("0.0000"), Decimal("100.0000"), Decimal("-40.0000"), Decimal("1.6667"), None
    ]
    mm = spark.createDataFrame([(Decimal("1.2345"),), (None,)], "i decimal(10,4)").select(
        units.inch_to_millimeter("i").alias("mm")
    ).collect()
    assert mm[0]["mm"] == Decimal("31.3563") and mm[1]["mm"] is None


def test_sql_functions_match_column_forms(spark):
    names = units.register_sql_functions(spark)
    assert len(names) == 3
    row = spark.sql(
        "SELECT inch_to_millimeter_udf(1.2345) AS mm, fahrenheit_to_celsius_udf(212) AS c, "
        "fahrenheit_to_celsius_decimal_udf(35) AS cd"
    ).first()
    assert row["mm"] == Decimal("31.3563") and row["c"] == 100.0 and row["cd"] == Decimal("1.6667")


def test_vectorized_udf_keeps_nulls(spark):
    udf = units.fahrenheit_to_celsius_udf()
    rows = spark.createDataFrame([(212.0,), (None,)], "f double").select(udf("f").alias("c")).collect()
    assert rows[0]["c"] == 100.0 and rows[1]["c"] is None


def test_parse_amount_and_timestamp(spark):
    # Made-up header text values, including deliberately malformed ones.
    cases = [
        (" 12.5 ", Decimal("12.5000"), False),
        ("-3", Decimal("-3.0000"), False),
        ("+0.1234", Decimal("0.1234"), False),
        ("1.23456", None, True),
        ("12,50", None, True),
        ("", None, False),
        ("   ", None, False),
        (None, None, False),
        ("abc", None, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    value, bad = text.parse_amount("s")
    got = df.select(value.alias("v"), bad.alias("b")).collect()
    assert [(r["v"], bool(r["b"])) for r in got] == [(c[1], c[2]) for c in cases]

    stamps = [
        ("2024-02-29 10:11:12", dt.datetime(2024, 2, 29, 10, 11, 12), False),
        ("2024-01-01 00:00:00.5", dt.datetime(2024, 1, 1, 0, 0, 0, 500000), False),
        ("2023-02-29 10:11:12", None, True),
        ("2024-01-01 24:00:00", None, True),
        ("2024-01-01T10:00:00", None, True),
        ("2024-01-01 10:00:00.1234567", None, True),
        ("", None, False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in stamps], "s string")
    value, bad = text.parse_timestamp("s")
    got = df.select(value.alias("v"), bad.alias("b")).collect()
    assert [(r["v"], bool(r["b"])) for r in got] == [(c[1], c[2]) for c in stamps]


def test_statement_fingerprint(spark):
    df = spark.createDataFrame(
        [
            ("select *  from t where a = 'it''s' and b = 42",),
            ("SELECT * FROM t WHERE a = 'x' AND b = 7",),
            ("select col2, t_3 from x9 limit 10",),
        ],
        "q string",
    )
    got = [r[0] for r in df.select(text.statement_fingerprint("q")).collect()]
    assert got[0] == got[1] == "SELECT * FROM T WHERE A = ? AND B = ?"
    assert got[2] == "SELECT COL2, T_3 FROM X9 LIMIT ?"
    assert df.select(F.count_distinct(text.statement_fingerprint("q"))).first()[0] == 2


def test_registered_function_called_by_name_in_an_aggregate(spark, data_root):
    from roadside.operators import metrics
    from roadside.sources.raw import Sources

    spark.sql("CREATE DATABASE IF NOT EXISTS conversions")
    units.register_sql_functions(spark, "conversions")
    src = Sources(spark, f"{data_root}/sf0.001")
    readings = metrics.city_weather_readings(src.history_day, src.postal_codes, src.country)
    native = metrics.daily_weather(readings)
    by_name = metrics.daily_weather(readings, functions_db="conversions")
    assert native.exceptAll(by_name).count() == 0 and by_name.exceptAll(native).count() == 0


def test_recommended_session_settings_apply(spark):
    from roadside import session

    before = {k: spark.conf.get(k, None) for k in session.RECOMMENDED_CONF}
    session.apply_recommended_conf(spark)
    try:
        assert all(spark.conf.get(k) == v for k, v in session.RECOMMENDED_CONF.items())
        assert session.checkpoint_root(spark)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("max_rows", [100, 1])
def test_key_sets_hold_exactly_their_keys(spark, max_rows):
    """Packed or not, whatever the size and sign of the keys."""
    rows = spark.createDataFrame([(k,) for k in (-5000, -1, 0, 63, 63, 64, 1023, None)], "k bigint")
    asked = [-5000, -4999, -1, 0, 1, 63, 64, 1023, 1024, 9_000_000_001, None]
    keys = KeySet(rows, ["k"], max_rows)
    assert (keys.count, keys.packed) == (6, max_rows > 1)
    found = keys.mark(spark.createDataFrame([(k,) for k in asked], "k bigint"), "found")
    assert {r["k"] for r in found.where("found").collect()} == {-5000, -1, 0, 63, 64, 1023}
    assert found.count() == len(asked)


def test_many_neighbouring_keys_take_few_rows(spark):
    keys = KeySet(spark.range(50_000), ["id"], 1000)
    assert keys.is_small and keys.count == 50_000 and keys.members.count() == 49
