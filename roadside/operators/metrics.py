"""Daily sales and weather per city, and their join: the daily city metrics.

Both sides are reduced to one row per city-day before they are joined, so the
join never multiplies sales rows by weather rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from roadside.functions.joins import broadcast_small
from roadside.functions.units import (
    FAHRENHEIT_FREEZING,
    FAHRENHEIT_PER_CELSIUS,
    inch_to_millimeter_exact,
)

SALES_TYPE = DecimalType(38, 4)
METRIC_TYPE = DecimalType(18, 2)
KEYS = ["date", "city_name", "country_desc"]

WEATHER_METRICS = [
    "avg_temperature_fahrenheit",
    "avg_temperature_celsius",
    "avg_precipitation_inches",
    "avg_precipitation_millimeters",
    "max_wind_speed_100m_mph",
]
METRICS_COLUMNS = KEYS + ["daily_sales"] + WEATHER_METRICS

READING_KEYS = ["postal_code", "country", "date_valid_std"]
READING_COLUMNS = [
    "postal_code", "country", "date_valid_std", "city_name",
    "avg_temperature_air_2m_f", "tot_precipitation_in", "max_wind_speed_100m_mph",
]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Sum of line prices per order date, truck city and country.

    ``lines`` holds each order line once.  NULL prices are ignored and a day
    whose prices are all NULL sums to 0.  The aggregate runs partially before
    the shuffle, so a busy city costs one row per task, not one per line.
    """
    return lines.groupBy(
        F.col("order_ts_date").alias("date"),
        F.col("primary_city").alias("city_name"),
        F.col("country").alias("country_desc"),
    ).agg(F.zeroifnull(F.sum("price")).cast(SALES_TYPE).alias("daily_sales"))


def city_weather_readings(
    history_day: DataFrame, postal_codes: DataFrame, country: DataFrame
) -> DataFrame:
    """Weather readings joined to their postal code and city.

    Every joined row counts, repeats included.  ``country_desc`` is the
    country's name, which is how trucks name their country.
    """
    postal, cities = broadcast_small(
        postal_codes.select("postal_code", "country"),
        country.select(
            F.col("iso_country"), F.col("city"), F.col("country").alias("country_desc")
        ),
    )
    readings = history_day.select(*READING_COLUMNS)
    return readings.join(postal, ["postal_code", "country"]).join(
        cities,
        (readings["country"] == cities["iso_country"])
        & (readings["city_name"] == cities["city"]),
    ).select(*READING_COLUMNS, "country_desc")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The whole row with the largest ``revision_id`` per postal code, country
    and date; equal ids are told apart by the remaining columns."""
    columns = [c for c in revisions.columns if c != "revision_id"]
    return (
        revisions.groupBy(*READING_KEYS)
        .agg(F.max(F.struct("revision_id", *columns)).alias("latest"))
        .select("latest.*")
    )


def revised_history(history_day: DataFrame, latest: DataFrame) -> DataFrame:
    """``history_day`` with the readings of ``latest`` in place of all those of
    the same postal code, country and date, or added where there are none."""
    kept = history_day.join(latest.select(*READING_KEYS), READING_KEYS, "left_anti")
    return kept.select(*history_day.columns).unionByName(latest.select(*history_day.columns))


def daily_weather(readings: DataFrame, functions_db: str | None = None) -> DataFrame:
    """Average weather per date, city and country over the city's postal codes.

    Units convert per reading, before averaging.  Averages skip NULLs and are
    rounded half away from zero to 2 places; the wind is the unrounded maximum.
    With ``functions_db`` the millimetre conversion calls the SQL function
    registered there by ``register_sql_functions``, by qualified name; Spark
    inlines SQL functions, so the plan is the same as with the native column.
    """
    if functions_db is not None:
        millimeters = F.call_function(
            f"{functions_db}.inch_to_millimeter_udf", F.col("tot_precipitation_in")
        )
    else:
        millimeters = inch_to_millimeter_exact("tot_precipitation_in")
    def rounded_avg(c):
        # Spark's own average of decimals is rounded once before this rounding.
        total, n = F.sum(c).cast("decimal(28,10)"), F.count(c).cast("decimal(24,1)")
        return F.round(F.try_divide(total, n), 2).cast(METRIC_TYPE)

    return readings.groupBy(
        F.col("date_valid_std").alias("date"), "city_name", "country_desc"
    ).agg(
        rounded_avg(F.col("avg_temperature_air_2m_f")).alias("avg_temperature_fahrenheit"),
        _exact_celsius_avg("avg_temperature_air_2m_f").alias("avg_temperature_celsius"),
        rounded_avg(F.col("tot_precipitation_in")).alias("avg_precipitation_inches"),
        rounded_avg(millimeters).alias("avg_precipitation_millimeters"),
        F.max("max_wind_speed_100m_mph").cast(METRIC_TYPE).alias("max_wind_speed_100m_mph"),
    )


def _exact_celsius_avg(temp_f: str):
    """Average of (°F − 32) / 1.8 over non-NULL readings, computed exactly as
    (ΣF − 32n) / (1.8n) in decimals and rounded half away from zero to 2
    places.  Averaging per-reading doubles instead can miss a tie (an average
    that lands exactly on a half cent) by one unit in the last place."""
    n = F.count(temp_f)
    num = (F.sum(temp_f) - F.lit(FAHRENHEIT_FREEZING) * n).cast("decimal(28,10)")
    den = (F.lit(FAHRENHEIT_PER_CELSIUS).cast("decimal(2,1)") * n).cast("decimal(24,1)")
    return F.round(F.try_divide(num, den), 2).cast(METRIC_TYPE)


def readings_for_dates(readings: DataFrame, dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Readings whose date is among ``dates``, each kept as often as it occurs.

    A semi-join: many changed rows sharing a date do not repeat a reading.
    """
    wanted = dates.select(F.col(date_col).alias("_date")).where(F.col("_date").isNotNull())
    return readings.join(
        wanted.distinct(), readings["date_valid_std"] == F.col("_date"), "left_semi"
    )


def daily_city_metrics(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Every sales city-day with its weather; NULL metrics when there is none.

    NULL key parts never match, so such sales rows keep NULL weather.
    """
    return sales.join(weather, KEYS, "left").select(*METRICS_COLUMNS)
