"""Models of city demand: weather regression, a short-range forecast and
clusters of cities with similar demand profiles.

Fits use sufficient statistics computed by ordinary aggregates, so the data
never leaves the executors; only per-city coefficients (a handful of numbers
per city) are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY = ["city_name", "country_desc"]
MIN_TRAINING_ROWS = 30
# A determinant below this fraction of the product of the variances means the
# two regressors are (numerically) collinear and the fit is not unique.
COLLINEAR_TOLERANCE = 1e-10


def _training_rows(city_metrics: DataFrame) -> DataFrame:
    return city_metrics.where(
        F.col("daily_sales").isNotNull()
        & F.col("avg_temperature_fahrenheit").isNotNull()
        & F.col("avg_precipitation_inches").isNotNull()
    ).select(
        *CITY,
        F.col("daily_sales").cast("double").alias("y"),
        F.col("avg_temperature_fahrenheit").cast("double").alias("x1"),
        F.col("avg_precipitation_inches").cast("double").alias("x2"),
    )


def sales_weather_regression(
    city_metrics: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Per city, least squares of daily sales on temperature and precipitation.

    One pass over the rows: Spark's variances and covariances are centred as
    they are merged, which avoids the cancellation of raw sums of squares.  The
    2x2 normal equations are solved in closed form; coefficients are NULL when
    the fit is not unique.
    """
    n = F.count(F.lit(1))
    s = _training_rows(city_metrics).groupBy(*CITY).agg(
        n.alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        (F.var_pop("x1") * n).alias("s11"),
        (F.var_pop("x2") * n).alias("s22"),
        (F.covar_pop("x1", "x2") * n).alias("s12"),
        (F.covar_pop("x1", "y") * n).alias("s1y"),
        (F.covar_pop("x2", "y") * n).alias("s2y"),
        (F.var_pop("y") * n).alias("syy"),
    ).where(F.col("n") >= min_rows)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = det > F.lit(COLLINEAR_TOLERANCE) * F.col("s11") * F.col("s22")
    b1 = F.when(unique, (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det)
    b2 = F.when(unique, (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det)
    fitted = s.select(*CITY, "n", "my", "m1", "m2", "s11", "s22", "s1y", "s2y", "syy",
                      b1.alias("b_temp"), b2.alias("b_precip"))
    # Without a unique fit, the one regressor that varies explains as much.
    single = (
        F.when(F.col("s11") > 0, F.col("s1y") * F.col("s1y") / F.col("s11"))
        .when(F.col("s22") > 0, F.col("s2y") * F.col("s2y") / F.col("s22"))
        .otherwise(0.0)
    )
    explained = F.coalesce(F.col("b_temp") * F.col("s1y") + F.col("b_precip") * F.col("s2y"), single)
    sse = F.col("syy") - explained
    return fitted.select(
        *CITY,
        "n",
        (F.col("my") - F.col("b_temp") * F.col("m1") - F.col("b_precip") * F.col("m2")).alias(
            "intercept"
        ),
        "b_temp",
        "b_precip",
        F.when(F.col("syy") > 0, 1 - F.greatest(sse, F.lit(0.0)) / F.col("syy")).alias("r2"),
    )


FORECAST_HORIZON_DAYS = 7
FORECAST_HISTORY_WEEKS = 8


def daily_sales_forecast(
    city_metrics: DataFrame,
    weather: DataFrame,
    horizon_days: int = FORECAST_HORIZON_DAYS,
    history_weeks: int = FORECAST_HISTORY_WEEKS,
) -> DataFrame:
    """Forecast each city's sales for the days after its last day of sales.

    The base is the city's average daily sales over the last
    ``history_weeks`` weeks, scaled by the forecast weekday's factor (that
    weekday's average over the whole history against the overall average);
    it is adjusted by the city's weather regression for the forecast day's
    weather (from ``weather``) against the average weather of those weeks.
    Without a usable fit or forecast weather the adjustment is 0.
    """
    sales = city_metrics.select(*CITY, "date", F.col("daily_sales").cast("double").alias("s"),
                                F.col("avg_temperature_fahrenheit").cast("double").alias("t"),
                                F.col("avg_precipitation_inches").cast("double").alias("p"))
    last = sales.groupBy(*CITY).agg(F.max("date").alias("origin"))
    recent = sales.join(last, CITY).where(
        F.col("date") > F.date_sub("origin", 7 * history_weeks)
    )
    level = recent.groupBy(*CITY).agg(
        F.avg("s").alias("level"), F.count(F.lit(1)).alias("basis_days"),
        F.avg("t").alias("mt"), F.avg("p").alias("mp"),
    )
    # Weekday factors come from the city's whole history, where each weekday
    # has many samples; the level comes from the recent weeks only.
    overall = sales.groupBy(*CITY).agg(F.avg("s").alias("_all"))
    by_weekday = (
        sales.groupBy(*CITY, F.dayofweek("date").alias("dow"))
        .agg(F.avg("s").alias("_dow"))
        .join(overall, CITY)
        .select(*CITY, "dow",
                F.when(F.col("_all") != 0, F.col("_dow") / F.col("_all")).otherwise(1.0)
                .alias("factor"))
    )
    recent_weather = level.select(*CITY, "mt", "mp")
    fit = sales_weather_regression(city_metrics).select(*CITY, "b_temp", "b_precip")
    horizon = F.sequence(F.lit(1), F.lit(int(horizon_days)))
    days = last.select(*CITY, "origin", F.explode(horizon).alias("horizon")).withColumn(
        "forecast_date", F.date_add("origin", F.col("horizon"))
    )
    future_weather = weather.select(
        *CITY,
        F.col("date").alias("forecast_date"),
        F.col("avg_temperature_fahrenheit").cast("double").alias("ft"),
        F.col("avg_precipitation_inches").cast("double").alias("fp"),
    )
    joined = (
        days.withColumn("dow", F.dayofweek("forecast_date"))
        .join(by_weekday, CITY + ["dow"], "left")
        .join(level.select(*CITY, "level", "basis_days"), CITY, "left")
        .join(recent_weather, CITY, "left")
        .join(fit, CITY, "left")
        .join(future_weather, CITY + ["forecast_date"], "left")
    )
    adjust = F.coalesce(F.col("b_temp") * (F.col("ft") - F.col("mt")), F.lit(0.0)) + F.coalesce(
        F.col("b_precip") * (F.col("fp") - F.col("mp")), F.lit(0.0)
    )
    return joined.select(
        *CITY,
        "forecast_date",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(
            F.coalesce(F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0))
            + adjust,
            F.lit(0.0),
        ).alias("forecast_sales"),
        F.coalesce(F.col("basis_days"), F.lit(0)).cast("bigint").alias("basis_days"),
        F.col("ft").alias("forecast_temperature_fahrenheit"),
        F.col("fp").alias("forecast_precipitation_inches"),
    )


def city_demand_profiles(lines: DataFrame, city_metrics: DataFrame) -> DataFrame:
    """Per city: the share of sales in each hour of the day (24 columns) and
    the correlation of daily sales with temperature and with precipitation."""
    hourly = lines.groupBy(
        F.col("primary_city").alias("city_name"),
        F.col("country").alias("country_desc"),
        F.hour("order_ts").alias("hour"),
    ).agg(F.zeroifnull(F.sum("price")).cast("double").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy(*CITY))
    shares = hourly.withColumn(
        "share", F.when(total != 0, F.col("sales") / total).otherwise(F.lit(0.0))
    ).groupBy(*CITY).pivot("hour", list(range(24))).agg(F.first("share"))
    shares = shares.select(
        *CITY, *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)]
    )
    corr = _training_rows(city_metrics).groupBy(*CITY).agg(
        F.coalesce(F.corr("y", "x1"), F.lit(0.0)).alias("temp_corr"),
        F.coalesce(F.corr("y", "x2"), F.lit(0.0)).alias("precip_corr"),
    )
    return shares.join(corr, CITY, "left").fillna(0.0, ["temp_corr", "precip_corr"])


def city_demand_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of city demand profiles (Spark ML, distributed).

    Returns each city with its cluster, its peak sales hour and its weather
    correlations.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feature_cols = [f"h{h:02d}" for h in range(24)] + ["temp_corr", "precip_corr"]
    data = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(profiles)
    k = max(1, min(k, profiles.count()))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    clustered = model.transform(data)
    hours = F.array(*[F.struct(F.col(f"h{h:02d}").alias("s"), F.lit(h).alias("h"))
                      for h in range(24)])
    return clustered.select(
        *CITY,
        F.col("cluster").cast("int").alias("cluster"),
        F.array_max(hours)["h"].cast("int").alias("peak_hour"),
        "temp_corr",
        "precip_corr",
    )
