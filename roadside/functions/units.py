"""Unit conversions for weather readings.

They are native column expressions, so they run inside whole-stage codegen;
``register_sql_functions`` also makes them callable by qualified name from
SQL, and ``fahrenheit_to_celsius_udf`` is the vectorized Python form for
callers that need a Python function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Conversion constants: degrees Fahrenheit at water's freezing point, the size
# of a Celsius degree in Fahrenheit degrees, and millimetres per inch.
FAHRENHEIT_FREEZING = 32
FAHRENHEIT_PER_CELSIUS = 1.8
MILLIMETERS_PER_INCH = "25.4"

CONVERSION_TYPE = DecimalType(35, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(temp_f: Column | str) -> Column:
    """(°F − 32) / 1.8 as a double; NULL stays NULL."""
    return (_col(temp_f).cast("double") - FAHRENHEIT_FREEZING) / FAHRENHEIT_PER_CELSIUS


def fahrenheit_to_celsius_decimal(temp_f: Column | str) -> Column:
    """(°F − 32) × 5 / 9 in exact decimal arithmetic, rounded half away from
    zero to 4 places, as decimal(35,4)."""
    f = _col(temp_f).cast(CONVERSION_TYPE)
    exact = (f - F.lit(FAHRENHEIT_FREEZING).cast("decimal(2,0)")) * F.lit(5).cast("decimal(1,0)")
    return F.round(exact / F.lit(9).cast("decimal(1,0)"), 4).cast(CONVERSION_TYPE)


def inch_to_millimeter(inches: Column | str) -> Column:
    """inches × 25.4 as decimal(35,4), rounded half away from zero to 4 places."""
    exact = _col(inches).cast(CONVERSION_TYPE) * F.lit(MILLIMETERS_PER_INCH).cast("decimal(3,1)")
    return F.round(exact, 4).cast(CONVERSION_TYPE)


def inch_to_millimeter_exact(inches: Column | str) -> Column:
    """inches × 25.4 without rounding, keeping the input's exact scale plus one."""
    return _col(inches) * F.lit(MILLIMETERS_PER_INCH).cast("decimal(3,1)")


def register_sql_functions(spark: SparkSession, database: str | None = None) -> list[str]:
    """Create SQL functions for the conversions, callable by qualified name.

    SQL-bodied functions are inlined by the optimizer, so calling them by name
    inside an aggregate costs nothing over the native expression.
    """
    prefix = f"{database}." if database else ""
    statements = {
        f"{prefix}inch_to_millimeter_udf": (
            "(inch DECIMAL(35,4)) RETURNS DECIMAL(35,4) "
            "RETURN CAST(ROUND(inch * 25.4, 4) AS DECIMAL(35,4))"
        ),
        f"{prefix}fahrenheit_to_celsius_udf": (
            "(temp_f DOUBLE) RETURNS DOUBLE RETURN (temp_f - 32) / 1.8"
        ),
        f"{prefix}fahrenheit_to_celsius_decimal_udf": (
            "(temp_f DECIMAL(35,4)) RETURNS DECIMAL(35,4) "
            "RETURN CAST(ROUND((temp_f - 32) * 5 / 9, 4) AS DECIMAL(35,4))"
        ),
    }
    for name, body in statements.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {name}{body}")
    return list(statements)


def _celsius_batch(temp_f: pd.Series) -> pd.Series:
    return (temp_f.astype("float64") - FAHRENHEIT_FREEZING) / FAHRENHEIT_PER_CELSIUS


def fahrenheit_to_celsius_udf():
    """A vectorized (Arrow-batched) Python UDF form of the conversion, for
    callers that need a Python function; NULL stays NULL."""
    return F.pandas_udf(_celsius_batch, "double")
