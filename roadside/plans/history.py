"""The history table of the trucks, kept from delivered truck files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.operators.history import periods
from roadside.plans.lake import Lake

# Partition of the file that is in force from the start.
_START = dt.date(1000, 1, 1)
_SINCE = "_in_force_since"


def deliver_trucks(lake: Lake, trucks: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Take in a truck file that is in force since a date (None: from the
    start), and return the history table ``harmonized.truck_history``.

    Each file is kept in ``harmonized.truck_deliveries``, and the history is
    derived from all of them.  Files may therefore arrive in any order; one
    that arrives again takes the place of the earlier file of its date, and
    changes nothing if it is the same.  A file without rows is ignored.  After
    a stop, call it again.
    """
    table = ("harmonized", "truck_deliveries")
    lake.create_table(*table, trucks.schema, _SINCE, "date")
    columns = [c for c in lake.columns(*table) if c != _SINCE]
    rows = trucks.select(*columns).withColumn(_SINCE, F.lit(since or _START))
    staged, _, parts = lake.stage(rows, *table, uuid.uuid4().hex, _SINCE)
    lake.publish(*table, _SINCE, staged, list(parts))
    files = lake.table(*table).withColumn(_SINCE, F.nullif(_SINCE, F.lit(_START)))
    return lake.save("harmonized", "truck_history", periods(files, "truck_id", _SINCE))
