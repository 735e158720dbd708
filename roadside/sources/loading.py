"""Bulk and incremental loads of raw deliveries into the lake's raw tables.

A load appends the rows of files (and, for order tables, delivery years)
not loaded before.  Each loaded row keeps the file it came from, and each
run writes one new ``_load_id`` partition per table.  The run's record in the
``loads`` log lists the units (file, year) it loaded; a unit listed there is
not loaded again, and a run that died before writing its record is redone
under the same load id, replacing its partial output.

A corrected delivery takes the place of earlier ones: of a whole dimension
table, or of a delivery year of an order table.  Replaced rows stay in their
partitions, so that change feeds can tell both versions apart, but no longer
count once the correction's record is written.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadside.functions.joins import broadcast_small
from roadside.plans.lake import Lake
from roadside.session import tasks_sized_for, written_once
from roadside.sources.raw import RAW_TABLES, read_source, source_path

LOAD_LOG = "loads"
LOAD_COL = "_load_id"
FILE_COL = "_source_file"
BOOKKEEPING = (LOAD_COL, FILE_COL)
INITIAL_YEARS = (2021, 2022, 2023)
# What a load of a table without delivery years replaces, and the name of the
# year that rows without one belong to.
WHOLE_TABLE = "all"
NO_YEAR = "none"
# Tables loaded concurrently by one load job.
PARALLEL_LOADS = 4


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by exact, case-sensitive name.

    A schema column without an identically named input column becomes NULL;
    input columns not in the schema are ignored.  Values are cast to the
    schema's types; with ANSI mode a value that cannot be cast fails the job.
    Names are compared in Python because Spark's resolver ignores case.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def committed_load_id(lake: Lake) -> int:
    """The latest committed load id, 0 before any load."""
    last = lake.last_record(LOAD_LOG)
    return int(last["load_id"]) if last else 0


def loaded_units(lake: Lake) -> dict[str, set[tuple]]:
    """Per table, the (file, year) units of every committed load that was not
    undone."""
    units: dict[str, set[tuple]] = {}
    for rec in lake.log_records(LOAD_LOG):
        for table, info in rec["tables"].items():
            undone = set() if info["units"] else set(info.get("replaces", ()))
            before = {unit for unit in units.get(table, ()) if _year_name(unit[-1]) not in undone}
            units[table] = before | {tuple(u) for u in info["units"]}
    return units


def _year_name(year: int | None) -> str:
    return NO_YEAR if year is None else str(year)


def committed_row_counts(lake: Lake, upto: int | None = None) -> dict[str, int]:
    """Rows per raw table over committed loads up to ``upto``, from the log:
    a proven size bound that needs no Spark job.  Rows of replaced delivery
    years are still counted."""
    counts: dict[str, int] = {}
    for rec in lake.log_records(LOAD_LOG):
        if upto is None or int(rec["load_id"]) <= upto:
            for table, info in rec["tables"].items():
                before = 0 if WHOLE_TABLE in info.get("replaces", ()) else counts.get(table, 0)
                counts[table] = before + int(info["rows"])
    return counts


def loaded_order_ids(lake: Lake, table: str, after: int, upto: int) -> tuple[int | None, int | None] | None:
    """Smallest and largest order id that loads in (after, upto] brought to
    ``table``, from the log; None when a load did not note them."""
    loads = [
        rec["tables"][table]
        for rec in lake.log_records(LOAD_LOG)
        if after < int(rec["load_id"]) <= upto and rec["tables"].get(table, {}).get("rows")
    ]
    if not all("order_ids" in info for info in loads):
        return None
    ids = [i for info in loads for i in info["order_ids"] if i is not None]
    return (min(ids), max(ids)) if ids else (None, None)


def raw_table(lake: Lake, table: str, upto: int | None = None, after: int | None = None) -> DataFrame:
    """A raw table as of load ``upto`` (by default the latest), optionally only
    what loads after ``after`` brought; the bookkeeping columns are kept."""
    loads = [
        load_id
        for load_id in _loads_of(lake, table)
        if (upto is None or load_id <= upto) and (after is None or load_id > after)
    ]
    rows = lake.table(_layer_of(table), table).where(F.col(LOAD_COL).isin(loads))
    return rows.where(_not_replaced(lake, table, upto))


def _replacements(lake: Lake, table: str, upto: int | None) -> dict[str, int]:
    """The last load up to ``upto`` that replaced the table or a year of it."""
    latest = {}
    for rec in lake.log_records(LOAD_LOG):
        if upto is None or int(rec["load_id"]) <= upto:
            for part in rec["tables"].get(table, {}).get("replaces", ()):
                latest[part] = int(rec["load_id"])
    return latest


def _not_replaced(lake: Lake, table: str, upto: int | None) -> Column:
    valid = F.lit(True)
    for part, load_id in _replacements(lake, table, upto).items():
        current = F.col(LOAD_COL) >= load_id
        if part != WHOLE_TABLE:
            year = F.lit(None if part == NO_YEAR else int(part))
            current = current | ~F.col("year").eqNullSafe(year)
        valid = valid & current
    return valid


def replaced_since(lake: Lake, table: str, after: int, upto: int) -> bool:
    """Whether a load in (after, upto] replaced rows of ``table``."""
    return max(_replacements(lake, table, upto).values(), default=0) > after


def raw_changes(
    lake: Lake, table: str, after: int, upto: int, columns: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Rows that a raw table gained and lost from load ``after`` to ``upto``,
    as far as ``columns`` tell; None when no load replaced any.

    Only replaced rows and those that came instead are compared, once for both
    results.
    """
    gained = raw_table(lake, table, upto, after).select(*columns)
    if not replaced_since(lake, table, after, upto):
        return gained, None
    replaced = raw_table(lake, table, after).where(~_not_replaced(lake, table, upto)).select(*columns)
    signed = gained.withColumn("_n", F.lit(1)).unionAll(replaced.withColumn("_n", F.lit(-1)))
    net = written_once(signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"), f"{table}-changes")
    copies = F.explode(F.array_repeat(F.lit(1), F.abs("_n").cast("int"))).alias("_copy")
    added, removed = (net.where(side).select(*columns, copies).drop("_copy") for side in ("_n > 0", "_n < 0"))
    return added, removed


def _loads_of(lake: Lake, table: str) -> list[int]:
    """Committed loads that added to ``table``.  A load that stopped early may
    have left a partition under an id that a later load of other tables used."""
    return [int(rec["load_id"]) for rec in lake.log_records(LOAD_LOG) if table in rec["tables"]]


def committed_rows_sql(lake: Lake, table: str) -> str:
    """A query for the current rows of a raw table.  It looks the loads up in
    the commit log, so a view over it follows later loads and replacements."""
    log, info = lake.log_table(), f"'$.tables.{table}"
    part = f"coalesce(string(year), '{NO_YEAR}')" if _is_yearly(table) else f"'{WHOLE_TABLE}'"
    return f"""
        SELECT * FROM {lake.name(_layer_of(table), table)}
        WHERE {LOAD_COL} IN (
            SELECT seq FROM {log}
            WHERE log = '{LOAD_LOG}' AND get_json_object(payload, {info}') IS NOT NULL
        ) AND {LOAD_COL} >= coalesce(try_element_at((
            SELECT map_from_entries(collect_list(struct(part, latest))) FROM (
                SELECT part, max(seq) AS latest FROM {log}
                LATERAL VIEW explode(from_json(get_json_object(payload, {info}.replaces'), 'array<string>')) AS part
                WHERE log = '{LOAD_LOG}' GROUP BY part
            )
        ), {part}), 0)"""


def raw_rows(lake: Lake, table: str, upto: int | None = None, after: int | None = None) -> DataFrame:
    """As ``raw_table`` without the bookkeeping columns."""
    return raw_table(lake, table, upto, after).drop(*BOOKKEEPING)


def _layer_of(table: str) -> str:
    for name, layer, _ in RAW_TABLES:
        if name == table:
            return layer
    raise KeyError(f"not a raw table: {table}")


def _is_yearly(table: str) -> bool:
    return any(name == table and yearly for name, _, yearly in RAW_TABLES)


def load_tables(
    lake: Lake,
    source_root: str,
    selection: Iterable[tuple[str, Iterable[int] | None]],
    job: str = "load",
    frames: dict[str, DataFrame] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Append unloaded units of the selected tables and commit one load.

    ``selection`` pairs each table with the delivery years to load (None for
    the whole table).  ``frames`` may supply a table's rows in place of its
    source files.  With ``replace``, files are loaded whether or not they were
    before, in place of the table's earlier rows or those of the same delivery
    years; a delivery without rows replaces nothing.  Returns (table_name,
    rows_loaded) per selected table.
    """
    spark = lake.spark
    load_id = committed_load_id(lake) + 1
    done = loaded_units(lake)

    def load_one(item):
        table, years = item
        layer = _layer_of(table)
        src = frames[table] if frames and table in frames else read_source(spark, source_root, table)
        src = src.withColumn(FILE_COL, F.col("_metadata.file_path")) if FILE_COL not in src.columns else src
        if years is not None:
            wanted = F.col("year").isin([int(y) for y in years if y is not None])
            src = src.where(wanted | F.col("year").isNull() if None in years else wanted)
        unit_cols = [FILE_COL, "year"] if _is_yearly(table) else [FILE_COL]
        candidates = {tuple(r) for r in src.select(*unit_cols).distinct().collect()}
        new_units = sorted(candidates if replace else candidates - done.get(table, set()), key=repr)
        if not new_units:
            return table, 0, None
        if lake.exists(layer, table):
            target_schema = StructType(
                [f for f in lake.table(layer, table).schema.fields if f.name != LOAD_COL]
            )
        else:
            target_schema = StructType(
                [f for f in src.schema.fields if f.name != FILE_COL]
                + [f for f in src.schema.fields if f.name == FILE_COL]
            )
            lake.create_table(
                layer, table, target_schema, LOAD_COL, "bigint",
                comment=json.dumps(
                    {"origin": "roadside", "source": source_path(source_root, table), "job": job},
                    sort_keys=True,
                ),
            )
        if len(new_units) < len(candidates):
            units_df = spark.createDataFrame(new_units, ", ".join(
                f"{c} {'string' if c == FILE_COL else 'int'}" for c in unit_cols
            ))
            (units_df,) = broadcast_small(units_df)
            same_unit = reduce(and_, (src[c].eqNullSafe(units_df[c]) for c in unit_cols))
            src = src.join(units_df, same_unit, "left_semi")
        rows = align_by_name(src, target_schema)
        seen = []
        if "order_id" in rows.columns:
            # Sorted by order id, each file covers a narrow id range, so a
            # later delta join can skip old files by row-group statistics.
            rows = rows.sortWithinPartitions("order_id")
            seen = [F.min("order_id").alias("first"), F.max("order_id").alias("last")]
        staged, n, stats = lake.stage_one(rows, layer, table, f"load-{load_id}", LOAD_COL, load_id, *seen)
        lake.publish(layer, table, LOAD_COL, staged, [load_id] if n else [])
        info = {"rows": n, "units": [list(u) for u in new_units]}
        if "order_id" in rows.columns:
            info["order_ids"] = [stats.get("first"), stats.get("last")]
        if replace:
            years = {unit[1] for unit in new_units} if _is_yearly(table) else ()
            info["replaces"] = [_year_name(year) for year in years] or [WHOLE_TABLE]
        return table, n, info

    # Tables load independently, so their jobs run side by side: small
    # dimension loads overlap the large fact-table loads.
    selection = list(selection)
    workers = max(1, min(PARALLEL_LOADS, len(selection)))
    with tasks_sized_for(spark), ThreadPoolExecutor(max_workers=workers) as pool:
        outcomes = list(pool.map(load_one, selection))
    results = [(table, n) for table, n, _ in outcomes]
    record_tables = {table: info for table, _, info in outcomes if info is not None}
    if record_tables:
        lake.commit(LOAD_LOG, load_id, {"load_id": load_id, "job": job, "tables": record_tables})
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint")


def load_raw_tables(lake: Lake, source_root: str, years: Iterable[int] = INITIAL_YEARS) -> DataFrame:
    """Initial load of the eight raw tables; order tables for ``years`` only."""
    for layer in {layer for _, layer, _ in RAW_TABLES}:
        lake.ensure_database(layer)
    selection = [(name, list(years) if yearly else None) for name, _, yearly in RAW_TABLES]
    return load_tables(lake, source_root, selection, job="load_raw_tables")


def load_next_year(lake: Lake, source_root: str, year: int | None) -> DataFrame:
    """Append one more delivery year of order headers and lines, binding
    columns by exact name to the existing raw tables.  None stands for the
    rows without a year."""
    selection = [(name, [year]) for name, _, yearly in RAW_TABLES if yearly]
    return load_tables(lake, source_root, selection, job=f"load_next_year_{year}")


def replace_dimensions(lake: Lake, source_root: str, tables: Iterable[str]) -> DataFrame:
    """Load corrected files of dimension tables in place of the earlier rows."""
    tables = list(tables)
    if yearly := [table for table in tables if _is_yearly(table)]:
        raise ValueError(f"delivered by year, not as a whole: {yearly}")
    return load_tables(lake, source_root, [(t, None) for t in tables], job="replace_dimensions", replace=True)


def replace_delivery_year(lake: Lake, source_root: str, table: str, year: int | None) -> DataFrame:
    """Load a delivery year of an order table again, in place of its rows.
    None stands for the rows without a year."""
    if not _is_yearly(table):
        raise ValueError(f"not delivered by year: {table}")
    return load_tables(lake, source_root, [(table, [year])], job=f"replace_year_{year}", replace=True)


def undo_delivery_year(lake: Lake, year: int | None) -> None:
    """Take a delivery year back from both order tables at once.  Its files can
    be loaded again.  None stands for the rows without a year."""
    load_id = committed_load_id(lake) + 1
    nothing = {"rows": 0, "units": [], "replaces": [_year_name(year)]}
    tables = {name: nothing for name, layer, yearly in RAW_TABLES if yearly and lake.exists(layer, name)}
    if tables:
        lake.commit(LOAD_LOG, load_id, {"load_id": load_id, "job": f"undo_year_{year}", "tables": tables})


def delivery_years(
    spark: SparkSession, source_root: str, loaded: Iterable[int] = INITIAL_YEARS
) -> list[int | None]:
    """Delivery years in the order sources beside those in ``loaded``, earlier
    ones too, in order; None comes last and stands for rows without a year."""
    loaded = list(loaded)
    years = set()
    for name, _, yearly in RAW_TABLES:
        if yearly:
            df = read_source(spark, source_root, name)
            years |= {r[0] for r in df.select("year").distinct().collect()} - set(loaded)
    return sorted(years, key=lambda year: (year is None, year))


def validate_raw_tables(lake: Lake) -> DataFrame:
    """Every delivered column of the raw tables with its type and fill count.

    One aggregate pass per table; bookkeeping columns are left out.
    """
    frames = []
    for table, _, _ in RAW_TABLES:
        df = raw_table(lake, table).drop(*BOOKKEEPING)
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name.lower()).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_c{i}").alias("non_null_rows"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(
            counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                          F.explode(entries).alias("e"))
            .select("table_name", "e.column_name", "e.data_type", "e.non_null_rows", "row_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
