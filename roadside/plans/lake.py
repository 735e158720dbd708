"""A lake: the catalog databases, Parquet tables and commit logs the
pipeline's stateful jobs share.

Tables are external Parquet tables whose partitions the catalog tracks.  A
job never rewrites a published partition in place: it writes a new folder
for each partition it changes, named after its batch, and then points the
catalog's partition at that folder.  Readers see either the old or the new
folder, a retry simply points at the same folder again, and no data is
copied twice.

Commit logs are append-only folders of one small JSON record per committed
batch.  A job's effects count only once its record exists, so a job that
dies half-way is redone from its own staged output.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadside.session import COMPRESSION, checkpoint_root

LAYERS = ("raw_pos", "raw_customer", "harmonized", "analytics")


def _sql_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(int(value))


def _dir_value(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


class Lake:
    """Catalog databases and storage of one deployment of the pipeline.

    ``suffix`` is appended to every database name, so that several lakes
    (for example replays of the same inputs) can share one catalog.
    Logical names (``harmonized``, ``orders``) are used everywhere else.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._records: dict[str, dict[int, dict]] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake below the session's checkpoint folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{checkpoint_root(spark)}/roadside-{label}-{tag}", f"_{tag}")

    # -- names and paths -----------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{layer}{self.suffix}".lower()

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table.lower()}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table.lower()}"

    def staging_path(self, layer: str, table: str, batch: str) -> str:
        return f"{self.root}/_staging/{layer}/{table.lower()}/{batch}"

    # -- catalog -------------------------------------------------------------

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
            f"LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, table: str) -> bool:
        """Whether the catalog holds the table; names ignore case."""
        return self.spark.catalog.tableExists(self.name(layer, table))

    def create_table(
        self,
        layer: str,
        table: str,
        schema: StructType,
        partition_col: str,
        partition_type: str,
        comment: str | None = None,
    ) -> bool:
        """Create an external, partitioned Parquet table if it is absent.

        Returns whether it was created.  The partition column goes last.
        """
        if self.exists(layer, table):
            return False
        self.ensure_database(layer)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        ddl = (
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} "
            f"({cols}, `{partition_col}` {partition_type}) USING parquet "
            f"PARTITIONED BY (`{partition_col}`) LOCATION '{self.path(layer, table)}'"
        )
        self.spark.sql(ddl)
        if comment is not None:
            self.comment(layer, table, comment)
        return True

    def comment(self, layer: str, table: str, text: str) -> None:
        self.spark.sql(f"COMMENT ON TABLE {self.name(layer, table)} IS {_sql_literal(text)}")

    def table(self, layer: str, table: str) -> DataFrame:
        name = self.name(layer, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def columns(self, layer: str, table: str) -> list[str]:
        return self.spark.table(self.name(layer, table)).columns

    def save(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder, make it the whole content of an
        unpartitioned table, and return the table."""
        name, path = self.name(layer, table), self.staging_path(layer, table, uuid.uuid4().hex)
        df.write.option("compression", COMPRESSION).parquet(path)
        self.ensure_database(layer)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")
        return self.table(layer, table)

    # -- publishing partitions ---------------------------------------------

    def stage(
        self, df: DataFrame, layer: str, table: str, batch: str, partition_col: str
    ) -> tuple[str, int, set]:
        """Write ``df`` partitioned by ``partition_col`` to the batch's
        staging folder, replacing any partial output of an earlier attempt.

        Returns (path, rows written, partition values written), observed
        during the write itself, so nothing is read back.
        """
        path = self.staging_path(layer, table, batch)
        obs = Observation(f"stage_{uuid.uuid4().hex}")
        df.observe(
            obs, F.count(F.lit(1)).alias("n"), F.collect_set(partition_col).alias("parts")
        ).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(partition_col).parquet(path)
        stats = obs.get
        return path, int(stats.get("n", 0)), set(stats.get("parts") or [])

    def stage_one(
        self, df: DataFrame, layer: str, table: str, batch: str, partition_col: str, value, *seen: Column
    ) -> tuple[str, int, dict]:
        """As ``stage`` for rows that all go to partition ``value``.  They are
        written as they come: a write to several partitions sorts them first,
        for which a task needs memory, and disk beyond that, for all its rows.

        Returns (path, rows written, values of the aggregates ``seen``).
        """
        path = self.staging_path(layer, table, batch)
        obs = Observation(f"stage_{uuid.uuid4().hex}")
        df.drop(partition_col).observe(obs, F.count(F.lit(1)).alias("n"), *seen).write.mode("overwrite").option(
            "compression", COMPRESSION
        ).parquet(f"{path}/{partition_col}={_dir_value(value)}")
        stats = obs.get
        return path, int(stats.get("n") or 0), stats

    def publish(
        self,
        layer: str,
        table: str,
        partition_col: str,
        staged: str,
        values: list,
        dropped: list = (),
    ) -> None:
        """Point partitions ``values`` at their folders under ``staged`` and
        remove partitions ``dropped`` from the catalog.  Idempotent."""
        name = self.name(layer, table)
        existing = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        for v in values:
            spec = f"{partition_col}={_dir_value(v)}"
            location = f"{staged}/{spec}"
            clause = f"PARTITION (`{partition_col}`={_sql_literal(v)})"
            if spec in existing:
                self.spark.sql(f"ALTER TABLE {name} {clause} SET LOCATION '{location}'")
            else:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clause} LOCATION '{location}'")
        for v in dropped:
            clause = f"PARTITION (`{partition_col}`={_sql_literal(v)})"
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clause}")
        self.spark.catalog.refreshTable(name)

    def staged_complete(self, layer: str, table: str, batch: str) -> dict | None:
        """The manifest of a completely staged batch, or None."""
        return self.last_record(f"staged/{layer}/{table.lower()}/{batch}")

    def mark_staged(self, layer: str, table: str, batch: str, manifest: dict) -> None:
        self.commit(f"staged/{layer}/{table.lower()}/{batch}", 0, manifest)

    # -- commit logs --------------------------------------------------------
    #
    # All logs live in one small append-only catalog table.  A lake has one
    # writer, so the records are read once per Lake object and then kept in
    # step with this object's own commits.

    def log_table(self) -> str:
        """Name of the commit log's table, created and read when first asked for."""
        name = f"{self.database('lake_meta')}.commits"
        if self._records is None:
            if not self.spark.catalog.tableExists(name):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.database('lake_meta')} "
                    f"LOCATION '{self.root}/_log'"
                )
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} (log STRING, seq BIGINT, payload STRING) "
                    f"USING parquet LOCATION '{self.root}/_log/commits'"
                )
            self.spark.catalog.refreshTable(name)
            records: dict[str, dict[int, dict]] = {}
            for row in self.spark.table(name).collect():
                records.setdefault(row["log"], {})[int(row["seq"])] = json.loads(row["payload"])
            self._records = records
        return name

    def log_records(self, log: str) -> list[dict]:
        """Committed records of a log, oldest first."""
        self.log_table()
        entries = self._records.get(log, {})
        return [entries[k] for k in sorted(entries)]

    def last_record(self, log: str) -> dict | None:
        records = self.log_records(log)
        return records[-1] if records else None

    def commit(self, log: str, seq: int, payload: dict) -> None:
        """Commit record ``seq`` of ``log``.  Committing the same record
        again is harmless: readers keep one record per sequence number."""
        name = self.log_table()
        text = json.dumps(payload, default=_json_default, sort_keys=True)
        self.spark.sql(
            f"INSERT INTO {name} VALUES (:log, CAST(:seq AS BIGINT), :payload)",
            args={"log": log, "seq": int(seq), "payload": text},
        )
        self._records.setdefault(log, {})[int(seq)] = json.loads(text)


def _json_default(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    raise TypeError(f"not JSON serializable: {type(value).__name__}")

