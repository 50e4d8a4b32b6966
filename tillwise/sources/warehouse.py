"""Where jobs keep their tables, and how new tables become visible.

All output lives under one shared root: ``<spark.checkpoint.dir>/tillwise``, the folder the
cluster names for durable job state. Every run writes into a fresh folder of its own and a table
becomes visible only after it has been written completely (Spark's ``_SUCCESS`` marker) and checked.

Tables that belong together are released together: a release is one small table that names the
folder of every released table, and readers take the newest complete release. Single tables for
other tools are exposed in the catalog, by repointing a catalog table at the new folder. Either
way readers see the old tables or the new ones and never a partly written folder or a mix. Old run
folders are left in place, which keeps the previous tables readable after a failed run.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DATABASE = "tillwise"


class WorkRootUnset(RuntimeError):
    """Raised on a cluster whose session names no shared checkpoint folder."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    A local session without that setting (tests, a laptop) gets a fresh temporary folder, which
    is also made the session's checkpoint folder. A cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise WorkRootUnset("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="tillwise-")
    sc.setCheckpointDir(folder)
    return folder


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """The job output area of one Spark session."""

    spark: SparkSession
    root: str
    database: str = DATABASE
    confirm: Callable[[], None] = field(default=lambda: None, compare=False, repr=False)
    """Called before a release; raises if this run may not make one."""

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None, database: str = DATABASE) -> "Warehouse":
        return cls(spark, (root or work_root(spark)).rstrip("/") + "/tillwise", database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path('catalog')}'")

    def table_exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def expose(self, table: str, location: str) -> None:
        """Point catalog table ``table`` at the completed Parquet folder ``location``."""
        if not is_complete(self.spark, location):
            raise RuntimeError(f"refusing to expose an incomplete write at {location}")
        self._ensure_database()
        name = self.qualified(table)
        if self.table_exists(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def location(self, table: str) -> str | None:
        if not self.table_exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        return None

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def _releases(self) -> list[int]:
        """Numbers of all releases, incomplete ones included, ascending."""
        hpath, fs = hadoop_path(self.spark, self.path("releases"))
        return sorted(int(str(s.getPath().getName())) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def released_locations(self) -> dict[str, str]:
        """Folder of every released table, all from the newest complete release."""
        for number in reversed(self._releases()):
            release = self.path("releases", f"{number:012d}")
            if is_complete(self.spark, release):
                return {row["table_name"]: row["location"] for row in self.spark.read.parquet(release).collect()}
        return {}

    def release(self, locations: dict[str, str]) -> None:
        """Make new versions of all given tables visible at once; other released tables stay.

        The write of the release is the switch: it counts from the moment its ``_SUCCESS`` marker
        exists. Callers hold the lock of ``run_lock.single_run``.
        """
        for location in locations.values():
            if not is_complete(self.spark, location):
                raise RuntimeError(f"refusing to release an incomplete write at {location}")
        self.confirm()
        tables = sorted((self.released_locations() | locations).items())
        number = max(self._releases(), default=0) + 1
        release = self.spark.createDataFrame(tables, "table_name string, location string").coalesce(1)
        release.write.parquet(self.path("releases", f"{number:012d}"))

    def completed_attempt(self, stage_dir: str) -> str | None:
        """The first committed attempt folder under ``stage_dir``, if any."""
        hpath, fs = hadoop_path(self.spark, stage_dir)
        if not fs.exists(hpath):
            return None
        attempts = sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())
        for attempt in attempts:
            if is_complete(self.spark, attempt):
                return attempt
        return None

    def write_once(self, df: DataFrame, stage_dir: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as Parquet under ``stage_dir`` unless an attempt there already committed.

        Each attempt writes into a new folder of its own, so a rerun of an interrupted job reuses
        what finished, redoes what did not, and never deletes or overwrites anything.
        Returns the committed folder.
        """
        done = self.completed_attempt(stage_dir)
        if done is not None:
            return done
        target = f"{stage_dir}/attempt-{new_run_id()}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

    For results read several times in one job (for example to fit range boundaries and then to
    rank); a lost executor then re-reads the checkpoint instead of recomputing the plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
