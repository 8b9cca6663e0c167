"""A folder of versioned Parquet tables with atomic replace and guarded writes.

Layout under the root::

    <root>/<name>/v<millis>_<uid>/part-*.parquet   one folder per version
    <root>/<name>/v<millis>_<uid>/_SUCCESS         written when the version is complete

A reader takes the newest version that has its ``_SUCCESS`` marker, which
Spark's output committer writes only after every file is in place.  A
replace writes a new version next to the old one, so a failed or
interrupted rebuild leaves the previous version readable; an append adds
files to the current version.  One writer at a time per table is assumed,
as with any file-based table without a transaction log.

A table can be stored in buckets (:meth:`Warehouse.cluster`): the rows of a key then
lie in the same bucket in every file, so joins on the key need no shuffle of the
table.  The version's folder name carries the layout, so any session reads it back.

Tables that have never been written through the warehouse can be read
from a plain ``<folder>/<name>.parquet`` seed folder given at construction.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.sources.tables import table_path

MODES = ("append", "replace", "fail")
LAYOUT = re.compile(r"_by-(\d+)-([\w-]+)$")


class TableExistsError(RuntimeError):
    """A 'fail' write found the table already there."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    # -- file system ------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def is_file(self, path: str) -> bool:
        """Whether ``path`` is one file, and not a folder or nothing."""
        p, fs = self._fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isFile()

    def _latest_version(self, name: str) -> str | None:
        """Newest version folder with its completion marker (newest first, so one or two checks)."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return None
        names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
        for n in names:
            if n.startswith("v") and self._exists(f"{self.root}/{name}/{n}/_SUCCESS"):
                return n
        return None

    # -- reading ----------------------------------------------------------
    def location(self, name: str) -> str | None:
        """Folder of the table's current version, the seed table, or None."""
        latest = self._latest_version(name)
        if latest:
            return f"{self.root}/{name}/{latest}"
        if self.seed and self._exists(table_path(self.seed, name)):
            return table_path(self.seed, name)
        return None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        loc = self.location(name)
        if loc is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return self.spark.table(self._bucketed(loc)) if LAYOUT.search(loc) else self.spark.read.parquet(loc)

    def _bucketed(self, folder: str) -> str:
        """The session's name for a version stored in buckets, which it first makes known to the session.

        Spark reads and writes buckets only through its catalog.  The entry is an
        external table: it holds the layout, and dropping it leaves the files.
        """
        buckets, keys = LAYOUT.search(folder).groups()
        name = "barforge_" + re.sub(r"\W", "_", folder.removeprefix(self.root).strip("/"))
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
            return name
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(folder).schema)
        by = ", ".join(f"`{k}`" for k in keys.split("-"))
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{folder}'")
        return name

    # -- writing ----------------------------------------------------------
    def _new_version(self, name: str) -> str:
        return f"{self.root}/{name}/v{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:12]}"

    def declare(self, name: str, schema: StructType) -> bool:
        """Create the table empty with ``schema`` if it does not exist; True when created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("errorifexists").parquet(self._new_version(name))
        return True

    def write(
        self, name: str, df: DataFrame, mode: str = "append", allow_empty: bool = False, partition_by: str | None = None
    ) -> int:
        """Write ``df`` and return the number of rows written.

        ``append`` adds to the current version, ``replace`` publishes a new
        version atomically, ``fail`` raises if the table exists.  An empty
        input writes nothing, even in replace mode, unless ``allow_empty``
        (then a replace publishes an empty version).  With ``partition_by``
        the rows are stored in one folder for each value of that column.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        if mode == "fail" and self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        if not allow_empty and df.isEmpty():
            return 0
        current = self.location(name)
        layout = LAYOUT.search(current) if mode == "append" and current else None
        if layout:  # dealt before it is counted, as Spark drops a count below an empty exchange
            df = df.select(*self.read(name).columns).repartition(int(layout[1]), *layout[2].split("-"))
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if layout:
            counted.write.insertInto(self._bucketed(current))
        elif mode == "append" and current is not None:
            current = self.adopt(name)
            counted.write.mode("append").parquet(current, partitionBy=partition_by)
        else:
            counted.write.mode("errorifexists").parquet(self._new_version(name), partitionBy=partition_by)
        return int(obs.get["rows"])

    def cluster(self, name: str, keys: list[str], buckets: int) -> None:
        """Publish the table's rows again, in ``buckets`` buckets by the hash of ``keys``; later appends keep to them.

        Worth it for tables that meet large batches on ``keys``: the table is
        shuffled once, here, and not in each join.  Every append adds up to
        ``buckets`` files, so a table with many small appends should be
        clustered again from time to time, which also puts its files together.
        """
        rows = self.read(name)
        folder = f"{self._new_version(name)}_by-{buckets}-{'-'.join(keys)}"
        first = f"barforge_new_{uuid.uuid4().hex}"
        writer = rows.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", folder).saveAsTable(first)
        self.spark.sql(f"DROP TABLE {first}")  # the catalog entry only: the table is external

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Replace the partitions of which ``df`` has rows; all others keep their files."""
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(name), partitionBy=partition_by)

    def adopt(self, name: str) -> str:
        """Copy a seed table into a first version of its own, so appends never touch the seed; returns the table's folder."""
        current = self.location(name)
        if current.startswith(self.root + "/"):
            return current
        target = self._new_version(name)
        self.spark.read.parquet(current).write.mode("errorifexists").parquet(target)
        return target

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once as a new version and return it read back.

        Cuts the lineage: later actions read the written files instead of
        recomputing (and, for feeds, re-fetching) the plan.
        """
        target = self._new_version(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
