"""Parquet tables for the bronze, silver and gold layers.

There are two kinds.  A *versioned* table is replaced as a whole: each state is a new
folder (``<table>/v=<n>``) and readers take the newest one with a ``_SUCCESS`` marker.  A
table of *loads* grows: each load is a folder of its own (``<table>/load=<id>``) and
readers name the loads they want.  No job writes to a folder that exists, so a stop leaves
nothing half-written in sight, and a repeated write gets a folder of its own.

The number of files follows from the amount of data: Spark merges and splits the output of
a write to its advisory partition size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Squads are listed anew every week.  A page is compressed on its own, and in one that holds many
# weeks these repeats take hardly any space.
LAYOUT = {"compression": "zstd", "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 1 << 20}


class Warehouse:
    """A folder of tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API, so any cluster file system works) --
    def _folders(self, name: str, prefix: str) -> dict[str, bool]:
        """Subfolders of a table by what follows ``prefix``, and whether each is complete."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            return {}
        leaves = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
        return {leaf.removeprefix(prefix): bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{leaf}/_SUCCESS")))
                for leaf in sorted(leaves) if leaf.startswith(prefix)}

    def exists(self, path: str) -> bool:
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned tables --
    def current_path(self, name: str) -> str | None:
        complete = [v for v, done in self._folders(name, "v=").items() if done]
        return f"{self.path(name)}/v={complete[-1]}" if complete else None

    def has(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        return self.spark.read.parquet(path)

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty typed table if the table is absent."""
        if not self.has(name):
            self.publish(self.spark.createDataFrame([], schema), name)

    def publish(self, df: DataFrame, name: str, cluster_by: str | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path.

        With ``cluster_by``, files hold separate ranges of that column, in order, so that
        readers skip files by their minima and maxima.
        """
        used = self._folders(name, "v=")
        target = f"{self.path(name)}/v={int(max(used, default='0')) + 1:08d}"
        if cluster_by is None:
            df.hint("rebalance").write.options(**LAYOUT).parquet(target)
        else:
            df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by).write.options(**LAYOUT).parquet(target)
        return target

    # -- tables of loads --
    def new_load(self, feed: str) -> str:
        """A load id that no other load has; ids sort by time and end in the feed's name."""
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{feed}"

    def loads(self, name: str) -> list[str]:
        """The complete loads of a table."""
        return [load for load, done in self._folders(name, "load=").items() if done]

    def write_load(self, df: DataFrame, name: str, load: str, folders: str | None = None, in_place: bool = False) -> None:
        """Write a load; with ``folders``, each value of that column gets a folder and files of its own.

        With ``in_place`` rows are written by the tasks that made them, without another shuffle: for
        large tables whose tasks are of about equal size anyway.
        """
        if folders is None:
            (df if in_place else df.hint("rebalance")).write.options(**LAYOUT).parquet(f"{self.path(name)}/load={load}")
        else:
            df.repartition(folders).write.partitionBy(folders).options(**LAYOUT).parquet(f"{self.path(name)}/load={load}")

    def size(self, *paths: str) -> int:
        """Bytes in some folders."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folders = [jvm.org.apache.hadoop.fs.Path(p) for p in paths]
        return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in folders)

    def read_loads(self, name: str, loads: Iterable[str]) -> DataFrame:
        """Rows of the given complete loads."""
        return self.spark.read.parquet(*[f"{self.path(name)}/load={load}" for load in loads])
