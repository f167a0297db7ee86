"""Tables that jobs write, kept as Parquet folders under one root.

This is a naming convention over Spark's own writers: ``append`` and
``overwrite`` are single ``DataFrameWriter`` calls, and ``overwrite`` with
``partition_by`` replaces only the partitions present in the new data
(dynamic partition overwrite).  ``read`` returns an empty DataFrame of the
declared schema when nothing has been written yet, so a first run and a rerun
follow the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Adaptive execution splits a large value over as many tasks as its size
    needs and packs small ones together."""
    return df.hint("rebalance", *partition_by)


class Snapshots:
    """A table that jobs replace as a whole, also while they read it.

    Each replacement is a new folder ``v=<n>``; readers take the newest one
    that was written completely, so a failed job leaves the table as it was.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.name = wh, name

    def version(self) -> int:
        """Number of the newest complete snapshot, 0 when there is none."""
        if not self.wh.exists(self.name):
            return 0
        folders = [f for f in self.wh.folders(self.name) if self.wh.exists(f"{self.name}/{f}/_SUCCESS")]
        return max((int(f.removeprefix("v=")) for f in folders), default=0)

    def read(self) -> DataFrame:
        return self.wh.read(f"{self.name}/v={self.version()}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next snapshot.  An incomplete one keeps its number."""
        taken = self.wh.folders(self.name) if self.wh.exists(self.name) else []
        number = 1 + max((int(f.removeprefix("v=")) for f in taken), default=0)
        df.write.parquet(self.wh.path(f"{self.name}/v={number}"))
        return self.read()


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(p)

    def folders(self, name: str) -> list[str]:
        """Names of the folders below a table's path."""
        jvm, jsc = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return [s.getPath().getName() for s in p.getFileSystem(jsc.hadoopConfiguration()).listStatus(p) if s.isDirectory()]

    def create_if_missing(self, name: str, schema: StructType,
                          partition_by: list[str] | None = None) -> None:
        """Write an empty table with a fixed schema unless one exists."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str,
               partition_by: list[str] | None = None) -> None:
        if partition_by:
            df = cluster_for_write(df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str,
                  partition_by: list[str] | None = None) -> None:
        if partition_by:
            df = cluster_for_write(df, partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
