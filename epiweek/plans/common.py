"""Inputs and outputs shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epiweek.session import new_run_dir
from epiweek.sources.tables import read_table
from epiweek.sources.warehouse import Warehouse


def warehouse_for(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, job))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


class LayeredTable:
    """A stored table plus the rows loads have appended to it.

    The stored part is read-only input; appends go to a folder of the
    warehouse, partitioned by ``load_id`` so that a retried load replaces its
    own partition instead of appending twice.  Reading unions both parts, so
    later loads see earlier appends without copying the stored table.
    """

    def __init__(self, base: DataFrame, wh: Warehouse, name: str, schema: StructType,
                 extra: list[StructField] | None = None):
        self.base = base
        self.wh = wh
        self.name = name
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.extra = list(extra or [])
        self.stored_schema = StructType(list(schema.fields) + self.extra
                                        + [StructField("load_id", StringType(), True)])

    def create_if_missing(self) -> None:
        self.wh.create_if_missing(self.name, self.stored_schema, partition_by=["load_id"])

    def appended(self) -> DataFrame:
        return self.wh.read(self.name, self.stored_schema)

    def read(self) -> DataFrame:
        return self.base.select(*self.columns).unionByName(
            self.appended().select(*self.columns))

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append rows under a load id; returns it.  Rerunning one load id
        replaces that load's rows."""
        load_id = load_id or uuid.uuid4().hex
        cols = self.columns + [f.name for f in self.extra]
        self.wh.overwrite(df.select(*cols).withColumn("load_id", F.lit(load_id)),
                          self.name, partition_by=["load_id"])
        return load_id

    def rows_of(self, load_id: str) -> DataFrame:
        return self.appended().filter(F.col("load_id") == load_id).drop("load_id")
