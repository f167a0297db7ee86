"""Read the stored tables of a surveillance warehouse folder.

Each table is one Parquet dataset named ``<name>.parquet`` (a file or a
folder) under the folder passed in.  Reads are lazy: Catalyst prunes columns
and pushes filters into the scan, so callers should select only what they
use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEILLANCE_TABLES = (
    "occurrences", "occurrence_batches", "report_files", "report_pages",
    "state_codes", "census_responses", "disease_dic", "symptom_docs",
    "model_runs", "predictions", "artifacts", "model_replies",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_tables(spark: SparkSession, tables_dir: str,
                    names: tuple[str, ...] = SURVEILLANCE_TABLES) -> list[str]:
    """Expose the stored tables to Spark SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)
