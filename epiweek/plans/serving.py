"""Question answering jobs: reply cleanup, catalog, preview and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.operators import serving as SV
from epiweek.plans.common import table, warehouse_for
from epiweek.plans.dimensions import ENRICHED_VIEW, build_enriched
from epiweek.sources.tables import SURVEILLANCE_TABLES, register_tables

DEFAULT_PREVIEW = ("SELECT Disease, Date, SUM(Current_Week_Occurrence_Count) AS total "
                   "FROM occurrences GROUP BY Disease, Date ORDER BY total DESC, Disease, Date")


def extract_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL text of each stored model reply, null when it holds none."""
    return SV.extract_sql(table(spark, tables_dir, "model_replies"))


def catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the warehouse tables with its SQL type."""
    names = register_tables(spark, tables_dir, SURVEILLANCE_TABLES)
    return SV.catalog_columns(spark, names)


def sql_preview(spark: SparkSession, tables_dir: str, query: str = DEFAULT_PREVIEW,
                n: int = 5) -> DataFrame:
    """First rows of a supplied Spark SQL query over the warehouse tables."""
    register_tables(spark, tables_dir, SURVEILLANCE_TABLES)
    return SV.sql_preview(spark, query, n)


def answer_question_sql(spark: SparkSession, tables_dir: str, reply_id: int | None = None,
                        n: int = 5, warehouse: str | None = None) -> DataFrame:
    """Run a stored reply's SQL over the enriched view; first ``n`` rows.

    With no ``reply_id``, the first reply (by id) whose SQL is valid against
    the enriched view is answered.  Only the small SQL texts reach the
    driver; the query itself runs on the cluster.
    """
    wh = warehouse_for(spark, "answer_question_sql", warehouse)
    build_enriched(spark, tables_dir, wh, view=ENRICHED_VIEW)
    sqls = SV.extract_sql(table(spark, tables_dir, "model_replies")).filter(
        F.col("sql").isNotNull())
    if reply_id is not None:
        sqls = sqls.filter(F.col("reply_id") == reply_id)
    for row in sqls.orderBy("reply_id").toLocalIterator():
        try:
            return SV.sql_preview(spark, row["sql"], n)
        except Exception:
            continue
    raise ValueError("no stored reply holds SQL that runs over the enriched view")


# Expected-result SQL (DuckDB dialect) for the reply cleanup.
EXTRACT_SQL_SQL = r"""
WITH s AS (SELECT reply_id, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS r FROM model_replies),
     f AS (SELECT reply_id,
                  CASE WHEN starts_with(r, '```json')
                       THEN regexp_replace(replace(replace(r, '```json', ''), '```', ''),
                                           '^\s+|\s+$', '', 'g')
                       ELSE r END AS r
           FROM s),
     c AS (SELECT reply_id, replace(replace(r, '\', ''), chr(10), '') AS r FROM f)
SELECT reply_id,
       CASE WHEN json_valid(r) AND json_type(r) = 'OBJECT' AND json_type(r, '$.SQL') = 'VARCHAR'
                 AND length(json_extract_string(r, '$.SQL')) > 0
            THEN json_extract_string(r, '$.SQL') END AS sql
FROM c
"""

SQL_PREVIEW_SQL = DEFAULT_PREVIEW + " LIMIT 5"

# Column types as Spark names them, from DuckDB's catalog of the same tables.
CATALOG_COLUMNS_SQL = """
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'BLOB' THEN 'binary'
                      WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('occurrences', 'occurrence_batches', 'report_files', 'report_pages',
                     'state_codes', 'census_responses', 'disease_dic', 'symptom_docs',
                     'model_runs', 'predictions', 'artifacts', 'model_replies')
"""
