"""Question answering over the warehouse: reply cleanup, catalog and preview.

A hosted model answers a question with a JSON reply holding SQL.  The steps
here are the data side of that flow: clean the stored reply, read its SQL,
describe the tables the model may use, and run the SQL through Catalyst with
a row limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.functions.text import is_json, strip


def clean_reply(reply) -> F.Column:
    """Strip; drop json code fences when the reply opens with one; delete
    backslashes and newline characters (deleted, so adjacent words join)."""
    s = strip(reply)
    fenced = strip(F.replace(F.replace(s, F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))
    s = F.when(s.startswith("```json"), fenced).otherwise(s)
    return F.replace(F.replace(s, F.lit("\\"), F.lit("")), F.lit("\n"), F.lit(""))


def extract_sql(replies: DataFrame) -> DataFrame:
    """(reply_id, sql): the non-empty string under key 'SQL' of the cleaned
    reply when it is a JSON object, else null."""
    cleaned = clean_reply(F.col("reply"))
    v = F.try_parse_json(cleaned)
    value = F.try_variant_get(v, "$.SQL", "variant")
    is_text = F.schema_of_variant(value) == F.lit("STRING")
    is_object = F.schema_of_variant(v).startswith("OBJECT") & strip(cleaned).endswith("}")
    sql = F.try_variant_get(v, "$.SQL", "string")
    return replies.select("reply_id", F.when(is_object & is_json(cleaned) & is_text & (F.length(sql) > 0), sql)
                          .alias("sql"))


def catalog_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, column_name, data_type) of registered tables, SQL type
    names in lower case.  Reads catalog metadata only, never table data."""
    rows = []
    for name in tables:
        for field in spark.table(name).schema.fields:
            rows.append((name, field.name, field.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def sql_preview(spark: SparkSession, query: str, n: int = 5) -> DataFrame:
    """First ``n`` rows of a read-only query.

    The text is wrapped as ``SELECT * FROM (<query>)`` so that only a query
    parses; commands such as DROP or INSERT fail.  This is not a security
    boundary (a query can still read files by path), so run only trusted or
    reviewed text.
    """
    text = query.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM ({text}) AS preview").limit(n)
