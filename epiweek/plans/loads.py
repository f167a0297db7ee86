"""Loads into the staging history, the dictionary and the model registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from epiweek.operators import loads as L
from epiweek.operators import reports as R
from epiweek.operators import revisions as V
from epiweek.operators import series as S
from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.plans.common import LayeredTable, table, warehouse_for
from epiweek.schemas import DISEASE_DIC, MERGED_HISTORY, MODEL_RUNS, OCCURRENCES
from epiweek.sources.report_folders import read_report_folders
from epiweek.sources.warehouse import Snapshots, Warehouse

BATCH_COLUMNS = ["Disease", "Region", "Current_Week_Occurrence_Count", "Date"]

# Disease codes and labels the dictionary is seeded with.
DEFAULT_SEEDS = [
    (250, "Babesiosis"),
    (350, "Campylobacteriosis"),
    (354, "Candida auris"),
    (370, "Chlamydia trachomatis infection"),
    (560, "Gonorrhea"),
    (550, "Giardiasis"),
    (392, "Coccidioidomycosis"),
    (1140, "Shigellosis"),
    (1130, "Shiga toxin-producing Escherichia coli (STEC)"),
    (1122, "Salmonellosis (excluding Salmonella Typhi infection and Salmonella Paratyphi infection)"),
]


def staging_table(history: DataFrame, wh: Warehouse) -> LayeredTable:
    """The staging history: stored rows plus rows appended by loads.

    Once revisions were merged, the merged history takes the place of both,
    and later loads append to it."""
    merged = Snapshots(wh, "merged_history")
    version = merged.version()
    return LayeredTable(merged.read() if version else history, wh,
                        f"staging_after_{version}" if version else "staging", OCCURRENCES,
                        extra=[StructField("job_id", StringType(), True)])


def apply_revisions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the latest reported counts into the staging history.

    Afterwards the staging table of the warehouse holds the merged history.
    Merged rows keep the place that their count comes from, so reports can be
    merged in any order or again, and an older one never wins.
    """
    wh = warehouse_for(spark, "apply_revisions", warehouse)
    staging = staging_table(table(spark, tables_dir, "occurrences"), wh)
    columns = [f.name for f in MERGED_HISTORY.fields]
    history = spark.createDataFrame([], MERGED_HISTORY).unionByName(
        staging.base.select(*[c for c in columns if c in staging.base.columns]), allowMissingColumns=True).unionByName(
        staging.appended().select(*BATCH_COLUMNS), allowMissingColumns=True)
    reported = R.reported_counts(R.scan_reports(table(spark, tables_dir, "report_files")))
    merged_before = history.filter(F.col("file_id").isNotNull())
    wh.overwrite(V.latest_counts(reported.unionByName(merged_before)), "latest_counts")
    merged = V.merge_counts(history, wh.read("latest_counts"))
    return Snapshots(wh, "merged_history").replace(merged).select(*BATCH_COLUMNS, "file_id")


def parse_job_folders(spark: SparkSession, landing: str, job_id: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Parse the raw report files below ``landing`` (one folder per download
    job) and write one Parquet batch per job.

    A job without rows writes no batch, and a bad file yields no rows.
    Choosing a job without report files is an error.
    """
    wh = warehouse_for(spark, "parse_job_folders", warehouse)
    parsed = R.parse_reports(R.scan_reports(read_report_folders(spark, landing, job_id)))
    rows = parsed.select("job_id", R.file_name("path").alias("file_name"), "line_no", *BATCH_COLUMNS)
    wh.overwrite(rows, "job_batches", partition_by=["job_id"])
    batches = wh.read("job_batches", rows.schema)
    if job_id is not None:
        batches = batches.filter(F.col("job_id") == job_id)
    return batches.select("job_id", "file_name", "line_no", *BATCH_COLUMNS)


def load_batches(batches: DataFrame, positions: DataFrame, staging: LayeredTable,
                 wh: Warehouse) -> DataFrame:
    """Insert-only load of parsed batches, earliest job first.

    ``batches`` holds BATCH_COLUMNS and job_id; ``positions`` one row per
    job with its ordering columns (job_started, job_id).  The raw table is
    replaced by the batch of the last job, as after loading job by job.
    Returns the appended rows.
    """
    ordered = batches.join(positions, "job_id", "inner")
    last = positions.orderBy(F.col("job_started").desc(), F.col("job_id").desc()).first()
    # By its id, only the last job's own batch is read.
    wh.overwrite(batches.filter(F.col("job_id") == F.lit(last and last.job_id))
                 .select(*BATCH_COLUMNS, "job_id"), "raw")
    new = L.insert_new(ordered, staging.read(), order_cols=["job_started", "job_id"])
    load_id = staging.append(new.select(*BATCH_COLUMNS, "job_id"))
    return staging.rows_of(load_id).select(*BATCH_COLUMNS, "job_id")


def ingest_reports(files: DataFrame, staging: LayeredTable, wh: Warehouse) -> DataFrame:
    """Weekly ingest of landed report files into the staging history.

    One read of the report bodies writes ``batches``, partitioned by job_id:
    each job's parsed data rows, plus one record per invalid file carrying
    its reason (``reason`` is null on data rows).  From it come the
    quarantine log (``quarantine``), the raw table of the last job and the
    staging appends of rows with unseen keys.
    """
    parsed = R.parse_with_quarantine(R.scan_reports(files))
    wh.overwrite(parsed, "batches", partition_by=["job_id"])
    jobs = files.select("job_id").distinct()
    stored = wh.read("batches", parsed.schema).join(bounded_broadcast(jobs), "job_id", "left_semi")
    wh.overwrite(stored.filter(F.col("reason").isNotNull())
                 .select("file_id", "job_id", "path", "reason", "fetched_at"), "quarantine")
    batches = stored.filter(F.col("reason").isNull()).select(*BATCH_COLUMNS, "job_id")
    positions = (files.groupBy("job_id").agg(F.min("fetched_at").alias("job_started"))
                 .join(batches.select("job_id").distinct(), "job_id", "left_semi"))
    # Stored, so that each use reads a row per job instead of all batches.
    wh.overwrite(positions, "job_positions")
    return load_batches(batches, bounded_broadcast(wh.read("job_positions")), staging, wh)


def weekly_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parse landed report files job by job and append unseen keys to staging."""
    wh = warehouse_for(spark, "weekly_ingest", warehouse)
    staging = staging_table(table(spark, tables_dir, "occurrences"), wh)
    return ingest_reports(table(spark, tables_dir, "report_files"), staging, wh)


def load_batches_to_staging(spark: SparkSession, tables_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Load already parsed batches, ascending job_id, inserting unseen keys."""
    wh = warehouse_for(spark, "load_batches_to_staging", warehouse)
    staging = staging_table(table(spark, tables_dir, "occurrences"), wh)
    batches = table(spark, tables_dir, "occurrence_batches").select(*BATCH_COLUMNS, "job_id")
    positions = batches.select("job_id").distinct().withColumn("job_started", F.lit(0))
    return load_batches(batches, bounded_broadcast(positions), staging, wh)


def seed_disease_dictionary(spark: SparkSession, tables_dir: str,
                            seeds: list[tuple[int, str]] | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Seed rows with codes the dictionary lacks; they are appended to it."""
    wh = warehouse_for(spark, "seed_disease_dictionary", warehouse)
    dictionary = LayeredTable(table(spark, tables_dir, "disease_dic"), wh, "disease_dic",
                              DISEASE_DIC)
    seed_df = spark.createDataFrame(seeds or DEFAULT_SEEDS, DISEASE_DIC)
    new = L.seed_dictionary(seed_df, dictionary.read())
    load_id = dictionary.append(new)
    return dictionary.rows_of(load_id).select("disease_code", "disease_label")


DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def typed_registry_load(spark: SparkSession, tables_dir: str,
                        run_ts: dt.datetime = DEFAULT_RUN_TS,
                        warehouse: str | None = None) -> DataFrame:
    """Load model registry rows into a fixed-schema table.

    The table is created when missing.  Rows without a model_id are
    rejected (written to ``model_runs_rejected``); a null created_at takes
    the run time.
    """
    wh = warehouse_for(spark, "typed_registry_load", warehouse)
    registry = LayeredTable(spark.createDataFrame([], MODEL_RUNS), wh, "model_runs", MODEL_RUNS)
    registry.create_if_missing()
    runs = table(spark, tables_dir, "model_runs")
    accepted, rejected = L.require_not_null(runs, ["model_id"])
    wh.append(rejected, "model_runs_rejected")
    typed = accepted.select(
        "model_id", "name", "gcs_path", "model_path", "disease_code",
        F.coalesce(F.col("created_at"), F.lit(run_ts).cast("timestamp")).alias("created_at"))
    load_id = registry.append(typed)
    return registry.rows_of(load_id).select(*[f.name for f in MODEL_RUNS.fields])


def staging_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once and how their counts disagree."""
    return S.staging_duplicate_keys(table(spark, tables_dir, "occurrences"))


def ignored_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch counts an insert-only load ignores because the key exists."""
    return S.ignored_revisions(table(spark, tables_dir, "occurrence_batches"),
                               table(spark, tables_dir, "occurrences"))


# Expected-result SQL (DuckDB dialect) for the loads and history checks.

STAGING_DUPLICATE_KEYS_SQL = """
SELECT Disease, Region, Date, count(*) AS n_rows,
       count(DISTINCT Current_Week_Occurrence_Count) AS n_counts,
       min(Current_Week_Occurrence_Count) AS min_count,
       max(Current_Week_Occurrence_Count) AS max_count
FROM occurrences GROUP BY Disease, Region, Date HAVING count(*) > 1
"""

IGNORED_REVISIONS_SQL = """
WITH b AS (SELECT DISTINCT job_id, Disease, Region, Date,
                  Current_Week_Occurrence_Count AS batch_count FROM occurrence_batches),
     r AS (SELECT Disease, Region, Date, min(Current_Week_Occurrence_Count) AS staging_min,
                  max(Current_Week_Occurrence_Count) AS staging_max
           FROM occurrences GROUP BY ALL)
SELECT b.job_id, b.Disease, b.Region, b.Date, b.batch_count, r.staging_min, r.staging_max
FROM b JOIN r USING (Disease, Region, Date)
WHERE NOT EXISTS (SELECT 1 FROM occurrences o
                  WHERE o.Disease = b.Disease AND o.Region = b.Region AND o.Date = b.Date
                    AND o.Current_Week_Occurrence_Count = b.batch_count)
"""

LOAD_BATCHES_TO_STAGING_SQL = """
WITH fresh AS (SELECT * FROM occurrence_batches b
               WHERE NOT EXISTS (SELECT 1 FROM occurrences o WHERE o.Disease = b.Disease
                                 AND o.Region = b.Region AND o.Date = b.Date)),
     firsts AS (SELECT Disease, Region, Date, min(job_id) AS job_id FROM fresh GROUP BY ALL)
SELECT f.Disease, f.Region, f.Current_Week_Occurrence_Count, f.Date, f.job_id
FROM fresh f JOIN firsts USING (Disease, Region, Date, job_id)
"""

SEED_DISEASE_DICTIONARY_SQL = """
SELECT s.disease_code, s.disease_label
FROM (VALUES """ + ", ".join(
    "(CAST({} AS BIGINT), '{}')".format(c, label.replace("'", "''")) for c, label in DEFAULT_SEEDS) + """
) AS s(disease_code, disease_label)
WHERE s.disease_code NOT IN (SELECT disease_code FROM disease_dic)
"""

TYPED_REGISTRY_LOAD_SQL = """
SELECT model_id, name, gcs_path, model_path, disease_code,
       coalesce(created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_at
FROM model_runs WHERE model_id IS NOT NULL
"""
