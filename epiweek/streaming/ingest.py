"""Incremental report ingest with Structured Streaming.

Report files land over time, each job's files together.  The stream reads
newly landed files, parses them exactly as the batch ingest does, and in
``foreachBatch`` appends rows whose (Disease, Region, Date) key the staging
history lacks.  There is no watermark: a report for a week years old is
still loaded, because the staging history itself (not stream state) is the
record of which keys exist.

Exactly-once appends: each micro-batch writes its rows under the load id
``stream-<batch id>`` with dynamic partition overwrite, and reads staging
without that load id.  A micro-batch replayed after a failure therefore
replaces its own rows instead of adding them twice; the checkpoint records
which files each batch consumed, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiweek.operators import loads as L
from epiweek.operators import reports as R
from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.plans.common import LayeredTable
from epiweek.plans.loads import BATCH_COLUMNS
from epiweek.schemas import REPORT_FILES


RAW_FILES = "path string, modificationTime timestamp, length long, content binary"


def report_stream(spark: SparkSession, landing: str, source_format: str = "parquet") -> DataFrame:
    """Landed report files as a stream with the report_files columns.

    A micro-batch takes everything that has landed, so a job whose files
    arrive together is never cut in two.

    ``parquet``: landed files hold report_files rows.  ``binaryFile``: raw
    ``.txt`` report files under ``<landing>/<job_id>/``; the job id is the
    parent folder and the fetch time the file's modification time.
    """
    if source_format == "parquet":
        return spark.readStream.schema(REPORT_FILES).parquet(landing)
    if source_format == "binaryFile":
        raw = (spark.readStream.format("binaryFile").schema(RAW_FILES)
               .option("pathGlobFilter", "*.txt").option("recursiveFileLookup", "true").load(landing))
        job = F.element_at(F.split("path", "/"), -2)
        return raw.select(F.xxhash64("path").alias("file_id"), job.alias("job_id"),
                          F.concat_ws("/", job, F.element_at(F.split("path", "/"), -1))
                          .alias("path"),
                          F.col("content").alias("body"),
                          F.col("modificationTime").alias("fetched_at"))
    raise ValueError("source_format must be 'parquet' or 'binaryFile'")


def load_micro_batch(files: DataFrame, batch_id: int, staging: LayeredTable) -> None:
    """Parse one micro-batch of files and append unseen keys to staging."""
    load_id = f"stream-{batch_id:012d}"
    rows = R.parse_reports(R.scan_reports(files)).select(*BATCH_COLUMNS, "job_id")
    wh = staging.wh
    wh.overwrite(rows.withColumn("load_id", F.lit(load_id)), "stream_batches", partition_by=["load_id"])
    parsed = wh.read("stream_batches", rows.withColumn("load_id", F.lit(load_id)).schema).filter(
        F.col("load_id") == load_id).drop("load_id")
    positions = bounded_broadcast(files.groupBy("job_id").agg(F.min("fetched_at")
                                                              .alias("job_started")))
    ordered = parsed.join(positions, "job_id", "inner")
    history = staging.base.select(*staging.columns).unionByName(
        staging.appended().filter(F.col("load_id") != load_id).select(*staging.columns))
    new = L.insert_new(ordered, history, order_cols=["job_started", "job_id"])
    staging.append(new.select(*BATCH_COLUMNS, "job_id"), load_id)


def start_ingest(spark: SparkSession, landing: str, staging: LayeredTable, checkpoint: str,
                 source_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed
    and stops, as a scheduled incremental run does."""
    stream = report_stream(spark, landing, source_format)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(batch, batch_id, staging)

    writer = (stream.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
