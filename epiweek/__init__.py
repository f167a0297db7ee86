"""Weekly surveillance analytics on Apache Spark.

The package turns weekly report files into a typed, insert-only history of
counts per disease, reporting area and week; joins that history to disease,
symptom and census dimensions; and tunes, trains, backtests and applies
seasonal ARIMA and random-forest models for many series at once.

Layout:

* ``functions``  Column expressions (text cleanup, dates, ids, metrics).
* ``sources``    Readers for the stored inputs (tables, report files, pages,
                 census payloads, artifacts, model replies).
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      Whole jobs over a folder of tables; each query is a function
                 of ``(spark, tables_dir)``.
* ``streaming``  The incremental report ingest as a Structured Streaming job.
"""

__version__ = "0.1.0"
