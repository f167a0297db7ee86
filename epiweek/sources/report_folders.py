"""Raw report files, as downloads leave them: one folder per job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.session import ship_package

# Files whose bodies a task holds at once.
FILES_AT_ONCE = 500


def read_report_folders(spark: SparkSession, landing: str, job_id: str | None = None) -> DataFrame:
    """The ``.txt`` files of all jobs, or of one, in the shape of the stored
    ``report_files``.

    ``path`` is the job's folder and the file name.  ``file_id`` is null, and
    ``fetched_at`` is the time at which the file was written.  Empty files,
    and files that vanish while the job runs, are passed over.  A chosen job without such
    files raises FileNotFoundError.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing if job_id is None else f"{landing.rstrip('/')}/{job_id}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(root.toString())
    if job_id is not None and not any(f.getPath().getName().endswith(".txt") for f in fs.listStatus(root)):
        raise FileNotFoundError(f"no report files in {root.toString()}")
    try:
        files = _read_in_tasks(spark, fs.makeQualified(root).toUri().toString())
    except (ValueError, OSError):
        # A store that only Spark's own readers know.
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").option("recursiveFileLookup", True)
                 .option("ignoreMissingFiles", True).load(root.toString()))
    path = F.regexp_extract("path", "[^/]+/[^/]+$", 0)
    rows = files.select(F.lit(None).cast("bigint").alias("file_id"), F.substring_index(path, "/", 1).alias("job_id"),
                        path.alias("path"), F.col("content").alias("body"), F.col("modificationTime").alias("fetched_at"))
    return rows


def _hidden(name: str) -> bool:
    """Whether Spark's readers pass over a file or folder of this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_")


def _read_in_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` as Spark's binary reader gives them.

    That reader gathers the status of every file before it starts.  Here only
    the names directly below ``root`` are gathered; tasks list the folders.
    """
    from pyarrow import fs

    store, top = fs.FileSystem.from_uri(root)
    found = [(f.path, f.type == fs.FileType.Directory) for f in store.get_file_info(fs.FileSelector(top)) if not _hidden(f.base_name)]
    ship_package(spark)

    def listed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(root)
        for frame in frames:
            for path, folder in frame.itertuples(index=False):
                inside = store.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True) if folder else [path])
                yield pd.DataFrame({"path": [f.path for f in inside if f.type == fs.FileType.File and f.size and f.base_name.endswith(".txt")
                                             and not any(map(_hidden, f.path[len(path):].split("/")))]}, dtype=object)

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(root)
        for frame in frames:
            for lo in range(0, len(frame), FILES_AT_ONCE):
                rows = []
                for path in frame["path"][lo:lo + FILES_AT_ONCE]:
                    try:
                        with store.open_input_stream(path) as file:
                            body = file.read()
                        rows.append((path, body, store.get_file_info(path).mtime_ns // 1_000_000))
                    except FileNotFoundError:
                        continue
                yield pd.DataFrame(rows, columns=["path", "content", "written"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    names = spark.createDataFrame(found, "path string, folder boolean").repartition(tasks).mapInPandas(listed, "path string")
    files = names.repartition(tasks).mapInPandas(read, "path string, content binary, written long")
    return files.select("path", "content", F.timestamp_millis("written").alias("modificationTime"))
