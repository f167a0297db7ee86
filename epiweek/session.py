"""Session helpers: a configured SparkSession and the shared output folder.

Jobs that write tables (staging appends, dimensions, registry rows, model
states) put them under a *warehouse root* on shared storage.  The root comes
from the session: ``epiweek.warehouse.dir`` when set, otherwise a folder below
``spark.checkpoint.dir``.  Nothing here falls back to a machine-local
temporary folder, because on a cluster such a folder is not visible to every
executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "epiweek.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "epiweek",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time (report weeks and run ids are UTC), adaptive query
    execution with skew-join splitting, and the UI off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    try:
        configured = configured or spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        pass
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or set epiweek.warehouse.dir) before running jobs that write")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the tables written by jobs.

    In order: ``epiweek.warehouse.dir``; a folder below
    ``spark.checkpoint.dir``; a folder below Spark's own
    ``spark.sql.warehouse.dir`` (the cluster's managed-table location).
    """
    try:
        configured = spark.conf.get(WAREHOUSE_CONF, None)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    try:
        return checkpoint_dir(spark) + "/epiweek-warehouse"
    except RuntimeError:
        pass
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/epiweek"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one run of job ``name``."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that hand batches to NumPy (``mapInPandas``) run code from this
    package inside executors.  When the package is not installed on the
    cluster, it is zipped once per session into the shared warehouse folder
    (named by content hash) and registered with ``addPyFile``, which is what
    ``spark-submit --py-files`` does.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import epiweek

    pkg_dir = os.path.dirname(os.path.abspath(epiweek.__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), (2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{warehouse_root(spark)}/_pylib/epiweek-{digest}.zip"
    jvm, jsc = sc._jvm, sc._jsc
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
