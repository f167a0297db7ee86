"""Helpers shared by the corpus operators: slicing of Arrow batches into
pieces of bounded size, per-worker model caches, and size-checked broadcasts."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from epiweek.llm.hashing import forget_powers
from epiweek.session import new_run_dir

# Rows, and elements of their arrays, that a side may have and still be
# broadcast.  Sides hold ids, numbers and short spans only.
BROADCAST_ROWS = 1_000_000
BROADCAST_ELEMENTS = 4_000_000

_MODELS: dict[tuple[str, str], object] = {}


def forget_models() -> None:
    """Let the models of earlier operators go.  Spark keeps Python workers from
    one job to the next; operators without a model call this first."""
    _MODELS.clear()
    forget_powers()


def release_memory() -> None:
    """Give memory that earlier batches and jobs have freed back to the
    system; Python workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def bounded_slices(texts, max_size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges [a, b) of ``texts`` that hold about ``max_size`` characters or
    one text, so that working arrays stay small whatever the batch size."""
    release_memory()
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text is not None else 0
        if size and size + n > max_size:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def cached_model(kind: str, data: bytes, build: Callable[[bytes], object]):
    """``build(data)``, made once in each Python worker.

    Spark keeps workers from one job to the next, so models of other
    operators (the first word of ``kind`` names them) are let go."""
    key = (kind, hashlib.sha256(data).hexdigest())
    if any(k[0].split()[0] != kind.split()[0] for k in _MODELS) or not _MODELS:
        forget_models()
    if key not in _MODELS:
        _MODELS[key] = build(data)
    return _MODELS[key]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back: the
    rows survive lost executors and are not computed again."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one operator writes and reads back, and can remove once
    nothing needs them any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.paths = spark, new_run_dir(spark, name), {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = self.paths[name] = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        jvm, jsc = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows and not
    too many array elements, else unmarked, which leaves a shuffle join."""
    arrays = [F.coalesce(F.size(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    size = df.limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum(sum(arrays, F.lit(0))).alias("elements")).first()
    return F.broadcast(df) if size.rows <= max_rows and (size.elements or 0) <= BROADCAST_ELEMENTS else df
