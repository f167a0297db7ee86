"""Short codes for vectors, by product quantisation.

Vectors are cut into parts, and each part position has a codebook of entries
that Lloyd's algorithm fits.  Every entry is owned by the partitions that hold
its member parts, keyed by position, entry and a salt, so that an entry with
very many members has many owners.  Owners compute the new entry from the
members that reside with them; members then look for their nearest entry, and
only those that change it are shuffled to the new owners.  The codebooks, a
few thousand numbers, are all that passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import small_side, written
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

# A component becomes the integer floor(SCALE * x).
SCALE = 1024
# Partitions that share an entry's members, and vectors for each further one.
SALTS, VECTORS_PER_SALT = 16, 1_000_000
# Float products of integers up to this size are exact.
EXACT_FLOAT = 1 << 20
_ROWS = 4096
MEMBERS = "position int, entry int, salt int, part array<long>"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int) -> DataFrame:
    """(id, vector, row) with components in whole numbers, of the rows that
    can be coded; ``row`` holds all columns.

    Left out are vectors that are null or empty, hold a null or non-finite
    component, or differ in length from the sound vector with the least id.
    """
    x = F.col("vector")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.struct("*").alias("row"))
    rows = rows.where(x.isNotNull() & sound & (F.size(x) > 0))
    first = rows.agg(F.min_by(F.size(x), F.struct("id", "vector"))).first()[0]
    if first and first % parts:
        raise ValueError(f"vectors of {first} components cannot be cut into {parts} equal parts")
    return rows.where(F.size(x) == (first or 0)).withColumn("vector", F.transform(x, lambda v: F.floor(v * SCALE)))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the lower one of equals, and the
    squared distance."""
    best, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    exact = max(np.abs(parts).max(initial=0), np.abs(entries).max()) < EXACT_FLOAT
    lengths = (entries ** 2).sum(1)
    for a in range(0, len(parts), _ROWS if exact else 64):
        own = parts[a:a + (_ROWS if exact else 64)]
        if exact:
            distance = lengths - 2 * (own.astype(np.float64) @ entries.T.astype(np.float64))
        else:
            distance = ((own[:, None] - entries) ** 2).sum(2)
        at = distance.argmin(1)
        best[a:a + len(own)] = at
        error[a:a + len(own)] = ((own - entries[at]) ** 2).sum(1)
    return best, error


def first_members(vectors: DataFrame, parts: int, salts: int) -> DataFrame:
    """The parts of all vectors, without an entry."""
    width = (F.size("vector") / parts).cast("int")
    cut = F.array(*[F.struct(F.lit(p).alias("position"), F.slice("vector", width * p + 1, width).alias("part")) for p in range(parts)])
    salt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(salts)).cast("int").alias("salt")
    return vectors.select(salt, F.explode(cut).alias("c")).select(
        "c.position", F.lit(-1).alias("entry"), "salt", "c.part")


def migrate(members: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Members with their nearest entries.  Those that keep their entry stay
    in their partition, the others move to an owner of the new one."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, part = batch.column("position").to_numpy(), batch.column("part")
            entry = np.empty(len(position), np.int32)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], _ = nearest(as_matrix(part.take(pa.array(at))), codebooks[p])
            moves = pa.array(entry != batch.column("entry").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("position"), pa.array(entry), batch.column("salt"), part, moves],
                                             ["position", "entry", "salt", "part", "moves"])

    chosen = members.mapInArrow(choose, MEMBERS + ", moves boolean")
    moved = chosen.where("moves").repartition("position", "entry", "salt")
    return chosen.where("NOT moves").union(moved).drop("moves")


def updated(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks in which each entry is the mean of its members, rounded down;
    entries without members stay.  Owners send one sum for each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            position, entry = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                at = at[np.argsort(entry[at], kind="stable")]
                first = np.flatnonzero(np.diff(entry[at], prepend=-1))
                part = as_matrix(batch.column("part").take(pa.array(at)))
                sums[p][entry[at[first]], 1:] += np.add.reduceat(part, first)
                sums[p][entry[at[first]], 0] += np.diff(first, append=len(at))
        rows = [(p, e, s[e].tolist()) for p, s in enumerate(sums) for e in np.flatnonzero(s[:, 0]).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int32(), pa.int32(), pa.list_(pa.int64())))], ["position", "entry", "sums"])

    width = max(c.shape[1] for c in codebooks) + 1
    sums = members.mapInArrow(add, "position int, entry int, sums array<long>").groupBy("position", "entry").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    new = [c.copy() for c in codebooks]
    for row in sums.collect():
        count, *total = row.sums
        new[row.position][row.entry] = np.array(total) // count
    return new


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook for each part position, from (id, vector) rows.

    They start as the parts of the vectors with the least ids."""
    first = vectors.orderBy("id", "vector").select("vector").limit(entries).collect()
    if not first:
        return [np.zeros((0, 1), np.int64)] * parts
    codebooks = [np.ascontiguousarray(c) for c in np.split(np.array([r.vector for r in first], np.int64), parts, axis=1)]
    salts = SALTS + vectors.count() // VECTORS_PER_SALT
    members = first_members(vectors, parts, salts)
    for _ in range(rounds):
        members = written(migrate(members, codebooks), "members")
        before, codebooks = codebooks, updated(members, codebooks)
        if all((a == b).all() for a, b in zip(before, codebooks, strict=True)):
            break  # no part would choose another entry
    return codebooks


def encoded(vector: Column, codebooks: list[np.ndarray]) -> Column:
    """``code``, two hexadecimal digits for the entry of each part, and
    ``error``, the squared distance to the entries."""

    @F.arrow_udf("code string, error long")
    def run(vectors: pa.Array) -> pa.Array:
        found = [nearest(part, c) for part, c in zip(np.split(as_matrix(vectors), len(codebooks), axis=1), codebooks, strict=True)]
        codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(f[1] for f in found))],
                                          ["code", "error"])

    return run(vector)


def decode(code: str, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in its original scale."""
    entries = [c[i] for i, c in zip(bytes.fromhex(code), codebooks, strict=True)]
    return (np.concatenate(entries) + 0.5) / SCALE


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
             entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows that can be coded with all their columns in ``row``, their
    ``code`` and ``error``; and the codebooks.  At most 256 entries fit into a
    code.  Rows that repeat an id are coded one by one."""
    whole = whole_vectors(vectors, id_col, vector_col, parts)
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    return whole.select("row", encoded(F.col("vector"), codebooks).alias("c")).select("row", "c.*"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, the error summed over each
    label, and a digest of the codebooks."""
    ship_package(spark)
    coded, codebooks = compress(read_table(spark, tables_dir, "embeddings"))
    coded = written(coded.select("row.vec_id", "row.label", "code", "error"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    return coded.join(small_side(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
