"""Vector code compression: every vector becomes one small code per part, in exact integer arithmetic.

Vectors are scaled to integers and cut into parts; each part is replaced by the number of
the nearest entry of its codebook. Distances are compared after an integer Walsh-Hadamard
transform, which multiplies squared distances by the transform's size. Its coefficients
are taken in sequency order, slow changes first, so the first few mostly tell that an entry
is farther away than the best one, and the rest of the sum is skipped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir

SCALE = 256
MOST_LONG = 2 ** 63 - 1
LIMB = 32


def _integers(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of doubles: 64-bit integers, or Python's own where later sums of squares could outgrow them."""
    if not len(values) or np.abs(values).max() < 2 ** 10:
        return np.floor(values * SCALE).astype(np.int64)
    return np.array([math.floor(x * SCALE) if abs(x) < 2 ** 40 else int(x) * SCALE for x in values.tolist()], object)


def widen(x: np.ndarray, size: int) -> np.ndarray:
    """``x`` with zeros up to ``size`` on its last axis."""
    out = np.zeros((*x.shape[:-1], size), x.dtype)
    out[..., :x.shape[-1]] = x
    return out


def cut(values: np.ndarray, size: int, parts: int) -> np.ndarray:
    """Vectors of ``size`` components, given one after the other, as integers by vector, part and place.

    Zeros follow the last component where the parts would not be equal otherwise.
    """
    whole = _integers(values).reshape(-1, size)
    width = -(-size // parts)
    return widen(whole, width * parts).reshape(len(whole), parts, width)


def sequency(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of the last axis, zero-padded to a power of two, by number of sign changes."""
    size = 1 << max(x.shape[-1] - 1, 0).bit_length()
    x = widen(x, size)
    step = 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(x.shape)
        step *= 2
    signs = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)])
    return x[..., np.argsort(np.abs(np.diff(signs, axis=1)).sum(axis=1))]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each point, the first of equal ones, and the squared distances.

    Both arguments are transformed by :func:`sequency`.
    """
    size = points.shape[1]
    sums = (points[:, :1] - entries[:, 0]) ** 2
    likely = entries[np.argmin(sums, axis=1)]
    bound = ((points - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(1, size):
        sums = sums + (points[row, k] - entries[entry, k]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # The likely entry itself is always left, so every point has a row here; entries are in ascending order.
    order = np.lexsort((entry, sums, row)) if sums.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], sums[i], entry[i])), np.int64)
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return entry[first], sums[first] // size


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` without those that are null, empty or hold a null, infinite or undefined component.

    Vectors of another length than the one of the smallest ``vec_id`` have no place in its codebooks and go too.
    """
    x = F.col(vector)
    good = vectors.where(x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    size = good.agg(F.min_by(F.size(x), "vec_id")).first()[0]
    return good.where(F.size(x) == F.lit(size))


def _batches(batches: Iterator[pa.RecordBatch], parts: int, rows: int = 2048) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small pieces of Arrow batches, with the vectors of their first column as integers."""
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            piece = batch.slice(a, rows)
            values = piece.column(0).flatten().to_numpy(zero_copy_only=False)
            yield piece, cut(values, len(values) // piece.num_rows, parts)


def _assign(x: np.ndarray, books: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    points, entries = sequency(x), sequency(books)
    return [nearest(points[:, p], entries[p]) for p in range(x.shape[1])]


def train_codebooks(vectors: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64,
                    rounds: int = 2) -> np.ndarray | None:
    """Codebooks by part, entry and place, moved ``rounds`` times to the middle of the vectors assigned to them.

    They start as the parts of the ``entries`` vectors of smallest ``vec_id``. ``vectors`` must be
    :func:`usable`; of no vectors there are no codebooks. The driver sees sums per entry only.
    """
    values = F.col(vector).cast("array<double>").alias("v")
    start = vectors.select("vec_id", values).orderBy("vec_id", "v").limit(entries).collect()
    if not start:
        return None
    books = cut(np.array([r["v"] for r in start]).ravel(), len(start[0]["v"]), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        shape, shared = books.shape, vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*shape[:2], shape[2] + 1), object)  # the last place counts the vectors
            for _, x in _batches(batches, parts):
                own = np.zeros(sums.shape, x.dtype)
                for p, (entry, _) in enumerate(_assign(x, shared.value)):
                    np.add.at(own[p, :, :-1], entry, x[:, p])
                    np.add.at(own[p, :, -1], entry, 1)
                sums += own.astype(object)
            place, rest, limb = np.flatnonzero(sums), sums.ravel(), 0
            rest = rest[place]
            while len(place):
                # 32 bits at a time, the sign in the last ones, so that sums over all tasks fit whatever their size.
                last = all(-MOST_LONG >> LIMB <= v <= MOST_LONG >> LIMB for v in rest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(np.full(len(place), limb)),
                     pa.array([v if last else v & (1 << LIMB) - 1 for v in rest], pa.int64())], ["place", "limb", "value"])
                if last:
                    return
                rest, limb = rest >> LIMB, limb + 1

        found = (vectors.select(values).mapInArrow(add_up, "place bigint, limb bigint, value bigint")
                 .groupBy("place", "limb").agg(F.sum("value").alias("value")).collect())
        sums = np.zeros(math.prod(shape[:2]) * (shape[2] + 1), object)
        for r in found:
            sums[r["place"]] += r["value"] << LIMB * r["limb"]
        sums = sums.reshape(*shape[:2], -1)
        moved = [[[v // own[-1] for v in own[:-1]] if own[-1] else old for own, old in zip(s, b)]
                 for s, b in zip(sums.tolist(), books.tolist())]
        books = np.array(moved, books.dtype if max(abs(v) for b in moved for e in b for v in e) < 2 ** 18 else object)
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and the squared ``error`` of every vector.

    An error beyond 64 bits is null.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in _batches(batches, len(shared.value)):
            found = _assign(x, shared.value)
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = sum(error.astype(object) for _, error in found)
            yield pa.RecordBatch.from_arrays(
                [piece.column(1), piece.column(2), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array([e if e <= MOST_LONG else None for e in errors], pa.int64())],
                ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select(F.col(vector).cast("array<double>").alias("v"), "vec_id", "label").mapInArrow(
        judge, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error bigint")


def compression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every usable vector, with the errors of its label and a digest of the codebooks."""
    vectors = usable(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    books = train_codebooks(vectors)
    if books is None:
        books = np.zeros((1, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    path = new_work_dir(spark, "vector-codes")
    encode(vectors, books).write.parquet(path)
    codes = spark.read.parquet(path)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
