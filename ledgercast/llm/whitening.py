"""Whiten embeddings: decorrelated components of variance 1, from mixed-precision eigenvectors.

Entries are taken in steps of 1/64, so sums over any number of vectors are
whole numbers and don't depend on how the vectors are spread over tasks. Each
task centres its distinct vectors at the integers nearest to the mean and adds
up their products; what is left between those integers and the mean is
corrected exactly, and the covariance is rounded once.

Its eigenvectors are first found in single precision and then corrected by the
iteration of Ogita and Aishima (2018), which needs only matrix products, here
in extended precision. Vectors whose eigenvalues lie too close together to be
told apart are kept orthogonal at first; a small eigenproblem within their span
separates them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import run_path, ship_package

STEPS = 64
SHIFT = 1_000_000
MOST_COMPONENTS = 16
BLOCK_ROWS = 1 << 14
ROUNDS = 30

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def grid_vectors(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors of the usable rows, one pair per vector length.

    A vector is usable if it is there, isn't empty and has finite entries only.
    """
    lists = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    out = []
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = lists.take(pa.array(rows)).flatten().cast(pa.float64())
        values = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, length)
        good = np.isfinite(values).all(axis=1)
        out.append((rows[good], np.floor(STEPS * values[good]).astype(np.int64) + SHIFT))
    return out


def _packed(batches):
    for batch in batches:
        for _, x in grid_vectors(batch):
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])


def _blocks(batches, length: int):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.column("x").slice(at, BLOCK_ROWS).to_pylist()
            yield np.frombuffer(b"".join(part), dtype=np.int64).reshape(-1, length)


def _cells(name: str, values: np.ndarray, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.reshape(-1), kind)], names=["cell", name])


def _sums(length: int):
    def run(batches):
        total = np.zeros(length, dtype=np.int64)
        for x in _blocks(batches, length):
            total += (x - SHIFT).sum(axis=0)
        yield _cells("value", total, pa.int64())
    return run


def _products(length: int, centre: np.ndarray):
    """Sums of products of the centred vectors. Products of floats are exact while they stay below 2**53."""
    def run(batches):
        total = np.zeros((length, length), dtype=np.int64)
        for x in _blocks(batches, length):
            d = (x - centre).astype(np.float64)
            rows = max(1, int(2.0 ** 53 / max(1.0, np.abs(d).max(initial=1.0) ** 2)))
            for at in range(0, len(d), rows):
                total += (d[at:at + rows].T @ d[at:at + rows]).astype(np.int64)
        yield _cells("value", total, pa.int64())
    return run


def _whole_sum(rows: DataFrame, size: int) -> list[int]:
    """The cells' exact totals; there are as many as the model has entries, whatever the number of vectors."""
    found = rows.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    out = [0] * size
    for r in found:
        out[r["cell"]] = int(r["value"])
    return out


def _extended(number: int) -> np.longdouble:
    high = float(number)
    return np.longdouble(high) + np.longdouble(float(number - int(high)))


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors ``x`` of the symmetric matrix ``a`` in the precision of ``a``.

    Returns eigenvalues, falling, and their unit eigenvectors as columns.
    """
    size, kind = len(a), a.dtype
    x, eye, tiny = x.astype(kind), np.eye(len(a), dtype=a.dtype), np.finfo(kind).eps
    scale, before = np.abs(a).sum(axis=1).max(), np.inf
    for _ in range(ROUNDS):
        r = eye - x.T @ x
        s = x.T @ (a @ x)
        # Rounding leaves it slightly askew, which small gaps would blow up into vectors that aren't orthogonal.
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = np.abs(s - np.diag(np.diag(s))).sum(axis=1).max()
        close = np.maximum(2 * (off + scale * np.abs(r).sum(axis=1).max()), 8 * size * tiny * scale)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ e
        change = np.abs(e).max()
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Neighbours that can't be told apart yet: solve the small problem within their span.
        cuts = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for group in np.split(np.arange(size), cuts):
            if len(group) > 1:
                span = x[:, group]
                inner = span.T @ (a @ span - values[group].mean() * span)
                inner = (inner + inner.T) / 2
                width = np.abs(inner).max()
                if width > size * tiny * scale:
                    _, turn = np.linalg.eigh((inner / width).astype(np.float64))
                    x[:, group] = span @ turn[:, ::-1].astype(kind)
        if change < 4 * size * tiny or (change >= before and change < 1e-15):
            break
        before = change
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric extended-precision matrix."""
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    _, start = np.linalg.eigh((a / scale).astype(np.float32))
    values, vectors = refine_eigenvectors(a / scale, start[:, ::-1])
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact ``n * x - S`` of whole-number vectors."""
    return n * (x - SHIFT) - sums


def _moments(length: int, n: int, sums: np.ndarray, weights: np.ndarray):
    def run(batches):
        total = np.zeros((weights.shape[1], weights.shape[1]))
        for x in _blocks(batches, length):
            z = _centred(x, n, sums) / n @ weights
            total += z.T @ z
        yield _cells("value", total, pa.float64())
    return run


def _project(length: int, n: int, sums: np.ndarray, weights: np.ndarray, explained: np.ndarray, identity_error: float):
    k = weights.shape[1]

    def run(batches):
        for batch in batches:
            for rows, x in grid_vectors(batch):
                if x.shape[1] != length or not len(rows):
                    continue
                for at in range(0, len(rows), BLOCK_ROWS):
                    d, own = _centred(x[at:at + BLOCK_ROWS], n, sums), rows[at:at + BLOCK_ROWS]
                    ids = batch.column("vec_id").take(pa.array(np.repeat(own, k))).cast(pa.int64())
                    fits = (d.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
                    deviation = pa.array(np.repeat((d * d).sum(axis=1), k), mask=~np.repeat(fits, k))
                    m = len(own) * k
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))), pa.array(np.full(m, n)),
                         deviation, pa.array((d / n @ weights).reshape(-1)), pa.array(np.tile(explained, len(own))),
                         pa.array(np.full(m, identity_error))],
                        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = MOST_COMPONENTS, path: str | None = None) -> DataFrame:
    """Project each vector on the directions of largest variance, scaled to variance 1.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. The
    directions are fitted on every distinct vector once, so copies don't pull
    them. Returns one row per usable vector and component: ``vec_id``,
    ``component`` (from 1 by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of ``(n * x - S) ** 2`` with ``x`` the
    entries in steps and ``S`` their sums; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (largest
    entry by which the whitened covariance misses the identity).

    Missing and empty vectors and those with missing or non-finite entries are
    left out. If lengths differ, those of the most frequent length among
    distinct vectors count (of equally frequent ones, the longest). Directions
    without variance can't be scaled and have no rows, so a table with one
    distinct vector or none gives an empty result. Rows that repeat an id stay
    rows of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = path or run_path(spark, "whitening")
    vectors = vectors.select("vec_id", "embedding")
    vectors.select("embedding").mapInArrow(_packed, "x binary").distinct().write.parquet(f"{path}/distinct")
    fit = spark.read.parquet(f"{path}/distinct")

    most = fit.groupBy(F.octet_length("x").alias("bytes")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("bytes")).first()
    if most is None:
        return spark.createDataFrame([], SCHEMA)
    length, n = most["bytes"] // 8, most["n"]
    fit = fit.where(F.octet_length("x") == most["bytes"])

    sums = _whole_sum(fit.mapInArrow(_sums(length), "cell long, value long"), length)
    centre = [round(s / n) for s in sums]
    products = _whole_sum(fit.mapInArrow(_products(length, np.array(centre) + SHIFT), "cell long, value long"), length * length)
    rest = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.array([_extended(n * products[i * length + j] - rest[i] * rest[j]) for i in range(length) for j in range(length)],
                          dtype=np.longdouble).reshape(length, length) / np.longdouble(n) / np.longdouble(n)

    values, directions = eigen(covariance)
    keep = min(components, int((values > length * 4e-16 * max(values[0], 0)).sum())) if values[0] > 0 else 0
    if not keep:
        return spark.createDataFrame([], SCHEMA)
    weights = directions[:, :keep] / np.sqrt(values[:keep])
    sums = np.array(sums, dtype=np.int64)
    found = fit.mapInArrow(_moments(length, n, sums, weights), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros(keep * keep)
    moments[[r["cell"] for r in found]] = [r["value"] for r in found]
    identity_error = float(np.abs(moments.reshape(keep, keep) / n - np.eye(keep)).max())
    explained = values[:keep] / float(np.trace(covariance))
    return vectors.mapInArrow(_project(length, n, sums, weights, explained, identity_error), SCHEMA)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
