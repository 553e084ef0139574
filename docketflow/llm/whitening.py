"""Principal components of a table of vectors, and the vectors whitened by them.

Golub-Kahan-Lanczos bidiagonalisation: products of the centred matrix with a short vector and of its
transpose with the long result alternate, and what they leave behind is a small bidiagonal matrix whose
singular values and vectors are those of the whole. The long vectors are never stored: each is the matrix
times a short vector of coefficients, so a pass over the rows makes them where they are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import saved

_TINY = 1e-12  # of the largest singular value: what lies below is rounding


def finite_vectors(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers floor(``scale`` c), of the rows whose entries are all finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(usable).select(F.col(row_id).alias("id"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors of each batch as whole numbers, one a row, zeros behind shorter ones."""
    for batch in batches:
        column = batch.column("x")
        block = np.zeros((len(column), width), np.int64)
        sizes = np.diff(column.offsets.to_numpy())
        block[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        yield block


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``part(block)`` over all blocks of rows; tasks add up their own, Spark adds up theirs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches, width):
            total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "v": total})

    found = rows.select("x").mapInArrow(add, f"at int, v {kind}").groupBy("at").agg(F.sum("v").alias("v"))
    return [r.v for r in sorted(found.collect())]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a matrix X with ``width`` columns, and their right vectors as columns.

    ``product(C)`` gives Xᵀu and Uᵀu for the long vectors U = XC, of which u is the last. Each new vector follows
    from the two before it and is then made orthogonal to all. Steps end when the wanted vectors are exact to
    ``tolerance`` (what the next step can add to them, against the distance to other values) or all directions are used.
    """
    random = np.random.default_rng(0)
    basis, long, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))  # v, coefficients of u, Xᵀu
    v, link, largest = random.standard_normal(width), 0.0, 0.0
    values, vectors = np.zeros(0), np.zeros((width, 0))
    while basis.shape[1] < width:
        fresh = link == 0
        v = v / np.linalg.norm(v)
        c = v if fresh else v - link * long[:, -1]
        out = product(np.column_stack([long, c]))
        inner, square = out[width:-1], out[-1]
        length = np.sqrt(max(square - inner @ inner, 0.0))
        largest = max(largest, length)
        if length <= _TINY * largest:
            if fresh:  # a random direction, yet nothing lies in it: the rest is empty
                break
            c, new = np.zeros(width), np.zeros(width)
        else:
            c, new = (c - long @ inner) / length, (out[:width] - back @ inner) / length
        basis, long, back = np.column_stack([basis, v]), np.column_stack([long, c]), np.column_stack([back, new])
        rows, values, columns = np.linalg.svd(back.T @ basis)
        vectors = basis @ columns.T
        v = new
        for _ in range(2):
            v = v - basis @ (basis.T @ v)
        link = np.linalg.norm(v)
        if link <= _TINY * largest:
            v, link = random.standard_normal(width), 0.0
            v = v - basis @ (basis.T @ v)
        elif len(values) > wanted:
            apart = -np.diff(values)[:wanted]
            if np.all(link * np.abs(rows[-1, :wanted]) <= tolerance * np.minimum(apart, np.append(np.inf, apart[:-1]))):
                break
    real = values[:wanted] > _TINY * largest
    return values[:wanted][real], vectors[:, :wanted][:, real]


def _squares(x: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row."""
    if x.size and x.shape[1] * float(np.abs(x).max()) ** 2 >= 2 ** 62:
        return pa.array([Decimal(sum(int(c) ** 2 for c in row)) for row in x], pa.decimal128(38, 0))
    return pa.array((x * x).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector along the first ``components`` principal components, scaled to variance 1 there.

    Entries count as whole numbers, floor(``scale`` c). The covariance is that of the distinct vectors, ``n`` in number.
    One row per vector and component: the id, ``component`` from 1, ``n``, ``deviation`` (the exact squared distance
    from the mean, times n squared), ``whitened``, the component's share of all variance ``explained``, and
    ``identity_error``, how far the whitened vectors' covariance is from the identity.

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors count as zero behind
    their end. Directions without variance are no components: a table of equal vectors, or an empty one, gives no
    row. Repeated rows count once for the covariance, and each gets its rows. Only sums as long as a vector
    reach the Spark driver.
    """
    rows = saved(finite_vectors(vectors, row_id, vector, scale), "vectors")
    fit = saved(rows.select("x").distinct(), "vectors")
    n, width = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    *sums, squares = _summed(fit, width, lambda x: np.append(x.sum(axis=0), (x * x).sum()), "long") or [0]
    sums = np.array(sums, np.int64)
    mean = sums / max(n, 1)

    def product(c: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ c
            return np.concatenate([u[:, -1] @ x, u[:, -1] @ u])
        return np.array(_summed(fit, width, part))

    values, axes = bidiagonalise(product, width, components) if n > 1 else (np.zeros(0), np.zeros((width, 0)))
    k = len(values)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)]) if k else axes
    variance = values ** 2 / max(n, 1)
    trace = (n * squares - sum(int(s) ** 2 for s in sums)) / max(n, 1) ** 2
    into = axes / np.sqrt(variance)
    error = 0.0
    if k:
        white = lambda x: (x - mean) @ into
        error = float(np.abs(np.reshape(_summed(fit, width, lambda x: (white(x).T @ white(x)).ravel()), (k, k)) / n - np.eye(k)).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = next(_blocks([batch], width))
            at = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(at)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "deviation": _squares(n * x - sums).take(pa.array(at)), "whitened": ((x - mean) @ into).ravel(),
                "explained": np.tile(variance / trace if k else variance, len(x))})

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(apply, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select(F.col("id").alias(row_id), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                      F.lit(error).alias("identity_error"))
