"""Principal components of vectors, and the vectors whitened by them.

Golub-Kahan-Lanczos bidiagonalisation: starting from a random direction ``v``, each step
forms ``u = Xv`` and ``X'u`` over the centred vectors ``X``, one pass of Spark tasks
over the data, and makes both orthogonal to all their predecessors. The steps' lengths make a small
bidiagonal matrix whose singular values and vectors are those of ``X``.

The ``u`` have one number per vector. They are never stored: each is ``Xp`` for a short ``p``, so tasks
compute them again from the data, and products among them follow from what the passes return. The driver
holds a few numbers per dimension and step. Every task sends it one row of the size of a vector.

The vectors are packed into blocks in the checkpoint folder, so the passes read compact numbers and a lost executor
repeats its blocks of one pass.

Defined results: null vectors and those with null or non-finite entries are left out; short vectors count as
filled up with zeros; directions without any spread are no components, so there are none for
equal vectors or an empty table. Repeated vectors count repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_VALUES = 4_000_000
# Against the greatest singular value: smaller ones are rounding errors, and so are smaller residuals.
NO_SPREAD = 1e-9
CONVERGED = 1e-14
# Steps per component before convergence counts, so that repeated values have shown up.
LEAST_STEPS = 4


@dataclass
class Whitening:
    """``axes`` has one column per component; ``spread`` is the variance along each, ``trace`` that along all."""

    count: int
    total: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / max(self.count, 1)) @ (self.axes / np.sqrt(self.spread))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _stack(vectors: pa.Array | pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _pack(vectors: DataFrame, width: int) -> DataFrame:
    """``(rows, kind, block)``: many vectors in one value, in the smallest type that holds them exactly."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), max(1, BLOCK_VALUES // width)):
                block = _stack(batch["vector"].iloc[at:at + max(1, BLOCK_VALUES // width)], width)
                kind = next(k for k in ("i1", "i2", "i4", "f4", "f8") if k == "f8" or (
                    (k[0] == "f" or np.abs(block).max() < 2 ** (8 * int(k[1]) - 1)) and (block.astype(k) == block).all()))
                yield pd.DataFrame({"rows": [len(block)], "kind": [kind], "block": [block.astype(kind).tobytes()]})

    return vectors.select("vector").mapInPandas(run, "rows long, kind string, block binary")


def _sum_blocks(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all blocks of a function that returns ``size`` numbers for a block of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(size)
        for batch in batches:
            for rows, kind, block in zip(*(c.to_pylist() for c in batch.columns)):
                done += of(np.frombuffer(block, dtype=kind).reshape(rows, -1).astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([done.tobytes()])], ["part"])

    return sum((np.frombuffer(r.part) for r in blocks.mapInArrow(run, "part binary").collect()), np.zeros(size))


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(axes, values)``: right singular vectors, as columns, and singular values of ``X``, greatest first.

    ``multiply(p)`` returns ``X'Xp`` and the squared length of ``Xp``.
    """
    random = np.random.default_rng(1)
    # Right vectors v, short forms p of the left ones, and X'u for each.
    right, short, back = np.zeros((3, width, width))
    diagonal, beside = np.zeros((2, width))
    direction, values, turn = random.standard_normal(width), np.zeros(0), np.zeros((0, 0))
    done = 0
    while done < width:
        right[:, done] = direction / np.linalg.norm(direction)
        aim = right[:, done] - (beside[done - 1] * short[:, done - 1] if done else 0)
        product, square = multiply(aim)
        shared = short[:, :done].T @ product  # how much of u lies along its predecessors
        aim, product = aim - short[:, :done] @ shared, product - back[:, :done] @ shared
        diagonal[done] = np.sqrt(max(0.0, square - shared @ shared))
        scale = diagonal.max()
        if diagonal[done] > NO_SPREAD * scale:
            short[:, done], back[:, done] = aim / diagonal[done], product / diagonal[done]
        else:
            diagonal[done] = 0
        direction = back[:, done] - diagonal[done] * right[:, done]
        done += 1
        for _ in range(2):
            direction = direction - right[:, :done] @ (right[:, :done].T @ direction)
        length = np.linalg.norm(direction)
        turn, values, axes = np.linalg.svd(np.diag(diagonal[:done]) + np.diag(beside[:done - 1], 1))
        if done >= LEAST_STEPS * most and (length * np.abs(turn[-1, :most]) <= CONVERGED * scale).all():
            break
        if done < width and length <= NO_SPREAD * max(scale, 1e-300):  # all that this start could reach is found
            direction = random.standard_normal(width)
            for _ in range(2):
                direction = direction - right[:, :done] @ (right[:, :done].T @ direction)
        elif done < width:
            beside[done - 1] = length
    if not done:
        return np.zeros((width, 0)), values
    found = min(most, int((values > NO_SPREAD * values[0]).sum()))
    return right[:, :done] @ axes[:found].T, values[:found]


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """The first ``most`` components of ``vectors``, a table with ``vector array<double>`` of usable vectors."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return Whitening(vectors.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    blocks = _pack(vectors, width).checkpoint()
    count = int(blocks.agg(F.sum("rows")).first()[0])
    total = _sum_blocks(blocks, lambda x: x.sum(axis=0), width)
    mean = total / count

    def multiply(p: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ p
            return np.append(x.T @ u, u @ u)

        sums = _sum_blocks(blocks, both, width + 1)
        return sums[:-1], sums[-1]

    axes, values = bidiagonalise(multiply, width, most)
    trace = _sum_blocks(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0] / count
    fitted = Whitening(count, total, axes, values ** 2 / count, float(trace))

    def moments(x: np.ndarray) -> np.ndarray:
        z = fitted.apply(x)
        return np.vstack([z.T @ z, z.sum(axis=0)]).ravel()

    size = len(values)
    if size:
        sums = _sum_blocks(blocks, moments, (size + 1) * size).reshape(size + 1, size) / count
        fitted.identity_error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(size)).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with ``name``: one number per component, with mean 0, variance 1 and no correlation."""
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("array<double>")
    def apply(rows: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.apply(_stack(rows, len(shared.value.total)))))

    return vectors.withColumn(name, apply("vector"))
