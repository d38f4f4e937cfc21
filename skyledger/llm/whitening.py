"""Whitening of embeddings along their leading principal components.

The components come from slicing the covariance's spectrum. The inertia of an LDLᵀ factorisation of ``covariance - shift`` counts
the eigenvalues above the shift, so bisection isolates the largest, the second largest and so on. Within its slice an eigenvalue
is refined by Rayleigh quotient iteration, which converges cubically, and two more counts certify its number.

Vectors are taken in whole steps, ``floor(steps * entry)``, so that counts and sums are exact and equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import with_arrow_columns
from skyledger.llm.groups import saved

_MOST_STEPS = 2.0**53


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length."""

    n: int
    """Distinct vectors that it was fitted to."""
    sums: np.ndarray
    """Sum of their steps in each dimension, exact."""
    components: np.ndarray
    """One unit vector per row."""
    eigenvalues: np.ndarray
    explained: np.ndarray
    """Each component's share of the whole variance."""
    identity_error: float = 0.0
    """How far the whitened vectors' covariance is from the identity, at most."""

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return steps - (self.sums / self.n).astype(float)

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Sum over all dimensions of ``(n * step - sum)`` squared, for each vector."""
        if steps.size:
            largest = self.n * max(int(steps.max()), -int(steps.min())) + int(abs(self.sums).max())
            if steps.shape[1] * largest**2 < 2**63:
                return ((self.n * steps - self.sums.astype(np.int64)) ** 2).sum(1).tolist()
        return ((self.n * steps.astype(object) - self.sums) ** 2).sum(1).tolist()


# ------------------------------------------------------------------------------------------------ spectrum

def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of D in LDLᵀ of ``matrix - shift``.

    Pivots are chosen after Bunch and Kaufman. Where no single entry of the diagonal is large enough, a block of two is taken,
    which has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        pivots = [0]
        if len(rest) > 1:
            row = 1 + int(np.abs(rest[1:, 0]).argmax())
            beside = abs(rest[row, 0])
            in_row = np.abs(rest[row])
            in_row[row] = 0
            if beside and abs(rest[0, 0]) < 0.64 * beside * min(1, beside / in_row.max()):
                pivots = [row] if abs(rest[row, row]) >= 0.64 * in_row.max() else [0, row]
        for place, pivot in enumerate(pivots):
            rest[[place, pivot]] = rest[[pivot, place]]
            rest[:, [place, pivot]] = rest[:, [pivot, place]]
        size = len(pivots)
        above += 1 if size == 2 else int(rest[0, 0] > 0)
        block, side = rest[:size, :size], rest[size:, :size]
        if np.any(side):
            rest[size:, size:] -= side @ np.linalg.solve(block, side.T)
        rest = rest[size:, size:]
    return above


def _shifted_solve(matrix: np.ndarray, shift: float, vector: np.ndarray, close: float) -> np.ndarray:
    """Direction of ``(matrix - shift)⁻¹ vector``. A shift that is an eigenvalue to the last bit moves a little."""
    for beside in (0, close / 8, close / 5, close / 3):
        try:
            found = np.linalg.solve(matrix - (shift + beside) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            continue
        largest = np.abs(found).max()
        if 0 < largest < np.inf:
            return found / largest
    raise ArithmeticError(f"nothing to solve at {shift}")


def _rayleigh(matrix: np.ndarray, shift: float, close: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector. Three steps with a fixed shift settle which one it is."""
    vector, error = np.random.default_rng(7).normal(size=len(matrix)), np.inf
    for step in range(100):
        vector = _shifted_solve(matrix, shift, vector, close)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        last, error = error, float(np.linalg.norm(matrix @ vector - value * vector))
        if error <= close and error > last / 2:
            break
        if step > 1:
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues of a covariance, falling, and a unit eigenvector for each.

    Eigenvalues that are zero to rounding are left out. Equal ones get vectors at right angles.
    """
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    top = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    close = 8 * len(matrix) * np.finfo(float).eps * top
    most = min(most, eigenvalues_above(matrix, close))
    rest = matrix  # with the eigenvalues found so far moved out of the way
    for number in range(1, most + 1):
        low, high, above_low, above_high = close, top + 2 * close, eigenvalues_above(matrix, close), 0
        while True:
            if above_low - above_high == 1 or high - low <= close:
                value, vector = _rayleigh(rest, (low + high) / 2, close)
                if low <= value <= high or high - low <= close:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        if not eigenvalues_above(matrix, value + 4 * close) < number <= eigenvalues_above(matrix, value - 4 * close):
            raise ArithmeticError(f"eigenvalue {number} did not converge")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
        rest = rest - (value + top) * np.outer(vector, vector)
    return values, vectors


# ------------------------------------------------------------------------------------------------ vectors

def _in_steps(vectors: pa.Array, steps: int) -> pa.Array:
    """Each vector as packed integers, two bytes each if they fit, else eight. NULL for vectors that can't be used."""
    sizes = np.diff(np.asarray(vectors.offsets))
    packed: list[bytes | None] = [None] * len(vectors)
    usable = ~np.asarray(vectors.is_null())
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        x = np.floor(steps * entries.reshape(len(rows), size))
        with np.errstate(invalid="ignore"):
            largest = np.abs(x).max(1, initial=0)
        for row, vector, most in zip(rows, x, largest):
            if most < _MOST_STEPS:
                packed[row] = vector.astype("<i2" if most < 2**15 else "<i8").tobytes() + (b"s" if most < 2**15 else b"l")
    return pa.array(packed, pa.binary())


def _by_length(packed: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length of the vectors, their places in ``packed``, and a row of steps for each."""
    values = packed.to_pylist()
    kinds = np.array([(-1, 0) if x is None else (len(x), x[-1]) for x in values]).reshape(-1, 2)
    for size, kind in np.unique(kinds[kinds[:, 0] > 0], axis=0).tolist():
        places = np.flatnonzero((kinds == (size, kind)).all(1))
        steps = np.frombuffer(b"".join([values[i][:-1] for i in places]), "<i2" if kind == ord("s") else "<i8")
        steps = steps.astype(np.int64).reshape(len(places), -1)
        yield steps.shape[1], places, steps


def _summed(distinct: DataFrame, of: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vector, the sum of the matrices that ``of`` gives for its batches.

    Matrices are added up within each task, and then row by row over all tasks.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, steps in _by_length(batch.column("_steps")):
                sums[length] = sums.get(length, 0) + of(length, steps)
        rows = [(length, i, row.tolist()) for length, matrix in sums.items() for i, row in enumerate(matrix)]
        yield _rows(rows)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, i, row in zip(*(batch.column(name).to_pylist() for name in ("length", "i", "row"))):
                sums[length, i] = sums.get((length, i), 0) + np.array(row)
        yield _rows([(*key, row.tolist()) for key, row in sums.items()])

    def _rows(rows: list[tuple[int, int, list[float]]]) -> pa.RecordBatch:
        lengths, places, values = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(lengths, pa.int32()), pa.array(places, pa.int32()), pa.array(values, pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(arrays, names=["length", "i", "row"])

    schema = "length int, i int, row array<double>"
    rows = distinct.mapInArrow(partial, schema).repartition("length", "i").mapInArrow(total, schema).collect()
    found: dict[int, dict[int, list[float]]] = {}
    for length, i, row in rows:
        found.setdefault(length, {})[i] = row
    return {length: np.array([parts[i] for i in range(len(parts))]) for length, parts in found.items()}


def _counted(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of distinct vectors and exact sum in each dimension, by length of vector."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, steps in _by_length(batch.column("_steps")):
                sums = [Decimal(x) for x in steps.astype(object).sum(0).tolist()] if abs(steps).max(initial=0) >= 2**31 else [
                    Decimal(x) for x in steps.sum(0).tolist()
                ]
                columns = [pa.array([length], pa.int32()), pa.array([len(steps)], pa.int64()), pa.array([sums], pa.list_(pa.decimal128(38, 0)))]
                yield pa.RecordBatch.from_arrays(columns, names=["length", "n", "sums"])

    parts = distinct.mapInArrow(partial, "length int, n bigint, sums array<decimal(38,0)>")
    sizes = {row.length: row.n for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    sums = {length: np.zeros(length, object) for length in sizes}
    entries = parts.select("length", F.posexplode("sums").alias("i", "part")).groupBy("length", "i").agg(F.sum("part").alias("total"))
    for length, i, total in entries.collect():
        sums[length][i] = int(total)
    return {length: (n, sums[length]) for length, n in sizes.items()}


def fit_whitening(
    vectors: DataFrame, components: int = 4, steps: int = 256, vector_col: str = "embedding"
) -> dict[int, Whitening]:
    """Leading components of the distinct vectors, for each length of vector that occurs.

    Only counts, sums and covariances reach the driver, so what it holds depends on the length of the vectors alone.
    """
    packed = with_arrow_columns(
        vectors.select(F.col(vector_col).alias("_vector")), "_steps binary",
        lambda: lambda batch: {"_steps": _in_steps(batch.column("_vector"), steps)},
    )
    distinct = saved(packed.where("_steps is not null").select("_steps").distinct(), "distinct-vectors")
    model = {
        length: Whitening(n, sums, np.zeros((0, length)), np.zeros(0), np.zeros(0))
        for length, (n, sums) in _counted(distinct).items()
    }

    def scatter(length: int, x: np.ndarray) -> np.ndarray:
        centred = model[length].centred(x)
        return centred.T @ centred

    for length, total in _summed(distinct, scatter).items():
        covariance = total / model[length].n
        covariance = (covariance + covariance.T) / 2
        values, found = leading_components(covariance, components)
        shares = values / np.trace(covariance) if len(values) else values
        model[length] = replace(model[length], components=found, eigenvalues=values, explained=shares)

    def spread(length: int, x: np.ndarray) -> np.ndarray:
        whitened = model[length].whitened(x)
        return np.vstack([whitened.T @ whitened, whitened.sum(0)])

    for length, total in _summed(distinct, spread).items():
        if total.size:
            mean = total[-1] / model[length].n
            off = total[:-1] / model[length].n - np.outer(mean, mean) - np.eye(len(mean))
            model[length] = replace(model[length], identity_error=float(np.abs(off).max()))
    return model


def whiten(
    rows: DataFrame, model: Mapping[int, Whitening], steps: int = 256, vector_col: str = "embedding"
) -> DataFrame:
    """``rows`` with ``fitted`` (distinct vectors behind the model), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``whitened`` and ``explained`` have an entry for each component, largest variance first; fewer vectors than dimensions, or
    dimensions that never change, can leave fewer components than asked for. All added columns are NULL for a vector that is
    NULL, holds a NULL or an entry that is not finite or 2**53 steps or more, or has a length that the model doesn't know.
    ``deviation`` is the exact sum over all dimensions of ``(fitted * step - sum of all)`` squared, NULL beyond 64 bits.
    Repeated rows stay, and columns with the names of the added ones are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        columns: dict[str, list] = {name: [None] * batch.num_rows for name in ("fitted", "deviation", "whitened", "explained", "identity_error")}
        for length, places, x in _by_length(_in_steps(batch.column(vector_col), steps)):
            fit = model.get(length)
            if fit is None:
                continue
            for place, deviation, values in zip(places, fit.deviations(x), fit.whitened(x).tolist()):
                columns["fitted"][place] = fit.n
                columns["deviation"][place] = deviation if deviation < 2**63 else None
                columns["whitened"][place] = values
                columns["explained"][place] = fit.explained
                columns["identity_error"][place] = fit.identity_error
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64())
        return {name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), kinds)}

    added = "fitted bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    return with_arrow_columns(rows, added, lambda: compute)
