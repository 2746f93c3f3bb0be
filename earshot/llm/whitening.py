"""Whitening of embeddings by exact arithmetic.

Vector entries become integers (steps of ``1 / scale``), so the scatter of any number of vectors is an exact
integer matrix, whatever order they are summed in. Its characteristic polynomial is found modulo many
primes, by reduction to Hessenberg form, and put together by Chinese remaindering. All its roots are
real, so the sign changes of its shifted coefficients count the roots above any point exactly; halving
finds each eigenvalue to far more than double precision, equal ones included. Inverse iteration at such a
root leads to the null space, the component.

Vectors are summed, and later turned, in the tasks that hold them; primes are dealt out to tasks too. The
driver sees the scatter and the polynomial, whose sizes depend on the vectors' length alone: some hundred
entries are fine, thousands are not.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.tables import in_small_batches, read, stored

#: Binary places of eigenvalues of the integer scatter, and digits for components.
ROOT_BITS, DIGITS = 64, 120
_EXACT = 2**53


@dataclass(frozen=True)
class Whitening:
    """Components of ``count`` vectors: their sums, and for each component its axis, eigenvalue and share of the variance."""

    scale: int
    count: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: list[float]
    explained: list[float]


def _steps(vectors: pa.ListArray, dims: int, scale: int) -> np.ndarray:
    """Entries in whole steps, one row for each vector of this length."""
    return np.floor(np.asarray(vectors.flatten(), np.float64) * scale).reshape(len(vectors), dims)


def _products(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and vector length: sums of all products of entries, with a constant 1 in front of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.asarray(batch["vector"].value_lengths())
            for dims in np.unique(lengths):
                x = _steps(batch["vector"].filter(pa.array(lengths == dims)), dims, scale)
                x = np.column_stack([np.ones(len(x)), x])
                if np.abs(x).max() ** 2 * len(x) < _EXACT:  # every sum is exact in floating point
                    now = (x.T @ x).astype(np.int64).astype(object)
                else:
                    x = np.frompyfunc(int, 1, 1)(x)
                    now = x.T @ x
                totals[dims] = totals.get(dims, 0) + now
        for dims, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pa.record_batch({"dims": pa.array(np.full(len(i), dims, np.int32)), "i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)),
                                   "total": pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))})

    return run


def _primes(below: int) -> Iterator[int]:
    """Primes under 2**31 from ``below`` down (Miller-Rabin; these bases leave no doubt there)."""
    def passes(n: int, base: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        x = pow(base, odd, n)
        return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))

    for n in range(below | 1, 2**30, -2):
        if all(passes(n, base) for base in (2, 3, 5, 7)):
            yield n


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo a prime under 2**31 of the characteristic polynomial, lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        found = np.flatnonzero(h[k + 1 :, k])
        if not len(found):
            continue
        at = k + 1 + found[0]
        h[[k + 1, at]] = h[[at, k + 1]]
        h[:, [k + 1, at]] = h[:, [at, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    found[0, 0] = 1
    for k in range(size):
        new = np.roll(found[k], 1)
        below = 1
        for i in range(k, -1, -1):
            new = (new - h[i, k] * below % p * found[i]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[k + 1] = new
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for an integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    bound = 2 * max(math.comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes, product = [], 1
    for p in _primes(2**31 - 1):
        primes.append(p)
        product *= p
        if product > bound:
            break

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"p": batch["p"], "c": pa.array([polynomial_mod(matrix, p).tolist() for p in batch["p"].to_pylist()], pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(residues, "p long, c array<long>").collect()
    total = np.zeros(size + 1, object)
    for p, c in found:
        rest = product // p
        total = (total + np.array(c, object) * (rest * pow(rest, -1, p))) % product
    return [int(c - product) if 2 * c > product else int(c) for c in total]


def _above(coefficients: list[int], point: int) -> int:
    """Roots greater than ``point``, repeated ones counted so often, of a polynomial with real roots only."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The largest positive roots, falling, in units of 2**-ROOT_BITS rounded up."""
    degree = len(coefficients) - 1
    fine = [c << ROOT_BITS * (degree - k) for k, c in enumerate(coefficients)]
    roots, high = [], -fine[degree - 1]  # the sum of all roots, none negative
    for nth in range(1, min(count, _above(fine, 0)) + 1):
        low = 0
        while high - low > 1:  # more than nth - 1 roots lie above low, not above high
            middle = (low + high) // 2
            low, high = (middle, high) if _above(fine, middle) >= nth else (low, middle)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Orthogonal unit eigenvectors of a symmetric integer matrix, one row for each root."""
    size, pick, found = len(matrix), random.Random(11), []
    with localcontext(prec=DIGITS):
        exact = np.frompyfunc(Decimal, 1, 1)
        for root in roots:
            vector = exact(np.array([pick.randint(1, 10**6) for _ in range(size)], object))
            # Half a unit below the rounded root: never an eigenvalue itself, as rational ones are whole numbers.
            shifted = exact(matrix) - np.diag([Decimal(2 * root - 1) / 2 ** (ROOT_BITS + 1)] * size)
            for _ in range(2):
                for other in found:
                    vector = vector - other * (vector @ other)
                a = np.column_stack([shifted, vector])
                for k in range(size):
                    at = k + int(np.argmax(np.abs(a[k:, k])))
                    a[[k, at]] = a[[at, k]]
                    a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
                for k in range(size - 1, -1, -1):
                    vector[k] = (a[k, size] - a[k, k + 1 : size] @ vector[k + 1 :]) / a[k, k]
                vector = vector / (vector @ vector).sqrt()
            for other in found:
                vector = vector - other * (vector @ other)
            vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if vector[np.argmax(np.abs(vector))] > 0 else -1))
    return np.array(found, float).reshape(len(found), size)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening | None:
    """The leading components of all usable vectors; None if there are none or they are all alike.

    See :func:`whiten` for what is usable. Components without variance are left out.
    """
    usable = in_small_batches(_usable(vectors, vector_col, vector_col).select("vector"))
    products = stored(usable.mapInArrow(_products(scale), "dims int, i int, j int, total decimal(38,0)").groupBy("dims", "i", "j").agg(F.sum("total").alias("total")))
    common = products.where("i = 0 and j = 0").orderBy(F.desc("total"), F.desc("dims")).first()
    if common is None:
        return None
    sums = np.zeros((common.dims + 1,) * 2, object)
    for i, j, total in products.where(F.col("dims") == common.dims).select("i", "j", "total").collect():
        sums[i, j] = sums[j, i] = int(total)
    count, first = sums[0, 0], sums[0, 1:]
    scatter = count * sums[1:, 1:] - np.outer(first, first)
    trace = int(np.trace(scatter))
    if not trace:
        return None
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    return Whitening(scale, count, first.tolist(), null_vectors(scatter, roots), [float(Fraction(r, count**2 << ROOT_BITS)) for r in roots], [float(Fraction(r, trace << ROOT_BITS)) for r in roots])


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, deviation, whitened`` of each usable vector; ``whitened`` has one value for each component.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those of another
    length than most. Repeated rows each count. ``deviation`` is the exact squared distance from the mean in
    steps, times the square of the number of vectors.
    """
    usable = in_small_batches(_usable(vectors, id_col, vector_col).where(F.size("vector") == len(model.sums)))
    axes = model.axes.T / np.sqrt(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch["vector"], len(model.sums), model.scale)
            far = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
            x = x.astype(np.int64) if far**2 * x.shape[1] < 2**63 else np.frompyfunc(int, 1, 1)(x)
            centred = model.count * x - np.array(model.sums, x.dtype)
            deviation = (centred * centred).sum(1)
            values = (centred / model.count).astype(np.float64) @ axes
            yield pa.record_batch({"id": batch["id"], "deviation": pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0)),
                                   "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())})

    kind = dict(usable.dtypes)["id"]
    return usable.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    covariances = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(covariances, pairs))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, one row for each vector and component."""
    vectors = read(spark, source_dir, "embeddings")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = stored(whiten(vectors, model))
    explained = F.array(*map(F.lit, model.explained))
    return (rows.select(F.col("id").alias("vec_id"), F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(identity_error(rows, len(model.explained))).alias("identity_error")))
