"""Whiten vectors along principal components that come from exact arithmetic.

Entries are rounded to whole numbers, so the scatter matrix is one of integers
and sums to the same in any order. Its characteristic polynomial is exact too:
each Spark task reduces the matrix to Hessenberg form modulo some primes, and
Chinese remaindering puts the coefficients together. All roots of a symmetric
matrix's polynomial are real. Then Descartes' rule of signs counts exactly how
many lie above a point, which isolates each eigenvalue to any precision. The
component is the null space of the matrix less its eigenvalue, found by inverse
iteration with a hundred digits.

The Spark driver holds a matrix of the vectors' dimensions, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.sources.tables import read_table, run_dir

#: An entry is rounded down to a whole number of steps of 1 / ``STEPS``.
STEPS = 64
COMPONENTS = 16
#: Entries have fewer steps than this; a larger one counts as not finite.
MOST = 1 << 40
#: Rows of a block whose products add up exactly in double precision, with entries of ``LIMB`` bits.
BLOCK_ROWS, LIMB = 1 << 13, 20
#: Bits of an eigenvalue after the binary point, and decimal digits of the inverse iteration.
ROOT_BITS, DIGITS = 128, 100
#: Eigenvalues nearer to each other than this part of their size count as equal.
SAME = Decimal(10) ** -25


@dataclass(frozen=True)
class Axes:
    """``n`` distinct vectors with the sums ``sums``; ``directions`` has a unit eigenvector in each column.

    ``spreads`` are the eigenvalues of the integer scatter, n**2 times the covariance's.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray


def _rounded(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those in whole steps, a row for each.

    A usable vector has ``size`` entries, none of them null, not finite or beyond ``MOST``.
    """
    fits = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size
    flat = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(STEPS * flat).reshape(-1, size)
    usable = (np.abs(rows) < MOST).all(axis=1)
    fits[fits] = usable
    return fits, rows[usable].astype(np.int64)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python's integers. Double precision is exact for the limbs of a block."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), BLOCK_ROWS):
        block = rows[at : at + BLOCK_ROWS]
        if np.abs(block).max() <= 1 << LIMB:
            own = block.astype(np.float64)
            total += (own.T @ own).astype(np.int64).astype(object)
        else:
            high, low = (x.astype(np.float64) for x in (block >> LIMB, block & ((1 << LIMB) - 1)))
            both = (high.T @ low).astype(np.int64).astype(object)
            total += ((high.T @ high).astype(np.int64).astype(object) << 2 * LIMB) + ((both + both.T) << LIMB)
            total += (low.T @ low).astype(np.int64).astype(object)
    return total


def _scatter(distinct: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sums, and the sums of all products of two entries, all exact."""
    wide = size + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide), object)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, size)
            # A leading 1 in each row gives the number and the sums in the same product.
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows])) if len(rows) else 0
        sums = [Decimal(int(x)) for x in total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(range(wide * wide)), pa.array(sums, pa.decimal128(38, 0))], names=["place", "total"])

    parts = distinct.mapInArrow(summed, "place long, total decimal(38,0)")
    table = np.zeros(wide * wide, object)
    for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        table[r.place] = int(r.total)
    table = table.reshape(wide, wide)
    return int(table[0, 0]), table[0, 1:], table[1:, 1:]


def _is_prime(n: int) -> bool:
    """Whether an odd ``n`` of 32 bits is prime: four strong tests settle it."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd >> twos, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def primes_for(bits: int) -> list[int]:
    """Primes below 2**31, the largest first, with a product of more than ``bits`` bits."""
    found, n = [], (1 << 31) - 1
    while 30 * len(found) <= bits:
        if _is_prime(n):
            found.append(n)
        n -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the matrix's characteristic polynomial modulo a prime, the constant one first.

    Similar transformations clear what lies below the first subdiagonal. The
    polynomials of the leading blocks then follow one from another.
    """
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pivot = k + 1 + pivots[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    below = np.zeros(0, np.int64)  # products of the subdiagonal from each row to this one
    for k in range(size):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % prime
        weights = np.append(h[:k, k] * below % prime, h[k, k])
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - (weights[:, None] * polynomials[: k + 1] % prime).sum(axis=0)) % prime
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of a symmetric integer matrix without negative eigenvalues, the constant one first."""
    size, trace = len(matrix), int(matrix.trace())
    # The coefficients' sizes add up to the product of all (1 + eigenvalue), at most (1 + trace / size) ** size.
    primes = primes_for(size * (trace // size + 2).bit_length() + 2)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            rests = [characteristic_modulo(matrix, p).tolist() for p in own]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(rests, pa.list_(pa.int64()))], names=["prime", "rests"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(reduced, "prime long, rests array<long>")
    value, modulus = np.zeros(size + 1, object), 1
    for r in rows.collect():
        inverse = pow(modulus, -1, r.prime)
        value = value + modulus * ((np.array(r.rests, object) - value) * inverse % r.prime)
        modulus *= r.prime
    return [v - modulus if 2 * v > modulus else v for v in value.tolist()]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, if all are real: the changes of sign of the polynomial moved there."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[Decimal]:
    """The largest positive roots, repeated ones as often as they occur, the largest first.

    ``polynomial`` has real roots only, none of them negative. Each root is cut to
    ``ROOT_BITS`` bits after the binary point.
    """
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
    top = 1 << max(-scaled[-2], 1).bit_length() if size else 1
    found: list[int] = []
    spans = [(0, top, _roots_above(scaled, 0), 0)]
    while spans and len(found) < wanted:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            found.append(_single_root(scaled, low, high, above_high))
        elif high - low == 1:
            found += [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    with localcontext(prec=DIGITS):
        return [Decimal(r) / (1 << ROOT_BITS) for r in found[:wanted]]


def _single_root(polynomial: list[int], low: int, high: int, above: int) -> int:
    """The only root in (low, high], rounded up; ``above`` roots are larger than ``high``."""
    while high - low > 1:
        middle = (low + high) // 2
        value = 0
        for c in reversed(polynomial):
            value = value * middle + c
        # The sign tells whether an even number of roots lies above the middle.
        if value and (value > 0) != (above % 2 == 0):
            low = middle
        else:
            high = middle
    return high


def null_space(matrix: np.ndarray, eigenvalue: Decimal, dimensions: int) -> np.ndarray:
    """Orthonormal columns that span the eigenvectors of ``eigenvalue``, by inverse iteration."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        scale = eigenvalue
        rows = np.array([[Decimal(int(x)) / scale for x in row] for row in matrix], object)
        rows[range(size), range(size)] -= Decimal(1)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
            # The matrix is singular: what should be nothing becomes next to nothing.
            rows[k, k] = rows[k, k] or Decimal(10) ** -DIGITS
            rows[k + 1 :, k] /= rows[k, k]
            rows[k + 1 :, k + 1 :] -= np.outer(rows[k + 1 :, k], rows[k, k + 1 :])
        start = np.random.default_rng(dimensions).integers(-1000, 1000, (size, dimensions))
        vectors = np.array([[Decimal(int(x)) for x in row] for row in start], object)
        for _ in range(3):
            vectors = vectors[order]
            for k in range(1, size):
                vectors[k] -= rows[k, :k] @ vectors[:k]
            for k in range(size - 1, -1, -1):
                for i in range(k + 1, size):
                    vectors[k] -= rows[k, i] * vectors[i]
                vectors[k] /= rows[k, k]
            for j in range(dimensions):
                for i in range(j):
                    vectors[:, j] -= (vectors[:, i] @ vectors[:, j]) * vectors[:, i]
                vectors[:, j] /= (vectors[:, j] @ vectors[:, j]).sqrt()
    return vectors.astype(np.float64)


def principal_axes(spark: SparkSession, n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Axes:
    """The main components with a positive spread, the largest first."""
    scatter = n * products - np.outer(sums, sums)
    trace = int(scatter.trace()) if n else 0
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if trace else []
    groups: list[list[Decimal]] = []
    for root in roots:
        if groups and groups[-1][-1] - root <= SAME * root:
            groups[-1].append(root)
        else:
            groups.append([root])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                columns = null_space(scatter, groups[i][0], len(groups[i]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * columns.shape[1]), pa.array(columns.T.tolist(), pa.list_(pa.float64()))], names=["part", "direction"]
                )

    found = []
    if groups:
        parts = spark.range(0, len(groups), 1, len(groups)).mapInArrow(solved, "part long, direction array<double>")
        found = [r.direction for r in sorted(parts.collect(), key=lambda r: r.part)]
    return Axes(
        n, sums, np.array(found, np.float64).reshape(len(found), len(sums)).T, np.array([float(r) for r in roots]),
        np.array([float(r / trace) for r in roots]),
    )


def _deviations(axes: Axes, rows: np.ndarray) -> np.ndarray:
    """n times each rounded vector less the sums, exact, as 64-bit numbers if they fit."""
    bound = axes.n * int(np.abs(rows).max(initial=0)) + max(map(abs, axes.sums.tolist()), default=0)
    kind = np.int64 if bound * bound * max(rows.shape[1], 1) < 1 << 63 else object
    return axes.n * rows.astype(kind) - axes.sums.astype(kind)


def _whitened(axes: Axes, deviations: np.ndarray) -> np.ndarray:
    return deviations.astype(np.float64) @ axes.directions / np.sqrt(axes.spreads)


def _identity_error(distinct: DataFrame, axes: Axes, size: int) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at the worst entry."""
    count = len(axes.spreads)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, size)
            white = np.column_stack([np.ones(len(rows)), _whitened(axes, _deviations(axes, rows))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["place", "total"])

    table = np.zeros((count + 1) ** 2)
    for r in distinct.mapInArrow(summed, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        table[r.place] = r.total
    table = table.reshape(count + 1, count + 1) / axes.n
    # The means are nothing but rounding errors, so taking them off afterwards loses nothing.
    covariance = table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:])
    return float(np.abs(covariance - np.eye(count)).max(initial=0))


def _map_vectors(vectors: DataFrame, key: str, vector: str, size: int, make: Callable, schema: str) -> DataFrame:
    """Apply ``make`` to the keys and the rounded vectors of the usable rows of each batch."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = _rounded(batch.column(1), size)
            yield make(batch.column(0).filter(pa.array(usable)), rows)

    return vectors.select(key, vector).mapInArrow(made, schema)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their main components and give each component unit variance.

    Means and components come from the distinct rounded vectors, so copies don't
    count. Returns a row for each usable vector and ``component`` (from 1, at most
    ``components``): ``key``, ``n`` distinct vectors, the squared ``deviation`` from
    their mean times n**2 (null beyond 64 bits), ``whitened``, the component's share
    of all variance as ``explained``, and ``identity_error``, how far the whitened
    vectors' covariance is from the identity.

    A vector that is null, holds null, non-finite or huge entries, or has another
    length than most is left out. Components without variance have no rows, so the
    result is empty for fewer than two distinct vectors. Repeated rows and null keys
    stay; other columns aren't read.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]

    def bare(_: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows.astype("<i8")], pa.binary())], names=["steps"])

    _map_vectors(vectors, key, vector, size, bare, "steps binary").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    axes = principal_axes(spark, *_scatter(distinct, size), components)
    count = len(axes.spreads)
    if not count:
        return spark.createDataFrame([], schema)
    error = _identity_error(distinct, axes, size)

    def projected(keys: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
        deviations = _deviations(axes, rows)
        squares = [d if d < 1 << 63 else None for d in (deviations * deviations).sum(axis=1).tolist()]
        owner, every = np.repeat(np.arange(len(rows)), count), len(rows) * count
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(owner)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
             pa.array(np.full(every, axes.n)), pa.array(squares, pa.int64()).take(pa.array(owner)),
             pa.array(_whitened(axes, deviations).ravel()), pa.array(np.tile(axes.explained, len(rows))), pa.array(np.full(every, error))],
            names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
        )

    return _map_vectors(vectors, key, vector, size, projected, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings along their 16 main components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
