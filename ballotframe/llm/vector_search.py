"""Find nearest vectors by multi-index hashing of learned binary codes.

Vectors are centred, turned by learned rotations and reduced to the signs of
their coordinates. A code is indexed by each of its 16-bit parts: codes within a
Hamming radius must agree in some part but for the radius divided by the number
of parts, rounded down, so probing the parts' near values finds every such code.
What is found is ranked by the vectors themselves.

Rows and queries are dealt into blocks, and each pair of blocks is searched by
one task, so no task or broadcast grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotframe.sources.tables import read_table

#: Learned rotations, each giving a bit for each of at most 64 directions.
ROTATIONS, DIRECTIONS, STEPS = 4, 64, 25
#: Vectors that the rotations and the radius are learned from, at most: those whose hashed ids are smallest.
SAMPLE = 10_000
#: Queries of the sample that set the radius, and the share of their nearest neighbours that it must hold.
TRIALS, HELD = 400, 0.98
#: Rows and queries of a block on average.
ROW_BLOCK, QUERY_BLOCK = 8192, 4096


@dataclass(frozen=True)
class Coder:
    """Turns vectors into codes. ``longest`` is the largest norm: shorter rows get one more coordinate that
    makes them as long, so that the nearest angle is the largest inner product."""

    longest: float
    centre: np.ndarray
    turns: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        lacking = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        signs = (np.column_stack([vectors, lacking]) - self.centre) @ self.turns > 0
        bits = np.packbits(signs, axis=1)
        return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def _distances(query: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query).sum(axis=1, dtype=np.int64)


def learn(vectors: DataFrame, k: int, seed: int = 1) -> Coder:
    """Learn rotations that bring coordinates near to their signs, and the radius that holds ``k`` neighbours."""
    longest = float(np.sqrt(vectors.agg(F.max(_inner("vector", "vector"))).first()[0] or 0.0))
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(SAMPLE).select("vector").collect()
    sample = np.array([r.vector for r in rows], dtype=np.float64)
    lacking = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    wide = np.column_stack([sample, lacking])
    centre = wide.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((wide - centre).T) if len(wide) > 1 else np.eye(wide.shape[1]))
    directions = directions[:, ::-1][:, :DIRECTIONS]
    reduced, random, turns = (wide - centre) @ directions, np.random.default_rng(seed), []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(reduced.shape[1],) * 2))[0]
        for _ in range(STEPS):
            left, _, right = np.linalg.svd(reduced.T @ np.sign(reduced @ turn))
            turn = left @ right
        turns.append(directions @ turn)
    coder = Coder(longest, centre, np.column_stack(turns), 0)
    codes, far = coder.codes(sample), []
    asked = coder.codes(sample[:TRIALS], as_query=True)
    for i, query in enumerate(sample[:TRIALS]):
        near = np.argsort(-(sample @ query), kind="stable")[: k + 1]
        far.append(_distances(asked[i], codes[near[near != i]]))
    distances = np.concatenate(far) if len(sample) > 1 else np.zeros(1, int)
    return Coder(longest, centre, coder.turns, int(np.quantile(distances, HELD, method="higher")))


class PartIndex:
    """The codes of a block, ordered by each of their 16-bit parts."""

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self.codes, self.radius = codes, radius
        self.parts = np.ascontiguousarray(codes).view(np.uint16)
        values = np.arange(1 << 16, dtype=np.uint16)
        self.flips = values[np.bitwise_count(values) <= radius // self.parts.shape[1]]
        # With more values to probe than codes, comparing all codes finds the same ones sooner.
        self.probed = self.flips.size * self.parts.shape[1] < len(codes)
        if self.probed:
            self.order = np.argsort(self.parts, axis=0, kind="stable")
            self.sorted = np.take_along_axis(self.parts, self.order, axis=0)

    def within(self, query: np.ndarray) -> np.ndarray:
        """The places of all codes within the radius of one query's code."""
        if not self.probed:
            return np.flatnonzero(_distances(query, self.codes) <= self.radius)
        found = []
        for j, part in enumerate(query.view(np.uint16)):
            near = part ^ self.flips
            begin = np.searchsorted(self.sorted[:, j], near)
            end = np.searchsorted(self.sorted[:, j], near, side="right")
            found += [self.order[a:b, j] for a, b in zip(begin, end) if b > a]
        places = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return places[_distances(query, self.codes[places]) <= self.radius]


def _inner(a: str, b: str):
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be searched.

    Left out are null and zero vectors, those with a null or non-finite
    component, and those that are not of the most common length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
    lengths = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size(vector) == (lengths.length if lengths else 0)).select(
        F.col(key).alias("id"), F.col(vector).alias("vector")
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


_FOUND = "query_id long, vec_id long, score double"


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``rows`` to each of ``queries``, both as given by :func:`usable`.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision. Ties go to the smaller id. A row is no
    neighbour of itself, that is of the query with its id. Where a block holds
    fewer than ``k`` codes within the radius, all of its rows are ranked, so each
    query gets ``k`` rows if there are as many.
    """
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coder = learn(rows, k)
    row_blocks = 1 + rows.count() // ROW_BLOCK
    query_blocks = 1 + queries.count() // QUERY_BLOCK

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, vectors, wanted = held["id"].to_numpy(), _matrix(held["vector"]), _matrix(asked["vector"])
        index, found = PartIndex(coder.codes(vectors), coder.radius), []
        for query_id, query, code in zip(asked["id"].to_numpy(), wanted, coder.codes(wanted, as_query=True)):
            places = index.within(code)
            places = places[ids[places] != query_id]
            if len(places) < k:
                places = np.flatnonzero(ids != query_id)
            # Summed row by row, so that equal vectors get equal scores.
            score = (vectors[places] * query).sum(axis=1)
            best = np.lexsort((ids[places], -score))[:k]
            found.append((np.full(len(best), query_id), ids[places][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    blocks = ["row_block", "query_block"]
    asked = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*blocks)
    held = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*blocks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = asked.cogroup(held).applyInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of each whose ``vec_id`` is divisible by 20."""
    rows = usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(rows, rows.where(F.col("id") % 20 == 0), 20)
