"""Nearest neighbours by inner product, searched in a low-dimensional projection.

Gaussian projections are stable: the squared distance of two projected vectors,
divided by their true squared distance, follows a chi-square law with as many
degrees of freedom as there are projections. Vectors are therefore projected to a
few dimensions and put in a kd-tree. A query takes leaves in order of their
projected distance and computes true inner products. It stops when the law says
that a vector as near as its k-th best so far would, with probability
``confidence``, already have been met.

The top of the tree cuts the projected space into cells, and each vector is sent to
its own cell only. A query is first put to the cell it lies in. Its k-th best there
then tells, by the same law, which other cells it has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
LEAF = 256
#: Vectors in one cell on average, and those that the cells' borders are fitted on, all told and for each cell.
CELL_ROWS, SAMPLE_ROWS, SAMPLE_PER_CELL = 65_536, 1 << 20, 64
FOUND = "query long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below in ``share`` of cases."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


class Projection:
    """Random axes, and the length that all vectors get by one more coordinate.

    With equal lengths, the largest inner product is the smallest distance.
    """

    def __init__(self, dimensions: int, reach: float, stop: float, seed: int = 7):
        self.axes = np.random.default_rng(seed).standard_normal((dimensions + 1, PROJECTIONS))
        self.reach, self.stop = reach, stop

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors of one size lie as rows to be found."""
        last = np.sqrt(np.maximum(self.reach - (vectors ** 2).sum(axis=1), 0))
        return vectors @ self.axes[:vectors.shape[1]] + last[:, None] * self.axes[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Where they lie as queries, scaled to the common length."""
        return vectors @ self.axes[:vectors.shape[1]] * np.sqrt(self.reach / (vectors ** 2).sum(axis=1))[:, None]

    def limit(self, score: float, length: float) -> float:
        """The squared projected distance beyond which nothing better than ``score`` is expected."""
        far = 2 * self.reach - 2 * math.sqrt(self.reach) * score / length + 1e-9 * self.reach
        return self.stop * max(far, 0)


def gaps(place: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance from a place to each box."""
    return (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)


class Cells:
    """The top of the kd-tree: ``2 ** levels`` boxes that share a sample of places evenly."""

    def __init__(self, places: np.ndarray, levels: int):
        self.levels, self.axis, self.cut = levels, np.zeros(2 ** levels - 1, int), np.zeros(2 ** levels - 1)
        parts, boxes = [places], [(np.full(PROJECTIONS, -np.inf), np.full(PROJECTIONS, np.inf))]
        for level in range(levels):
            halves, smaller = [], []
            for i, (part, (low, high)) in enumerate(zip(parts, boxes)):
                axis = np.ptp(part, axis=0).argmax() if len(part) else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                self.axis[2 ** level - 1 + i], self.cut[2 ** level - 1 + i] = axis, cut
                above, top, bottom = part[:, axis] > cut, high.copy(), low.copy()
                top[axis] = min(top[axis], cut)
                bottom[axis] = max(bottom[axis], cut)
                halves += [part[~above], part[above]]
                smaller += [(low, top), (bottom, high)]
            parts, boxes = halves, smaller
        self.low, self.high = (np.stack(x) for x in zip(*boxes))

    def of(self, places: np.ndarray) -> np.ndarray:
        """The cell of each place."""
        node = np.zeros(len(places), int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (places[np.arange(len(places)), self.axis[node]] > self.cut[node])
        return node - (2 ** self.levels - 1)


class ProjectedTree:
    """The vectors of one cell, in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        places = projection.points(vectors)
        leaves, open_parts = [], [np.arange(len(ids))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            spread = np.ptp(places[part], axis=0)
            halves = np.argpartition(places[part, spread.argmax()], len(part) // 2)
            open_parts += [part[halves[:len(part) // 2]], part[halves[len(part) // 2:]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.projection = ids[order], vectors[order], projection
        self.ends = np.cumsum([len(x) for x in leaves])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.low = np.stack([places[x].min(axis=0) for x in leaves])
        self.high = np.stack([places[x].max(axis=0) for x in leaves])

    def nearest(self, query: np.ndarray, place: np.ndarray, k: int, bound: float = -math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` that reach ``bound``, best first, ties by id."""
        length = math.sqrt(float((query ** 2).sum()))
        rounding = 1e-9 * math.sqrt(self.projection.reach) * length
        away = gaps(place, self.low, self.high)
        order = np.argsort(away)
        rows, scores, done = np.zeros(0, int), np.zeros(0), 0
        while done < len(order) and (bound == -math.inf or away[order[done]] <= self.projection.limit(bound, length)):
            take = order[done:2 * done + 1]
            done += len(take)
            rows = np.concatenate([rows, *(np.arange(self.starts[x], self.ends[x]) for x in take)])
            scores = np.concatenate([scores, *(self.vectors[self.starts[x]:self.ends[x]] @ query for x in take)])
            if len(rows) >= k:
                bound = max(bound, float(np.partition(scores, -k)[-k]))
            good = scores >= bound - rounding
            rows, scores = rows[good], scores[good]
        # Products of whole leaves may round differently from leaf to leaf; those returned do not.
        ids, scores = self.ids[rows], (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null, not zero and has finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0))


def search_cells(placed: DataFrame, cells: int, projection: Projection, k: int) -> DataFrame:
    """Put each query to the vectors of its cell.

    A task holds the vectors of one cell at a time, which come first, and streams its queries past them.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, points, tree = None, [], None
        for batch in batches:
            for (cell, size, asks), part in batch.groupby(["cell", "size", "asks"]):
                if (cell, size) != here:
                    here, points, tree = (cell, size), [], None
                vectors = np.stack(part["vector"]).astype(np.float64)
                if not asks:
                    points.append((part["id"].to_numpy(), vectors))
                elif points or tree:
                    if tree is None:
                        tree = ProjectedTree(*(np.concatenate(x) for x in zip(*points)), projection)
                        points = []
                    found = [tree.nearest(*of, k, bound) for *of, bound in zip(vectors, projection.queries(vectors), part["bound"])]
                    yield pd.DataFrame({"query": np.repeat(part["id"].to_numpy(), [len(ids) for ids, _ in found]),
                                        "vec_id": np.concatenate([ids for ids, _ in found]),
                                        "score": np.concatenate([scores for _, scores in found])})

    return placed.repartition(cells, "cell", "size").sortWithinPartitions("cell", "size", "asks").mapInPandas(search, FOUND)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, confidence: float = 0.95, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. All rows but
    the query's own can be found. Each true neighbour is missed with a probability of
    at most ``1 - confidence`` in its cell, and as much between cells. Null, zero and non-finite vectors
    take no part, nor do rows without a key; vectors are only compared with those of their own
    length. Equal rows count once. Different vectors under one key are each searched for and
    each found, but never by a query of that key, which may then find fewer than ``k``.

    Of equal vectors only the ``k + 1`` smallest keys can ever be among the best
    ``k``, so no more of them are indexed, and equal queries are searched once, however many copies there are.
    """
    rows = usable(vectors, vector).where(F.col(key).isNotNull())
    # Single-precision vectors travel as they are; all arithmetic is in double precision.
    kind = "array<float>" if vectors.schema[vector].dataType.elementType.typeName() == "float" else "array<double>"
    placed = f"cell int, size int, asks boolean, id long, vector {kind}, bound double"
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), is_query.alias("asks")) \
        .withColumn("size", F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, dimensions, reach = rows.agg(F.count("*"), F.max("size"), F.max(squares)).first()
    projection = Projection(dimensions or 0, reach or 1.0, chi_square_quantile(confidence, PROJECTIONS))

    def spot(vector: np.ndarray, asks: bool = False) -> np.ndarray:
        return (projection.queries if asks else projection.points)(np.asarray(vector, np.float64)[None, :])[0]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": [spot(v) for v in batch["vector"]]})

    levels = math.ceil(math.log2(max(1, min(n / CELL_ROWS, SAMPLE_ROWS / SAMPLE_PER_CELL))))
    sample = np.zeros((0, PROJECTIONS))
    if levels:
        one_in = max(1, n // (SAMPLE_PER_CELL << levels))
        places = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(one_in)) == 0).select("vector").mapInPandas(project, "place array<double>")
        sample = np.stack(places.toPandas()["place"])
    cells = Cells(sample, levels)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The cell of each vector; a query's is the one it lies in."""
        for batch in batches:
            if len(batch):
                at = np.stack([spot(v, asks) for v, asks in zip(batch["vector"], batch["asks"])])
                yield batch.assign(cell=cells.of(at), bound=-math.inf)[["cell", *batch.columns, "bound"]]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every further cell that may hold a better row."""
        for batch in batches:
            for at in range(0, len(batch), 100):
                part, further = batch.iloc[at:at + 100], []
                for home, query, bound in zip(part["cell"], part["vector"], part["bound"]):
                    near = np.ones(len(cells.low), bool)
                    if bound > -math.inf:
                        length = float(np.linalg.norm(np.asarray(query, np.float64)))
                        near = gaps(spot(query, True), cells.low, cells.high) <= projection.limit(bound, length)
                    near[home] = False
                    further.append(np.flatnonzero(near))
                if further:
                    yield part.iloc[np.repeat(np.arange(len(part)), [len(x) for x in further])].assign(cell=np.concatenate(further))

    first = Window.partitionBy("vector").orderBy("id")
    points = rows.dropDuplicates(["vector", "id"]).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1) \
        .select("size", F.lit(False).alias("asks"), "id", "vector").mapInPandas(place, placed)
    # Equal queries are one, known by the hash of their vector.
    queries = rows.where("asks").select("size", F.lit(True).alias("asks"), F.xxhash64("vector").alias("id"), "vector") \
        .dropDuplicates(["id"]).mapInPandas(place, placed)
    found = search_cells(points.unionByName(queries), 1 << levels, projection, k + 1)
    if levels:
        found = found.checkpoint()
        full = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
        further = queries.join(full, queries["id"] == full["query"], "left") \
            .withColumn("bound", F.coalesce("least", "bound")).select(queries.columns).mapInPandas(visit, placed)
        found = found.unionByName(search_cells(points.unionByName(further), 1 << levels, projection, k + 1))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1) \
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return rows.where("asks").select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("query")).distinct().join(lists, "query") \
        .select("query_id", F.posexplode(others).alias("n", "found")) \
        .select("query_id", (F.col("n") + 1).alias("rank"), "found.vec_id", "found.score")
