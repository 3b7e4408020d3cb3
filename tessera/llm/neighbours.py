"""Nearest neighbours by a blocked product of int8 vectors with error bounds, then exact scores for the survivors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Queries in a product tile; the other side is an Arrow batch of vectors.
QUERY_TILE = 256

#: About how many numbers the queries of one task hold, their neighbours included.
TASK_NUMBERS = 1 << 23

#: Pairs that are scored exactly at a time.
PAIRS = 1 << 17


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, those of equal length together, leaving out unusable ones."""
    batch = batch.filter(pc.and_(batch["id"].is_valid(), batch["vector"].is_valid()))
    ids, lists = batch["id"].to_numpy(zero_copy_only=False), batch["vector"]
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    numbers = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        x = numbers[starts[rows][:, None] + np.arange(width)]
        good = np.isfinite(x).all(1) & x.any(1)
        if good.any():
            yield ids[rows][good], x[good]


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers from -127 to 127, each row's scale, and the length of what rounding took away."""
    scale = np.abs(x).max(1) / 127
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


class Queries:
    """Queries of equal length with the best neighbours found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        self.ids, self.vectors, self.most = ids, vectors, most
        self.whole, self.scale, self.lost = quantised(vectors)
        self.length = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), most), -np.inf)
        self.found = np.zeros((len(ids), most), np.int64)

    def see(self, vid: np.ndarray, v: np.ndarray) -> None:
        """Take these vectors into account.

        The product of the rounded rows differs from the true one by at most
        ``|rounding of q| * |v| + |rounded q| * |rounding of v|``. Two more columns add this bound, so
        that one product gives the most that each pair can score. Pairs that may reach the best
        found so far are scored exactly.
        """
        whole, scale, lost = quantised(v)
        length = np.linalg.norm(v, axis=1)
        top = length.max()
        right = np.column_stack([whole * (scale / top)[:, None], length / top, lost / top]).astype(np.float32)
        slip = (v.shape[1] + 4) * 2.0**-23  # what sums in 32 bits may lose, as a share of both lengths
        # The query itself and repeated ids may hold places among the highest.
        enough = self.most + 1 + len(vid) - len(np.unique(vid))
        for start in range(0, len(self.ids), QUERY_TILE):
            part = slice(start, start + QUERY_TILE)
            size = self.scale[part]
            reach = (self.length[part] + self.lost[part]) / size
            left = np.column_stack([self.whole[part], self.lost[part] / size + 2 * slip * reach, (1 + slip) * reach]).astype(np.float32)
            highest = left @ right.T
            floor = self.scores[part, -1] / size / top
            new = np.flatnonzero(np.isneginf(floor))
            if len(new) and enough < len(vid):
                least = highest[new] - 2 * (left[new, -2:] @ right[:, -2:].T)
                floor[new] = np.partition(least, -enough, axis=1)[:, -enough]
            floor -= 1e-6 * np.abs(floor) + 1e-30
            query, vector = np.divmod(np.flatnonzero(highest >= floor.astype(np.float32)[:, None]), len(vid))
            other = self.ids[part][query] != vid[vector]
            self.keep(query[other] + start, vid, v, vector[other])

    def keep(self, query: np.ndarray, vid: np.ndarray, v: np.ndarray, vector: np.ndarray) -> None:
        """Score these pairs exactly and merge them into the best."""
        for start in range(0, len(query), PAIRS):
            q, w = query[start : start + PAIRS], vector[start : start + PAIRS]
            scores = np.einsum("ij,ij->i", self.vectors[q], v[w])
            better = scores >= self.scores[q, -1]
            q, ids, scores = q[better], vid[w[better]], scores[better]
            touched = np.unique(q)
            known, old, near = self.entries(touched)
            q, ids, scores, place = first_of_each(np.concatenate([q, known]), np.concatenate([ids, old]), np.concatenate([scores, near]), self.most)
            self.scores[q, place], self.found[q, place] = scores, ids

    def entries(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the queries at these places have found: place, id and score."""
        row, column = np.nonzero(self.scores[places] > -np.inf)
        q = places[row]
        return q, self.found[q, column], self.scores[q, column]


def first_of_each(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best entries of each query and their places from 0; an id counts once, by its best score."""
    order = np.lexsort((-scores, ids, q))
    q, ids, scores = q[order], ids[order], scores[order]
    first = np.ones(len(q), bool)
    first[1:] = (q[1:] != q[:-1]) | (ids[1:] != ids[:-1])
    q, ids, scores = q[first], ids[first], scores[first]
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    best = place < most
    return q[best], ids[best], scores[best], place[best]


def best_of_cells(most: int):
    """Function over rows (``cell``, ``candidate``, ``id``, ``vector``) sorted by the first two: the best neighbours of a cell's queries among its candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, queries = None, {}, {}

        def merged() -> Iterator[pa.RecordBatch]:
            found = [(group.ids[q], ids, scores) for group in queries.values() for q, ids, scores in [group.entries(np.arange(len(group.ids)))]]
            if found:
                q, ids, scores, _ = first_of_each(*(np.concatenate(x) for x in zip(*found, strict=True)), most)
                yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])

        for batch in batches:
            cells, candidate = batch["cell"].to_numpy(), batch["candidate"].to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero((cells[1:] != cells[:-1]) | (candidate[1:] != candidate[:-1])) + 1), len(cells)]
            for start, end in zip([0, *ends], ends, strict=False):
                if start == end:
                    continue
                if cells[start] != cell:
                    yield from merged()
                    cell, waiting, queries = cells[start], {}, {}
                for ids, vectors in usable(batch.slice(start, end - start)):
                    width = vectors.shape[1]
                    if not candidate[start]:
                        waiting.setdefault(width, []).append((ids, vectors))
                        continue
                    if width in waiting:
                        queries[width] = Queries(*(np.concatenate(x) for x in zip(*waiting.pop(width), strict=True)), most)
                    if width in queries:
                        queries[width].see(ids, vectors)
        yield from merged()

    return run


def nearest(queries: DataFrame, vectors: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` vectors of largest inner product with each query, itself (by ``id``) left out.

    Both frames hold ``id`` (bigint) and ``vector``. An id in several rows takes one rank, with the
    best score of its rows. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` in double precision; ties go to the smaller id. Vectors that are null,
    zero, empty or hold a null or non-finite number take no part, nor do rows without an id; only
    vectors of equal length are compared. The result is exact: rounding only rules pairs out.

    Groups of queries and groups of vectors span a grid, and each of its cells is a task. A task holds
    its queries and reads its vectors in batches. Rows are copied along the grid's sides only, by a
    shuffle, so that no side passes through the driver.
    """
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, width = queries.agg(F.count("id"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    # A copied query also brings back its neighbours, so it weighs about twice as much as a copied vector.
    even = math.sqrt(2 * parts * asked / max(1, vectors.count()))
    rows = max(1, min(round(even), parts), math.ceil(asked * (2 * width + 2 * most) / TASK_NUMBERS))
    columns = math.ceil(parts / rows)
    group = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    along = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    usual = lambda df: df.where("id is not null and vector is not null")
    q = usual(queries).select((group(rows) * columns).alias("at"), "id", "vector", along(columns).alias("step")).select((F.col("at") + F.col("step")).alias("cell"), F.lit(False).alias("candidate"), "id", "vector")
    v = usual(vectors).select(group(columns).alias("at"), "id", "vector", along(rows).alias("step")).select((F.col("at") + F.col("step") * columns).alias("cell"), F.lit(True).alias("candidate"), "id", "vector")
    cells = q.unionByName(v).repartitionById(rows * columns, F.col("cell")).sortWithinPartitions("cell", "candidate")
    found = cells.mapInArrow(best_of_cells(most), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors.filter("id % 20 = 0"), vectors, 20)
