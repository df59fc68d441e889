"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each vector is cut in two halves, each half is quantised on its own, and the pair of
centroids is the vector's cell, which gives K x K cells from two small codebooks.  A
query walks the cells from the best summed centroid product down, with a heap, until
the visited cells hold enough vectors, and those are ranked by their exact products.
How many are enough is measured, not guessed: a few queries are answered by brute
force first, and the walk is made long enough to find their neighbours.  Where vectors
form no clusters the walk is long.  A query therefore first looks at the sampled vectors
of its cells: whatever is not as near as the best of those need not be sent back.
"""

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table, staged

FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class MultiIndex:
    """Two codebooks of centroids and how many vectors each pair of them holds."""

    def __init__(self, sample: np.ndarray, centroids: int, rounds: int = 12):
        self.cut = sample.shape[1] // 2
        self.books = [self._cluster(half, centroids, rounds) for half in (sample[:, : self.cut], sample[:, self.cut :])]
        self.sizes: dict[int, int] = {}

    @staticmethod
    def _closest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (points @ book.T - (book**2).sum(axis=1) / 2).argmax(axis=1)

    def _cluster(self, points: np.ndarray, centroids: int, rounds: int) -> np.ndarray:
        book = np.unique(points, axis=0)
        book = book[np.random.default_rng(11).permutation(len(book))[:centroids]]
        for _ in range(rounds):
            own = self._closest(points, book)
            book = np.array([points[own == k].mean(axis=0) if (own == k).any() else book[k] for k in range(len(book))])
        return book

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = (self._closest(h, b) for h, b in zip((vectors[:, : self.cut], vectors[:, self.cut :]), self.books))
        return one * len(self.books[1]) + two

    def walk(self, query: np.ndarray):
        """Cells that hold vectors, from the largest summed centroid product down."""
        near = [h @ b.T for h, b in zip((query[: self.cut], query[self.cut :]), self.books)]
        order = [np.argsort(-n, kind="stable") for n in near]
        one, two = (n[o].tolist() for n, o in zip(near, order))
        width, heap = len(two), [(-one[0] - two[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < width:
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = int(order[0][i]) * width + int(order[1][j])
            if cell in self.sizes:
                yield cell

    def visited(self, query: np.ndarray, enough: float) -> list[int]:
        cells, held = [], 0
        for cell in self.walk(query):
            cells.append(cell)
            held += self.sizes[cell]
            if held >= enough:
                break
        return cells


def _nearest(queries, query_ids, vectors, vec_ids, count: int) -> pd.DataFrame:
    """The best ``count`` vectors for each query, ties to the smaller id, scores summed alike for all."""
    out = []
    for i in range(0, len(queries), 512):
        rough = queries[i : i + 512] @ vectors.T
        rough[query_ids[i : i + 512, None] == vec_ids[None]] = -np.inf
        keep = min(count, rough.shape[1])
        least = np.partition(rough, rough.shape[1] - keep, axis=1)[:, -keep]
        least = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.finfo(float).max)
        q, v = np.nonzero(rough >= least[:, None])
        score = (queries[i + q] * vectors[v]).sum(axis=1)
        order = np.lexsort((vec_ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        q, v, score = q[rank < count], v[rank < count], score[rank < count]
        out.append(pd.DataFrame({"query_id": query_ids[i + q], "vec_id": vec_ids[v], "score": score}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def query_part(query_id: Column, parts: int) -> Column:
    """Which of ``parts`` a query goes to: by hash, as the ids of queries may have a common divisor."""
    return F.pmod(F.xxhash64(query_id), F.lit(parts).cast("long"))


def _known_score(query: np.ndarray, query_id: int, sample: np.ndarray, ids: np.ndarray, visited: np.ndarray, count: int) -> float:
    """The score that ``count`` of the visited sample vectors reach, a little less for rounding."""
    scores = sample[visited & (ids != query_id)] @ query
    if len(scores) < count:
        return -np.inf
    least = np.partition(scores, -count)[-count]
    return float(least - 1e-9 * (1 + abs(least)))


def _top(found: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _enough(vectors: DataFrame, index: MultiIndex, count: int, probes: int, recall: float) -> float:
    """Vectors that a walk must see to find the share ``recall`` of some queries' true neighbours."""
    asked = vectors.orderBy(F.xxhash64("vec_id", F.lit(3))).limit(probes).toPandas()
    queries, ids = _matrix(asked["vector"]), asked["vec_id"].to_numpy()

    def exact(batches):
        for rows in batches:
            if len(rows):
                yield _nearest(queries, ids, _matrix(rows["vector"]), rows["vec_id"].to_numpy(), count)

    true = _top(vectors.mapInPandas(exact, FOUND), count).select("query_id", "vec_id")
    held = true.join(vectors.select("vec_id", "cell"), "vec_id").select("query_id", "cell").toPandas()
    needed = []
    for query, query_id in zip(queries, ids):
        seen, upto = 0, {}
        for cell in index.walk(query):
            seen += index.sizes[cell]
            upto[cell] = seen
        needed += [upto[c] for c in held["cell"][held["query_id"] == query_id]]
    return float(np.quantile(needed, recall)) if needed else 0.0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    recall: float = 0.96,
    sample: int = 20_000,
    probes: int = 100,
    block: int = 2_000,
    most_blocks: int = 100,
    query_block: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vectors``.  Nearness is the inner product in double
    precision; ties go to the smaller id.  Codebooks are learned from at most ``sample``
    vectors, and the length of the walk from ``probes`` queries so that it finds the share
    ``recall`` of their true neighbours; every vector is indexed.  Null, zero and non-finite
    vectors, and those whose length differs from most, take no part.  Vectors are stored
    in blocks of about ``block`` rows, which splits cells that hold many, and queries go,
    ``query_block`` at a time, only to the blocks that have a cell of their walk.  Blocks grow, up to
    25 times, where there would be more than ``most_blocks``, so that a query is not copied to ever
    more of them.  Ids should be unique.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    width, total = rows.agg(F.mode(F.size("vector")), F.count("*")).first()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == width)
    learned = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "vector").limit(sample).toPandas()
    known, known_ids = _matrix(learned["vector"]), learned["vec_id"].to_numpy()
    index = MultiIndex(known, min(256, max(2, math.isqrt(total // 64))))
    known_cells = index.cells(known)

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_matrix(column)) if len(column) else [], dtype="int32")

    stored = staged(rows.withColumn("cell", cell_of("vector")), "multi-index")
    index.sizes = {r.cell: r.held for r in stored.groupBy("cell").agg(F.count("*").alias("held")).collect()}
    enough = _enough(stored, index, count, probes, recall)

    # Cells are laid out one after another over the blocks; a large cell reaches over several.
    block = min(max(block, total // most_blocks), 25 * block)
    begins, at = {}, 0
    for cell, held in sorted(index.sizes.items()):
        begins[cell], at = at, at + held
    query_blocks = math.ceil(stored.where("asks").count() / query_block) or 1

    @F.pandas_udf("int")
    def block_of(cells: pd.Series, ids: pd.Series) -> pd.Series:
        spread = [begins[c] + h % index.sizes[c] for c, h in zip(cells, ids)]
        return pd.Series(np.array(spread, np.int64) // block, dtype="int32")

    def route(batches):
        for batch in batches:
            out = []
            for query_id, vector, part in zip(batch["vec_id"], batch["vector"], batch["part"]):
                wanted: dict[int, list[int]] = {}
                visited = index.visited(np.asarray(vector), enough)
                least = _known_score(np.asarray(vector), query_id, known, known_ids, np.isin(known_cells, visited), count)
                for cell in visited:
                    for b in range(begins[cell] // block, (begins[cell] + index.sizes[cell] - 1) // block + 1):
                        wanted.setdefault(b, []).append(cell)
                out += [(b, part, query_id, vector, least, cells) for b, cells in wanted.items()]
            yield pd.DataFrame(out, columns=["block", "part", "query_id", "vector", "least", "cells"])

    def rank(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found, ids = [], asked["query_id"].to_numpy()
        if len(asked) and len(held):
            queries, wanted = _matrix(asked["vector"]), {}
            for i, cells in enumerate(asked["cells"]):
                for cell in cells:
                    wanted.setdefault(cell, []).append(i)
            for cell, own in held.groupby("cell"):
                if who := wanted.get(cell):
                    found.append(_nearest(queries[who], ids[who], _matrix(own["vector"]), own["vec_id"].to_numpy(), count))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        every = pd.concat(found)
        every = every[every["score"] >= every["query_id"].map(asked.groupby("query_id")["least"].min())].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return every.groupby("query_id").head(count)

    asked = stored.where("asks").withColumn("part", query_part(F.col("vec_id"), query_blocks)).mapInPandas(route, "block int, part long, query_id long, vector array<double>, least double, cells array<int>")
    placed = stored.select("vec_id", "vector", "cell", block_of("cell", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))).alias("block"))
    dealt = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    found = asked.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(rank, FOUND)
    return _top(found, count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every stored vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
