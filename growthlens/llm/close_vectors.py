"""Near-duplicate vectors, found by counting collisions of one-dimensional projections.

Unit vectors are projected on many random directions.  A vector is listed where it lies
far out: under the ``LISTS`` directions in which it reaches farthest.  Two vectors close
to each other reach far in nearly the same directions, so they meet in some list.  Lists
are sorted by projection, and in a window around each vector its collisions with the
others are counted over a second set of projections.  Pairs that collide often enough
are verified by their cosine.

Window and count are not guessed: they are set so that nearly all pairs exactly at the
threshold pass, measured on random pairs of that cosine; closer pairs pass more easily.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.neighbours import usable
from growthlens.llm.storage import read_table, staged

LISTS = 8
SEED = 17


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors' directions, in double precision; large and small components are safe."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Projections:
    """Directions for the lists and for the counts, with the window and count that pairs at ``cosine`` pass."""

    def __init__(self, width: int, cosine: float, listing: int = 1024, counting: int = 48, recall: float = 0.999):
        draw = np.random.default_rng(SEED)
        self.far = draw.normal(size=(width, listing))
        self.far /= np.sqrt((self.far**2).sum(axis=0))
        self.near = draw.normal(size=(width, counting))
        one, other = draw.normal(size=(2, 20_000, width))
        one /= np.sqrt((one**2).sum(axis=1, keepdims=True))
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other /= np.maximum(np.sqrt((other**2).sum(axis=1, keepdims=True)), 1e-300)
        pair = cosine * one + np.sqrt(max(0.0, 1 - cosine * cosine)) * other
        self.window = float(np.quantile(np.abs((one - pair) @ self.near), 0.95)) + 1e-9
        apart = np.abs((one - pair) @ self.near) <= self.window
        self.count = int(np.quantile(apart.sum(axis=1), 1 - recall))
        self.reach = float(np.quantile(np.abs((one - pair) @ self.far[:, :64]), 0.9999)) + 1e-9

    def lists(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the lists it is in, sorted, and its places there; each direction has a list at either end."""
        at = rows @ self.far
        most = min(LISTS, at.shape[1])
        chosen = np.argpartition(-np.abs(at), most - 1, axis=1)[:, :most]
        chosen.sort(axis=1)
        place = np.take_along_axis(at, chosen, axis=1)
        return 2 * chosen + (place > 0), np.abs(place)


def _listed(projections: Projections):
    def deal(batches):
        for batch in batches:
            if len(batch):
                lists, places = projections.lists(unit(batch["vector"]))
                yield batch.assign(lists=list(lists.astype(np.int32)), places=list(places))

    return deal


def _verified(projections: Projections, cosine: float, step: int = 128):
    """Links inside one part of a list, or between two: for each linked vector its number of links found here and its group's smallest node.

    A pair counts only in the first list that both are in.
    """

    def verify(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        vectors, place = unit(rows["vector"]), rows["place"].to_numpy()
        node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
        lists = np.stack(rows["lists"].to_numpy())
        at = (vectors @ projections.near).T.astype(np.float32)
        links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i in range(0, len(rows), step):
            asked = slice(i, min(i + step, len(rows)))
            # Each pair is seen once, from the vector that comes first in the list.
            upto = np.searchsorted(place, place[asked.stop - 1] + projections.reach, "right")
            near = slice(i, upto)
            hits = np.zeros((asked.stop - i, upto - i), np.uint8)
            for line in at:
                hits += np.abs(line[asked, None] - line[None, near]) <= projections.window
            q, v = np.nonzero(np.triu(hits >= projections.count, 1))
            q, v = q + i, v + i
            if key[1] != key[2]:
                q, v = q[own[q] != own[v]], v[own[q] != own[v]]
            close = (vectors[q] * vectors[v]).sum(axis=1) >= cosine
            q, v = q[close], v[close]
            shared = (lists[q][:, :, None] == lists[v][:, None, :]).any(axis=2)
            first = lists[q, shared.argmax(axis=1)] == key[0]
            q, v = q[first], v[first]
            np.add.at(links, q, copies[v])
            np.add.at(links, v, copies[q])
            for a in np.unique(q):
                joined = np.unique(group[np.append(v[q == a], a)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        found = np.flatnonzero(links)
        least = pd.Series(node[found]).groupby(group[found]).transform("min").to_numpy()
        return pd.DataFrame({"node": node[found], "links": links[found], "root": least})

    return verify


def close_vectors(
    vectors: DataFrame, cosine: float = 0.9, block: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and group of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked if their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the others a vector is linked with, ``component_id`` is the smallest id
    reachable over links, and ``kept`` says that it is the vector's own.  Equal vectors
    are compared once and counted as often as they occur.  A list of over ``block`` vectors is
    divided, and every two of its parts are compared in a task of their own.  Null, zero and
    non-finite vectors, those of another length than most, and rows with a null id link with nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    fit = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector").cast("array<double>")))
    width = fit.agg(F.mode(F.size("vector"))).first()[0] or 1
    fit = fit.where(F.size("vector") == width)
    kinds = staged(fit.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    projections = Projections(width, cosine)

    kind = kinds.schema["vector"].dataType.simpleString()
    columns = f"vector {kind}, node long, copies long, lists array<int>, places array<double>"
    entries = staged(kinds.mapInPandas(_listed(projections), columns), "projections")
    spread = entries.select("node", "copies", "vector", "lists", F.explode(F.arrays_zip("lists", "places")).alias("entry"))
    spread = spread.select(F.col("entry.lists").alias("list"), F.col("entry.places").alias("place"), "node", "copies", "vector", "lists")
    sizes = entries.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = spread.join(F.broadcast(sizes), "list").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("size", "other")
    found = staged(dealt.groupBy("list", "low", "high").applyInPandas(_verified(projections, cosine), "node long, links long, root long"), "vector-links")

    groups = connected_components(found, "node", "root")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = kinds.join(linked, "node", "left").join(groups, "node", "left")
    judged = judged.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    judged = judged.where("n_links > 0")
    alone = rows.withColumn("vector", F.when(F.col("vec_id").isNotNull(), F.col("vector")))
    out = alone.join(judged, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored vectors with a cosine of 0.9 or more."""
    return close_vectors(read_table(spark, data_dir, "embeddings"))
