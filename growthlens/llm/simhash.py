"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles.  Two documents are linked when their fingerprints differ in at most
``distance`` bits.  Instead of comparing all pairs, fingerprints are looked up
under a family of bit masks built so that any set of ``distance`` bit positions
is missed by at least one mask: every pair within the radius agrees under it and
meets in that table, with certainty rather than with some probability.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.storage import read_table, staged

HASH_SEED = 42
HASHES_PER_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of one text; zero when it holds no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    begin, end = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(begin), HASHES_PER_STEP):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(begin[i : i + HASHES_PER_STEP], end[i : i + HASHES_PER_STEP])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begin)).view(">u8")[0])


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any ``distance`` positions are all outside at least one of them.

    Each bit position gets a non-zero vector of ``distance + 1`` bits, and each
    non-zero vector v gives the mask of the positions whose vector has an odd
    inner product with v.  ``distance`` linear equations in one more unknown have a
    non-zero solution, which is the mask that misses the given positions.
    """
    vectors = (1 << (distance + 1)) - 1
    return [
        sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _stars(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all links within ``distance`` among these prints connect."""
    links, left = [], prints
    while left.size > 1:
        root, open_prints, left = left[0], [left[0]], left[1:]
        while open_prints and left.size:
            near = np.bitwise_count(left ^ open_prints.pop()) <= distance
            if near.any():
                found = left[near]
                links += [(root, x) for x in found]
                open_prints += list(found)
                left = left[~near]
    return links


def _linker(distance: int):
    """Links within each run of equal (bucket, part) in sorted rows; a run is bounded by the bucket split."""

    def link(batches):
        def of(rows, cuts):
            prints = rows["print"].to_numpy().view(np.uint64)
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
            links = [(prints[close], prints[close + 1])]
            for a, n in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
                if star := _stars(prints[a : a + n], distance):
                    links.append(tuple(np.array(star, np.uint64).T))
            left, right = (np.concatenate([x[i] for x in links]).view(np.int64) for i in (0, 1))
            return pd.DataFrame({"left": left, "right": right}).drop_duplicates()

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            bucket, part = rows["bucket"].to_numpy(), rows["part"].to_numpy()
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
            if len(cuts):
                yield of(rows, np.concatenate(([0], cuts)))
                rows = rows.iloc[cuts[-1] :]
            held = rows
        if held is not None and len(held):
            yield of(held, np.array([0, len(held)]))

    return link


def fingerprint_links(prints: DataFrame, distance: int, block: int = 4096) -> DataFrame:
    """Links (``left``, ``right``) whose components are those of all pairs within ``distance`` bits.

    ``prints`` holds distinct fingerprints in column ``print``.  A bucket with more
    than ``block`` of them is divided into parts, and each pair of parts is handled
    on its own, so no task gathers a whole bucket and no pair is left out.
    """
    keyed = prints.select(
        "print",
        F.explode(
            F.array(
                *[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(covering_masks(distance))]
            )
        ).alias("bucket"),
    )
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").hint("merge")
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.least(own, other) * parts + F.greatest(own, other),
    )
    dealt = keyed.join(shared, "bucket").select("bucket", F.explode(met).alias("part"), "print")
    runs = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "print")
    return runs.mapInPandas(_linker(distance), "left long, right long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document itself included.  Null and empty
    texts have fingerprint zero and link like any other.  Rows are kept as they
    come, repeated ids included; a group that has only null ids has a null
    component.  Tables that grow with the documents are joined by a shuffle, as a
    broadcast would gather them in the driver first.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    marked = staged(docs.select(F.col(id_col).alias("doc_id"), prints_of(F.col(text_col)).alias("print")), "fingerprints")
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(classes.select("print"), distance)
    groups = connected_components(links).select(F.col("node").alias("print"), "root").hint("merge")
    rooted = classes.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id")).hint("merge")
    by_print = rooted.select("print", "root").join(least, "root").select("print", "component_id").hint("merge")
    return marked.join(by_print, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the documents that have an earlier (smaller id) member in their group.

    Documents with a null id are kept.
    """
    found = near_duplicates(docs, shingle=shingle, distance=distance)
    extra = found.where("doc_id > component_id").select(F.col("doc_id").alias("_extra_id")).distinct().hint("merge")
    return docs.join(extra, docs["doc_id"] == extra["_extra_id"], "left_anti")
