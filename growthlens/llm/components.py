"""Connected components of a link table, by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import checkpointed


def _size_and_content(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, to be joined by a shuffle: sent to all tasks, it would pass through the driver in every round."""
    return links.groupBy("node").agg(F.min("root").alias("least")).hint("merge")


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``, its smallest member.

    Nodes may be of any type with an order.  Each round first ties every node's
    larger neighbours to its smallest neighbour, then ties its smaller neighbours
    there too, which halves long chains; the loop ends when a round changes
    nothing.  Only minima are aggregated, so a node with very many links is
    combined before it is shuffled.  Self-links, repeated links and links with a
    null end add nothing; roots themselves are not listed.
    """
    pair = links.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l <> r")
    pair = checkpointed(pair.select(F.greatest("l", "r").alias("node"), F.least("l", "r").alias("root")).distinct())
    before = _size_and_content(pair)
    while before[0]:
        both = pair.union(pair.select(F.col("root"), F.col("node")))
        large = (
            both.join(_smallest(both), "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        tied = large.join(_smallest(large), "node")
        pair = checkpointed(
            tied.select("node", F.col("least").alias("root"))
            .union(tied.where("root <> least").select(F.col("root"), F.col("least")))
            .distinct()
        )
        after = _size_and_content(pair)
        if after == before:
            break
        before = after
    return pair
