"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Pointers followed in each pass after the first.
FOLLOWED = 2


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    ``component`` is one of the nodes reachable, the same for all of them.  Each pass points
    every node to its first neighbour, if that comes before it, follows those pointers
    further, and contracts the graph along them, until no link is left; the pointers of all
    passes are then followed from the last to the first.

    Nodes are ordered by a hash.  On a long chain every third node or so then comes before
    both neighbours, whatever the ids, and the pointers to it are short; so the number of
    passes grows with the logarithm of a chain's length.  The centre of a star becomes its
    first node in one pass and takes in all others in the next.

    Links are only ever joined or pre-aggregated by node, so a node with very many links
    never has them gathered in one place.
    """
    def place(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))

    passes = []
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while links.head(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                         .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("parent")), "nearest")
        pointers = nearest
        for _ in range(FOLLOWED):
            onward = nearest.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            pointers = pointers.join(onward, "parent").select("node", F.col("next").alias("parent"))
        pointers = stored(pointers, "pointers")
        passes.append(pointers)
        a = pointers.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = pointers.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        links = stored(links.join(a, "a").join(b, "b").where("pa != pb")
                       .select(F.greatest("pa", "pb").alias("a"), F.least("pa", "pb").alias("b"))
                       .distinct(), "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop().withColumnRenamed("parent", "component")
    while passes:
        later = found.select(F.col("node").alias("parent"), F.col("component"))
        found = (passes.pop().join(later, "parent", "left")
                 .select("node", F.coalesce("component", "parent").alias("component")))
    return found
