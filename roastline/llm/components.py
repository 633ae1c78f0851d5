"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.columns import written


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that occurs in ``links`` (``a``, ``b`` long).

    Each step points every node at its smallest neighbour, hands its other neighbours
    to that one, and skips from parent to grandparent, so long chains halve each time.
    Every step is written to the shared folder, which keeps plans short. Returns ``id``,
    ``component``.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    pairs = written(pairs.distinct())
    while True:
        parent = pairs.groupBy("a").agg(F.min("b").alias("parent"))
        above = parent.select(F.col("a").alias("parent"), F.col("parent").alias("grandparent"))
        raised = parent.join(above, "parent", "left").select("a", F.coalesce("grandparent", "parent").alias("b"), F.col("grandparent").isNotNull().alias("moved"))
        handed = pairs.join(parent, "a").filter("b != parent").select(F.col("b").alias("a"), F.col("parent").alias("b"), F.lit(True).alias("moved"))
        pairs = written(raised.unionByName(handed).groupBy("a", "b").agg(F.max("moved").alias("moved")))
        if not pairs.filter("moved").take(1):
            break
        pairs = pairs.drop("moved")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
