"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.sources import storage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), the smallest node reachable.

    ``links`` has the columns a and b, in any order and with repeats. Each round
    hangs every node, and all its smaller neighbours, on its smallest neighbour,
    then lets nodes skip to their neighbour's smallest. The rounds end when each
    component is a star; their number grows with the logarithm of its diameter.
    Neighbours are only ever reduced to a minimum, never gathered.
    """
    storage.checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    while True:
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        lower = pairs.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        small = least.select("high", F.col("least").alias("low")).union(lower).distinct().checkpoint()
        above = small.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "low")
        skipped = small.join(above, "low", "left")
        pairs = skipped.select("high", F.coalesce("least", "low").alias("low"), F.col("least").isNotNull().alias("moved")).distinct().checkpoint()
        moved, total, nodes = pairs.agg(F.count_if("moved"), F.count("*"), F.countDistinct("high")).first()
        pairs = pairs.select("high", "low").distinct()
        if not moved and total == nodes:
            break
    roots = pairs.select("low").distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))
