"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (id, label): the smallest id of each component, for every linked id.

    Each round gives an id the smallest label among its neighbours and then
    jumps to that label's own label, so rounds grow with the logarithm of a
    chain's length. A hub with very many neighbours is reduced by map-side
    minima; ids move, never groups.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id"))
                    .agg(F.min("b").alias("label")).withColumn("label", F.least("id", "label")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.id).groupBy(edges.a.alias("id"))
                .agg(F.min("label").alias("near")))
        hop = labels.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        step = (labels.join(near, "id").join(hop, "label")
                .select("id", F.col("label").alias("old"), F.least("label", "near", "jump").alias("label")))
        step = stored(step, "labels")
        labels = step.select("id", "label")
        if step.where("old <> label").isEmpty():
            return labels
