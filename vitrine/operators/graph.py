"""Connected components of entities linked through shared attribute values.

The graph is bipartite: entities (customer keys) and link values (an e-mail, a
phone number). Labels start as the entity key and propagate by minimum:
a link takes the smallest label of its entities, an entity the smallest label
of its links. A label is itself an entity, so each entity then also takes the
label of its label, which shortens long chains. A link shared by a huge number
of entities is reduced by partial aggregation instead of being expanded into all
pairs. Labels are checkpointed every round to keep the lineage short; rounds
stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.spread import join_unique
from vitrine.session import checkpoint_root


def connected_components(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """(node, link) rows -> (node, componente) where componente is the smallest node of its component.

    Only nodes with at least one link appear; an unlinked node is its own component.
    """
    checkpoint_root(memberships.sparkSession)
    edges = memberships.select(node, link).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("componente", F.col(node)).checkpoint()
    while True:
        link_label = edges.join(labels, node).groupBy(link).agg(F.min("componente").alias("_l"))
        near = join_unique(edges, link_label, link, node).groupBy(node).agg(F.min("_l").alias("componente"))
        further = labels.select(F.col(node).alias("componente"), F.col("componente").alias("_further"))
        new = join_unique(near, further, "componente", node).select(node, F.least("componente", "_further").alias("componente")).checkpoint()
        if new.join(labels.withColumnRenamed("componente", "_old"), node).filter("componente <> _old").isEmpty():
            return new
        labels = new
