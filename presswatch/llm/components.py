"""Connected components of a graph kept in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the component's smallest node, for every node of
    ``edges`` (``a``, ``b``: long, spread evenly like hashes).

    In each round every node joins its smallest neighbour and the edges left
    between different groups go on, which at least halves the nodes on average.
    No edge, node or group passes through the driver, and a node with very many
    edges is summed up before it is shuffled.
    """
    steps = []
    edges = stored(edges.where("a <> b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        steps.append(stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots"))
        root = steps[-1]
        left = (
            edges.join(root.withColumnsRenamed({"node": "a", "root": "root_a"}), "a")
            .join(root.withColumnsRenamed({"node": "b", "root": "root_b"}), "b")
            .where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        )
        edges = stored(left.distinct(), "edges")
        if edges.isEmpty():
            break
    found = steps[0]
    for later in steps[1:]:
        found = found.join(later.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
