"""Connected components by alternating large-star and small-star steps, using only DataFrame operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and each is
an aggregation and a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.joins import lookup_join
from martkeeper.sources.workspace import checkpoint, end_pass

_LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (a, b) to its component's minimum node, ``leader``. Leaders get no row."""
    links = checkpoint(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS leader")
        .distinct()
    )
    # Size partitions by edge count: the graph is often far smaller than its source table, and it never grows.
    num_partitions = links.count() // _LINKS_PER_TASK + 1
    links = links.coalesce(num_partitions)
    iteration = 0
    while not _is_star_forest(links):
        iteration += 1
        links = end_pass(_large_star(links).coalesce(num_partitions), iteration)
        iteration += 1
        links = end_pass(
            _small_star(links)
            .coalesce(num_partitions)
            .distinct()
            .coalesce(num_partitions),
            iteration,
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.expr("min(leader) AS lowest"))
        .withColumnRenamed("node", "leader")
    )
    return lookup_join(links, min_neighbours, ["leader"]).selectExpr(
        "node", "coalesce(lowest, leader) AS leader"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.expr("min(leader) AS lowest"))
    return lookup_join(links, min_neighbours, ["node"]).selectExpr(
        "IF(leader = lowest, node, leader) AS node", "lowest AS leader"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a leader appears in exactly one link."""
    endpoints = links.selectExpr("stack(2, node, true, leader, false) AS (id, follows)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(follows) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
