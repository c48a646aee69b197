"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from the `high` node to the `low` node. Both steps rewire edges towards a component's smallest node
without increasing the edge count, and a path of n nodes needs about log2(n) iterations of each. Adjacency lists are
never collected: each step is a per-node minimum followed by a salted join, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import salted_join
from cartilha.session import materialize_with_metric


def _materialize_edges(links: DataFrame) -> tuple[DataFrame, bool]:
    """Deduplicate and materialize the edges. Return them with a flag for whether the step `moved` any."""
    deduplicated = links.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    materialized, changed = materialize_with_metric(deduplicated, F.max("moved"))
    return materialized.drop("moved"), bool(changed)


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = salted_join(links, min_neighbours, ["low"])
    return joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = salted_join(links, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low <> smallest AS moved",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node it can reach as its `component`. The smallest node itself is omitted.

    `pairs` has two columns of any sortable type. Order, duplicates, self-loops and pairs containing a null are ignored.
    """
    valid = pairs.toDF("a", "b").where("a <> b")
    edges, changed = _materialize_edges(
        valid.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
        )
    )
    # A step that changes nothing is at its fixed point, so after two such steps in a row every component is a star.
    steps = [_large_star, _small_star]
    unchanged_steps = 0 if changed else 2
    while unchanged_steps < 2:
        edges, changed = _materialize_edges(steps[0](edges))
        unchanged_steps = 0 if changed else unchanged_steps + 1
        steps.reverse()
    return edges.toDF("node", "component")
