"""Topological levels and transitive closure of dependency graphs."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearthlake.operators.joins import fanout_join
from hearthlake.runtime.scratch import materialize

# Number of levels computed between materializations to shared scratch storage.
LEVELS_PER_STEP = 4


def levels(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Compute the `level` of each `node`: its longest incoming path length, or null in or downstream of a cycle.

    `nodes_df` must list every edge endpoint once. `marked` propagates to all downstream nodes that have a level.
    The intermediate state has one row per node, and each level takes one pass over the edges.
    """
    seed_df = nodes_df.selectExpr("node", "-1 AS level", "marked")
    levels_df = nodes_df.selectExpr("node", "int(NULL) AS level", "marked")
    for num_iterations in count(LEVELS_PER_STEP, LEVELS_PER_STEP):
        for _ in range(LEVELS_PER_STEP):
            propagated_df = edges_df.join(
                levels_df.withColumnRenamed("node", "upstream"), "upstream"
            )
            levels_df = (
                seed_df.union(propagated_df.select("downstream", "level", "marked"))
                .groupBy("node")
                .agg(
                    expr("if(count(level) = count(*), max(level) + 1, NULL) AS level"),
                    expr("bool_or(marked) AS marked"),
                )
            )
        metrics = Observation()
        levels_df = materialize(
            levels_df.observe(metrics, expr("coalesce(max(level) + 1, 0) AS levels")),
            "levels",
        )
        if metrics.get["levels"] < num_iterations:
            return levels_df


def chains(edges_df: DataFrame, longest: bool = False) -> DataFrame:
    """Return the transitive closure: every connected (`upstream`, `downstream`) pair with its `distance`.

    The distance is the number of edges on the shortest path, or on the longest if `longest` is set,
    which requires an acyclic graph. A node in a cycle is paired with itself.

    Each iteration doubles the search depth, so a path of 1,000 edges takes ten iterations. Only
    paths of exactly the current depth are extended, since every longer path has one as a prefix.
    """
    distance_agg = F.max if longest else F.min
    paths_df = edges_df.selectExpr("upstream", "downstream", "1 AS distance").distinct()
    depth = 1
    while True:
        prefixes_df = paths_df.where(col("distance") == depth).selectExpr(
            "upstream", "downstream AS via"
        )
        suffixes_df = paths_df.selectExpr(
            "upstream AS via", "downstream", f"distance + {depth} AS distance"
        )
        extended_df = fanout_join(prefixes_df, [suffixes_df], ["via"], "inner").drop(
            "via"
        )
        metrics = Observation()
        paths_df = materialize(
            paths_df.unionByName(extended_df)
            .groupBy("upstream", "downstream")
            .agg(distance_agg("distance").alias("distance"))
            .observe(metrics, F.max("distance").alias("furthest")),
            "chains",
        )
        depth *= 2
        if (metrics.get["furthest"] or 0) < depth:
            return paths_df
