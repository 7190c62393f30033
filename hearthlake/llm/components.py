"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from hearthlake.llm.documents import aggregate_for_skew_join
from hearthlake.runtime.scratch import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `node_pairs` is a two-column edge list. The number of iterations is logarithmic in the longest path, the
    edge count never grows, and no node's neighbours are collected in one place. Each iteration is materialized.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).where("high > low")
    while True:
        observation = Observation()
        edges = materialize(
            _contract_stars(edges).observe(
                observation, count_if("moved").alias("moved")
            ),
            "components",
        )
        if not observation.get.get("moved"):
            return edges.selectExpr("high AS node", "low AS root")


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours to the smallest one, then repoint each edge's low end to its parent."""
    is_moved = col("low") != col("least")
    small_star_edges = edges.join(
        aggregate_for_skew_join(edges, "high", F.min("low").alias("least")), "high"
    ).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )
    parents = aggregate_for_skew_join(
        small_star_edges, "high", F.min("low").alias("onward")
    ).withColumnRenamed("high", "low")
    return (
        small_star_edges.join(parents, "low", "left")
        .groupBy("high", coalesce("onward", "low").alias("low"))
        .agg(bool_or(col("moved") | col("onward").isNotNull()).alias("moved"))
    )
