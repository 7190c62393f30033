"""Execution planning and impact analysis for the control table's job dependency graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthlake.operators.graph import chains, levels
from hearthlake.operators.joins import even_join, lookup_join
from hearthlake.runtime.scratch import materialize


def plan_execution_waves(control_df: DataFrame) -> DataFrame:
    """Return each job's `state` and, for READY jobs, its parallel execution `wave`.

    The state is CYCLE if a job depends on itself, directly or transitively, and BLOCKED if it depends
    on a cyclic or unknown job. A wave can start once all earlier waves have finished.

    Cycle detection is limited to jobs that have a cycle both upstream and downstream.
    """
    edges = _get_dependency_edges(control_df)
    nodes = control_df.selectExpr("job_id AS node", "true AS known").union(
        edges.selectExpr("upstream", "false")
    )
    node_levels = levels(
        nodes.groupBy("node").agg(expr("NOT bool_or(known) AS marked")), edges
    )

    unresolved_nodes = node_levels.where("level IS NULL")
    reversed_edges = _filter_edges_by_nodes(edges, unresolved_nodes).selectExpr(
        "downstream AS upstream", "upstream AS downstream"
    )
    cycle_candidates = levels(
        unresolved_nodes, materialize(reversed_edges, "links")
    ).where("level IS NULL")
    cycle_nodes = (
        chains(_filter_edges_by_nodes(edges, cycle_candidates))
        .where("upstream = downstream")
        .selectExpr("upstream AS node", "true AS in_cycle")
    )

    jobs = even_join(
        even_join(control_df.selectExpr("job_id AS node"), node_levels, ["node"]),
        cycle_nodes,
        ["node"],
    )
    state_sql = "CASE WHEN in_cycle THEN 'CYCLE' WHEN marked OR level IS NULL THEN 'BLOCKED' ELSE 'READY' END"
    return jobs.selectExpr(
        "node AS job_id", f"{state_sql} AS state", "if(marked, NULL, level) AS wave"
    )


def find_downstream_jobs(control_df: DataFrame) -> DataFrame:
    """Return the downstream jobs that each job's failure would block, with the shortest path length to each."""
    known_edges = lookup_join(
        _get_dependency_edges(control_df),
        control_df.selectExpr("job_id AS upstream"),
        ["upstream"],
        "semi",
    )
    reachable_pairs = chains(known_edges).where("upstream <> downstream")
    targets = control_df.selectExpr(
        "job_id AS downstream", "target_table AS affected_table"
    )
    return lookup_join(reachable_pairs, targets, ["downstream"]).selectExpr(
        "upstream AS failed_job",
        "downstream AS affected_job",
        "distance",
        "affected_table",
    )


def _filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("upstream", "downstream"):
        edges = even_join(
            edges, nodes.selectExpr(f"node AS {endpoint}"), [endpoint], "semi"
        )
    return edges


def _get_dependency_edges(control_df: DataFrame) -> DataFrame:
    return control_df.selectExpr(
        "explode(dependencies) AS upstream", "job_id AS downstream"
    ).where("upstream IS NOT NULL")
