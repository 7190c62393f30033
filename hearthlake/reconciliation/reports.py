"""Persist reconciliation results to audit tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from hearthlake.functions.columns import quoted
from hearthlake.operators.pairing import align_by_key
from hearthlake.reconciliation.rows import (
    MATCHED,
    OUTCOMES,
    get_column_deltas,
    get_strict_defects,
    reconcile_rows,
)
from hearthlake.runtime.scratch import materialize
from hearthlake.tables.lakehouse import Lakehouse


def store_report(
    lake: Lakehouse,
    name: str,
    findings: DataFrame,
    run_id: str,
    id_column: str = "run_id",
) -> DataFrame:
    """Append findings to a report table under a run ID and return the stored rows.

    The write is idempotent: storing the same run again replaces its rows. Other runs are preserved.
    """
    run_filter = {id_column: [run_id]}
    lake.append(
        name,
        findings.withColumn(id_column, lit(run_id)),
        [id_column],
        replacing=run_filter,
    )
    return lake.table(name, run_filter).drop(id_column)


def report_defects(
    lake: Lakehouse,
    dataset: str,
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    run_id: str,
) -> dict[str, int]:
    """Compare two tables in one pass and return the key count for each outcome.

    Keys with defects are written to `audit.<dataset>_defects` and changed values to `audit.<dataset>_deltas`.
    """
    observation = Observation()
    count_exprs = [count_if(col("outcome") == name).alias(name) for name in OUTCOMES]
    reconciled_df = reconcile_rows(source, target, keys, compare_columns).observe(
        observation, *count_exprs
    )
    defects_df = materialize(reconciled_df.where(col("outcome") != MATCHED), "defects")
    store_report(
        lake, f"audit.{dataset}_defects", get_strict_defects(defects_df, keys), run_id
    )
    store_report(
        lake,
        f"audit.{dataset}_deltas",
        get_column_deltas(defects_df, keys, compare_columns),
        run_id,
    )
    return observation.get


def compute_defect_trend(
    lake: Lakehouse,
    dataset: str,
    keys: Sequence[str],
    earlier_run_id: str,
    later_run_id: str,
) -> DataFrame:
    """Classify each key with a defect in either of two `report_defects` runs as NEW, FIXED or PERSISTING."""
    report_dfs = [
        lake.table(f"audit.{dataset}_defects", {"run_id": [run_id]})
        for run_id in (earlier_run_id, later_run_id)
    ]
    return align_by_key(*report_dfs, keys, ["defect_type"]).selectExpr(
        *map(quoted, keys),
        "source.defect_type AS earlier_defect",
        "target.defect_type AS later_defect",
        "CASE WHEN source IS NULL THEN 'NEW' WHEN target IS NULL THEN 'FIXED' ELSE 'PERSISTING' END AS trend",
    )
