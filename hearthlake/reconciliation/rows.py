"""Row-level reconciliation between a source and a target.

Each comparison unions the two tables and aggregates by key instead of joining them. This avoids
a join explosion when a faulty migration produces heavily duplicated keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex, when

from hearthlake.functions.columns import (
    all_not_null,
    concat_matching_names,
    quoted,
    sql_string,
)
from hearthlake.functions.hashing import content_hash, key_hash_sql
from hearthlake.functions.sql import register_sql_functions
from hearthlake.operators.pairing import (
    repeat_rows,
    align_by_key,
    union_source_and_target,
)

MATCHED = "MATCHED"
NULL_KEY = "NULL_KEY"
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING_IN_SOURCE = "MISSING_IN_SOURCE"
MISSING_IN_TARGET = "MISSING_IN_TARGET"
HASH_MISMATCH = "HASH_MISMATCH"
OUTCOMES = (
    MATCHED,
    NULL_KEY,
    DUPLICATE_KEY,
    MISSING_IN_SOURCE,
    MISSING_IN_TARGET,
    HASH_MISMATCH,
)

_SAMPLE_BUCKETS = 1_000_000


def find_hash_defects(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Compare hashes of `compare_columns` and return one row per defect, with its keys and `defect_type`.

    A row whose key is absent from the other side is reported as missing there; null keys never match.
    Each source/target row pair with the same key and different hashes is a HASH_MISMATCH. Mismatches
    are counted as total pairs minus pairs with equal hashes, without joining the rows.
    """
    quoted_keys = [quoted(key) for key in keys]
    hashed_dfs = [
        df.select(*quoted_keys, unhex(content_hash(compare_columns)).alias("_hash"))
        for df in (source, target)
    ]
    defects_expr = f"""stack(3,
        '{MISSING_IN_TARGET}', if(_keyed AND _target > 0, 0, _source),
        '{MISSING_IN_SOURCE}', if(_keyed AND _source > 0, 0, _target),
        '{HASH_MISMATCH}', if(_keyed, _source * _target - _alike, 0)) AS (defect_type, _times)"""
    defect_counts_df = (
        union_source_and_target(*hashed_dfs, [*keys, "_hash"])
        .groupBy(*quoted_keys, "_hash")
        .agg(
            F.expr("count_if(_is_source) AS _source"),
            F.expr("count_if(NOT _is_source) AS _target"),
        )
        .withColumn("_keyed", all_not_null(keys))
        .groupBy(*quoted_keys, "_keyed")
        .agg(
            F.expr("sum(_source) AS _source"),
            F.expr("sum(_target) AS _target"),
            F.expr("sum(if(_keyed, _source * _target, 0)) AS _alike"),
        )
        .selectExpr(*quoted_keys, defects_expr)
    )
    return repeat_rows(defect_counts_df, "_times")


def reconcile_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return `align_by_key` output with an `outcome` per key: the first applicable defect type, or MATCHED.

    Columns are compared individually with null-safe equality, which detects values shifted into an
    adjacent column. `carried` columns are passed through without being compared.
    """
    match_condition = (
        " AND ".join(_null_safe_equals(name) for name in compare_columns) or "true"
    )
    outcome = (
        when(~all_not_null(keys), NULL_KEY)
        .when(F.expr("source_rows > 1 OR target_rows > 1"), DUPLICATE_KEY)
        .when(F.expr("source_rows = 0"), MISSING_IN_SOURCE)
        .when(F.expr("target_rows = 0"), MISSING_IN_TARGET)
        .when(F.expr(match_condition), MATCHED)
        .otherwise(HASH_MISMATCH)
    )
    return align_by_key(source, target, keys, [*compare_columns, *carried]).withColumn(
        "outcome", outcome
    )


def get_strict_defects(reconciled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with a defect in `reconcile_rows` output, with its source and target row counts."""
    defects_df = reconciled_df.where(col("outcome") != MATCHED)
    return defects_df.selectExpr(
        *map(quoted, keys), "outcome AS defect_type", "source_rows", "target_rows"
    )


def summarise_outcomes(reconciled_df: DataFrame) -> DataFrame:
    """Count keys per `reconcile_rows` outcome, including zero counts. The MATCHED percentage is the accuracy."""
    totals_df = reconciled_df.selectExpr(
        "count(*) AS total",
        *[f"count_if(outcome = '{name}') AS {name}" for name in OUTCOMES],
    )
    return totals_df.unpivot("total", list(OUTCOMES), "outcome", "keys").selectExpr(
        "outcome", "keys", "try_divide(100 * keys, total) AS share_pct"
    )


def differing_columns(compare_columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the mismatched columns in a `reconcile_rows` output row."""
    return concat_matching_names(
        {name: ~F.expr(_null_safe_equals(name)) for name in compare_columns}
    )


def get_column_deltas(
    reconciled_df: DataFrame, keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `reconcile_rows` mismatches to one row per key and changed column, with both values as strings."""
    stack_args = ", ".join(
        f"{sql_string(name)}, {_null_safe_equals(name)}, string(source.{quoted(name)}), string(target.{quoted(name)})"
        for name in compare_columns
    )
    stack_expr = f"stack({len(compare_columns)}, {stack_args})"
    return (
        reconciled_df.where(col("outcome") == HASH_MISMATCH)
        .selectExpr(
            *map(quoted, keys),
            f"{stack_expr} AS (column_name, _same, source_value, target_value)",
        )
        .where("NOT _same")
        .drop("_same")
    )


def classify_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    exact: Sequence[str],
    codes: Sequence[str],
) -> DataFrame:
    """Return a `verdict` per mismatched key, with its normalised codes as `source_<code>` and `target_<code>`.

    A mismatch is COSMETIC if the `exact` columns match and the `codes` columns match after applying
    `normalise_code`, the same function that validation scripts use. Otherwise it is REAL.
    """
    register_sql_functions(source.sparkSession)
    code_exprs = {
        f"{side}_{name}": f"{side}.{quoted(name)}"
        for name in codes
        for side in ("source", "target")
    }
    match_conditions = [
        *map(_null_safe_equals, exact),
        *[
            f"{quoted(f'source_{name}')} <=> {quoted(f'target_{name}')}"
            for name in codes
        ],
    ]
    return (
        reconcile_rows(source, target, keys, [*exact, *codes])
        .where(col("outcome") == HASH_MISMATCH)
        .selectExpr(
            "*",
            *[
                f"normalise_code({expr}) AS {quoted(name)}"
                for name, expr in code_exprs.items()
            ],
        )
        .selectExpr(
            *map(quoted, keys),
            f"if({' AND '.join(match_conditions)}, 'COSMETIC', 'REAL') AS verdict",
            *map(quoted, code_exprs),
        )
    )


def estimate_accuracy(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    fraction: float = 0.1,
) -> DataFrame:
    """Return one row with exact source and target row counts and the match rate for a sample of keys.

    Keys are sampled by hash, so the sample is deterministic and consistent across both sides.
    Only the sample is shuffled.
    """
    is_sampled = all_not_null(keys) & (
        F.expr(f"pmod({key_hash_sql(keys)}, {_SAMPLE_BUCKETS})")
        < fraction * _SAMPLE_BUCKETS
    )
    sample_df = reconcile_rows(
        source.where(is_sampled), target.where(is_sampled), keys, compare_columns
    ).select("outcome")
    return (
        union_source_and_target(source, target, [])
        .unionByName(sample_df, allowMissingColumns=True)
        .selectExpr(
            "count_if(_is_source) AS source_rows",
            "count_if(NOT _is_source) AS target_rows",
            "count(outcome) AS sampled_ids",
            f"avg(int(outcome = '{MATCHED}')) AS accuracy",
        )
    )


def unmatched_rows(union_df: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference of the two sides of `union_source_and_target` output.

    Each distinct unmatched row appears once, with its `side` and number of extra `copies`.
    """
    columns = [quoted(name) for name in union_df.columns if name != "_is_source"]
    return (
        union_df.groupBy(*columns)
        .agg(F.expr("sum(if(_is_source, 1, -1)) AS _surplus"))
        .where("_surplus <> 0")
        .selectExpr(
            *columns,
            "if(_surplus > 0, 'source', 'target') AS side",
            "abs(_surplus) AS copies",
        )
    )


def _null_safe_equals(name: str) -> str:
    return f"source.{quoted(name)} <=> target.{quoted(name)}"
