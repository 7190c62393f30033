"""Quality gates: write valid rows to the target and quarantine the rest with a reason. No rows are dropped."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_csv,
    input_file_name,
    lit,
    lower,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.columns import (
    all_of,
    all_not_null,
    column,
    concat_matching_names,
    quoted,
)
from hearthlake.functions.text import trimmed_sql
from hearthlake.operators.joins import lookup_join
from hearthlake.operators.transform import Rules
from hearthlake.quality.integrity import find_orphan_keys
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.sizes import fits_broadcast
from hearthlake.runtime.tasks import map_concurrently, run_concurrently
from hearthlake.sources.files import LOSSLESS_OPTIONS, get_multiline_options, read_files
from hearthlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyCheckResult:
    """Counts of rows with no null key columns, at least one null key column, and all key columns null."""

    accepted: int
    lacking_any: int
    lacking_all: int


def quarantine_null_keys(
    lake: Lakehouse, df: DataFrame, keys: Sequence[str], target: str, quarantine: str
) -> KeyCheckResult:
    """Quarantine rows with any null key column, preserving their values and listing those columns in `missing_keys`."""
    observation = Observation()
    rejected_df = (
        df.where(~all_not_null(keys))
        .withColumn(
            "missing_keys",
            concat_matching_names({key: column(key).isNull() for key in keys}),
        )
        .observe(
            observation,
            count_if(col("missing_keys") == ",".join(keys)).alias("lacking_all"),
        )
    )
    result = KeyCheckResult(
        *_publish_with_quarantine(
            lake, target, df.where(all_not_null(keys)), quarantine, rejected_df
        ),
        **observation.get,
    )
    if result.lacking_any:
        log.warning(
            "%s: %d rows lack part of their key, %d all of it",
            target,
            result.lacking_any,
            result.lacking_all,
        )
    return result


def quarantine_rule_violations(
    lake: Lakehouse,
    df: DataFrame,
    rules: Rules,
    parent_tables: Mapping[str, DataFrame],
    target: str,
    quarantine: str,
) -> tuple[int, int]:
    """Quarantine rows that violate any rule, listing all `reasons`. Return the target and quarantine row counts.

    Checks the not-null, range and uniqueness rules, plus referential integrity for each column in
    `parent_tables`. All rows sharing a duplicate non-null value fail, since the correct one is unknown.

    Violating values are computed first, using only the relevant columns. They are usually small enough
    to broadcast, which avoids shuffling the full rows.
    """
    invalid_values = {
        (f"orphan.{name}", name): find_orphan_keys(df, parent, name)
        for name, parent in parent_tables.items()
    }
    invalid_values |= {
        (f"dupes.{name}", name): _find_duplicate_values(df, name)
        for name in rules.unique
    }
    lookup_dfs = map_concurrently(
        lake.spark, partial(materialize, purpose="offenders"), invalid_values.values()
    )

    violations = rules.breaches()
    flagged_df = df
    for index, ((rule_name, name), lookup_df) in enumerate(
        zip(invalid_values, lookup_dfs)
    ):
        flagged_df = lookup_join(
            flagged_df,
            lookup_df.withColumn(f"_offends_{index}", lit(True)),
            [name],
            counted=df,
        )
        violations[rule_name] = col(f"_offends_{index}")
    checked_df = flagged_df.select(
        *map(quoted, df.columns), concat_matching_names(violations).alias("reasons")
    )
    if not all(map(fits_broadcast, lookup_dfs)):
        checked_df = materialize(checked_df, "judged")
    valid_df = checked_df.where("reasons = ''").drop("reasons")
    return _publish_with_quarantine(
        lake, target, valid_df, quarantine, checked_df.where("reasons <> ''")
    )


def load_csv_with_quarantine(
    lake: Lakehouse,
    path: str,
    schema: StructType,
    target: str,
    quarantine: str,
    multi_line: bool = True,
) -> tuple[int, int]:
    """Load CSV files with a header into typed columns, and return the target and quarantine row counts.

    Fields are trimmed, and empty fields become null. Records with a failed cast or the wrong number
    of fields are quarantined with their parseable fields, the `reasons` and the raw `original_text`.
    Malformed records never fail the job, but a file without the expected header raises `ValueError`.
    With `multi_line` disabled, values must not contain line breaks, and large files are split across tasks.
    """
    string_schema = ", ".join(
        f"{quoted(name)} string" for name in (*schema.names, "_torn")
    )
    options = {**LOSSLESS_OPTIONS["csv"], "columnNameOfCorruptRecord": "_torn"}
    records = _read_raw_csv_records(lake, path, multi_line).withColumn(
        "_record", from_csv("original_text", string_schema, options)
    )

    field_sql = {name: trimmed_sql(f"_record.{quoted(name)}") for name in schema.names}
    typed_df = records.selectExpr(
        *[
            f"{strict_cast_sql(field_sql[field.name], field.dataType)} AS {quoted(field.name)}"
            for field in schema
        ],
        "*",
    )
    violations = {"fields": expr("_record._torn IS NOT NULL")}
    violations |= {
        f"type.{name}": expr(
            f"{quoted(name)} IS NULL AND {field_sql[name]} IS NOT NULL"
        )
        for name in schema.names
    }
    is_header = all_of(
        lower(expr(field_sql[name])).eqNullSafe(name.lower()) for name in schema.names
    )
    checked_df = typed_df.withColumn(
        "reasons", concat_matching_names(violations)
    ).select(
        *map(quoted, schema.names),
        "reasons",
        expr("if(reasons <> '', original_text, NULL) AS original_text"),
        is_header.alias("_is_header"),
        "_file",
    )
    # Materialize the typed records for both output tables so the files are read only once.
    checked_df = materialize(checked_df, "csv-records")
    if (
        headerless_file := checked_df.groupBy("_file")
        .agg(bool_or("_is_header").alias("found"))
        .where("NOT found")
        .first()
    ):
        raise ValueError(
            f"{headerless_file['_file']} lacks the header {','.join(schema.names)}"
        )
    checked_df = checked_df.where("NOT _is_header").drop("_is_header", "_file")
    valid_df = checked_df.where("reasons = ''").drop("reasons", "original_text")
    return _publish_with_quarantine(
        lake, target, valid_df, quarantine, checked_df.where("reasons <> ''")
    )


def _read_raw_csv_records(lake: Lakehouse, path: str, multi_line: bool) -> DataFrame:
    """Read each record's raw text. Spark exposes it only for corrupt records, so the schema has one data field."""
    options = {
        "header": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "whole",
    }
    records = read_files(
        lake.spark,
        path,
        "csv",
        "lone string, whole string",
        **options,
        **get_multiline_options("csv", multi_line),
    )
    raw_text = coalesce("whole", to_csv(struct("lone"), LOSSLESS_OPTIONS["csv"]))
    return records.select(
        btrim(raw_text, lit("\r\n")).alias("original_text"),
        input_file_name().alias("_file"),
    )


def _find_duplicate_values(df: DataFrame, column_name: str) -> DataFrame:
    return (
        df.groupBy(quoted(column_name))
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )


def _publish_with_quarantine(
    lake: Lakehouse,
    target: str,
    valid_df: DataFrame,
    quarantine: str,
    rejected_df: DataFrame,
) -> tuple[int, int]:
    writes = partial(lake.overwrite, target, valid_df), partial(
        lake.overwrite, quarantine, rejected_df
    )
    valid_count, rejected_count = run_concurrently(lake.spark, *writes)
    return valid_count, rejected_count
