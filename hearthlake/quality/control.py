"""Validate sources against the control table's rules and schemas without running any loads."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthlake.quality.rules import RULE_REPORT_SCHEMA, check_source_rules
from hearthlake.quality.schema import detect_schema_drift
from hearthlake.runtime.frames import local_frame, union_all
from hearthlake.sources.control import ControlRow, collect_control_rows

log = logging.getLogger(__name__)

Setting = TypeVar("Setting")

_DRIFT_SCHEMA = "job_id string, column_name string, issue string, expected_type string, actual_type string"


def check_configured_rules(
    control_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report rule violations for every job whose source is in `tables`, including disabled jobs."""
    reports = [
        check_source_rules(source_df, rules).select(
            lit(row.job_id).alias("job_id"), "*"
        )
        for row, source_df, rules in _iter_checkable_jobs(
            collect_control_rows(control_df), tables, ControlRow.rules
        )
    ]
    return union_all(
        reports
        or [
            local_frame(
                control_df.sparkSession, [], f"job_id string, {RULE_REPORT_SCHEMA}"
            )
        ]
    )


def detect_configured_schema_drift(
    control_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report schema drift between each source in `tables` and the schema declared in its control row."""
    drift_records = [
        (row.job_id, *drift)
        for row, source_df, expected in _iter_checkable_jobs(
            collect_control_rows(control_df), tables, ControlRow.expected_schema
        )
        for drift in detect_schema_drift(source_df.schema, expected)
    ]
    return local_frame(control_df.sparkSession, drift_records, _DRIFT_SCHEMA)


def _iter_checkable_jobs(
    rows: Sequence[ControlRow],
    tables: Mapping[str, DataFrame],
    get_setting: Callable[[ControlRow], Setting | None],
) -> Iterator[tuple[ControlRow, DataFrame, Setting]]:
    for row in rows:
        if row.setting("table") not in tables:
            continue
        try:
            setting = get_setting(row)
        except ValueError as error:
            log.warning("%s cannot be checked: %s", row.job_id, error)
            continue
        if setting is not None:
            yield row, tables[row.setting("table")], setting
