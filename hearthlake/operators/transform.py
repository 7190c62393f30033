"""Table transformations driven by JSON rules, so that new loads need no code changes."""

import json
import logging
from dataclasses import dataclass, field, fields
from typing import Any, NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, expr, lit, when
from pyspark.sql.types import DataType

from hearthlake.functions.columns import all_of, all_not_null, column, outside, quoted
from hearthlake.operators.cleanse import cast_columns, cleanse
from hearthlake.operators.dedup import keep_latest

log = logging.getLogger(__name__)


class ForeignKeyReference(NamedTuple):
    """The parent table and column referenced by a foreign key."""

    table: str
    column: str


@dataclass(frozen=True)
class Rules:
    """Transformation and validation rules. All fields are optional, and the first five apply in this order.

    casts        {column: type}; values that cannot be cast become null
    filters      [SQL condition]; keeps rows that satisfy every condition
    not_null     [column]; rejects rows with a null in any of these columns
    range        {column: [low, high]}; rejects rows outside the inclusive bounds, nulls pass
    dedup_keys   [column]; keeps the row with the greatest `order_by` per key
    unique       [column]; duplicates are reported, never removed
    references   {column: {"table": parent, "column": parent key}}; orphans are reported, never removed
    change_cols  [column]; the target tracks SCD Type 2 history for these columns, keyed by `dedup_keys`
    """

    casts: dict[str, DataType] = field(default_factory=dict)
    filters: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    range: dict[str, tuple[Any, Any]] = field(default_factory=dict)
    dedup_keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: dict[str, ForeignKeyReference] = field(default_factory=dict)
    change_cols: tuple[str, ...] = ()

    @classmethod
    def parse(cls, rules_json: str | None) -> "Rules":
        """Parse rules from JSON; None means no rules. Raises ValueError if the document is invalid."""
        config = {} if rules_json is None else json.loads(rules_json)
        if not isinstance(config, dict):
            raise ValueError("the rules must be a JSON object")
        if unknown_keys := config.keys() - {
            rule_field.name for rule_field in fields(cls)
        }:
            log.warning(
                "these rules are unknown and do nothing: %s",
                ", ".join(sorted(unknown_keys)),
            )
        return cls(
            casts={
                name: _parse_data_type(type_name)
                for name, type_name in _parse_mapping(config, "casts").items()
            },
            filters=_parse_string_list(config, "filters"),
            not_null=_parse_string_list(config, "not_null"),
            range={
                name: _parse_bounds(bounds)
                for name, bounds in _parse_mapping(config, "range").items()
            },
            dedup_keys=_parse_string_list(config, "dedup_keys"),
            order_by=_parse_string_list(config, "order_by"),
            unique=_parse_string_list(config, "unique"),
            references={
                name: _parent(reference)
                for name, reference in _parse_mapping(config, "references").items()
            },
            change_cols=_parse_string_list(config, "change_cols"),
        )

    def selected(self) -> Column:
        """Return a non-null predicate that is true for rows passing the filters."""
        return all_of(expr(condition).eqNullSafe(True) for condition in self.filters)

    def in_range(self) -> Column:
        """Return a non-null predicate that is true for rows passing the range checks."""
        return all_of(
            ~outside(name, low, high) for name, (low, high) in self.range.items()
        )

    def valid(self) -> Column:
        """Return a non-null predicate that is true for rows passing the null and range checks."""
        return all_not_null(self.not_null) & self.in_range()

    def breaches(self) -> dict[str, Column]:
        """Map the name of each null and range check to a predicate that is true for rows violating it."""
        null_checks = {f"nulls.{name}": column(name).isNull() for name in self.not_null}
        return null_checks | {
            f"range.{name}": outside(name, low, high)
            for name, (low, high) in self.range.items()
        }


def get_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Cleanse and cast the rows, then return those that pass the filters and checks, without deduplicating."""
    return cast_columns(cleanse(df), rules.casts).where(
        rules.selected() & rules.valid()
    )


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Cleanse the rows and apply the rules."""
    valid_df = get_valid_rows(df, rules)
    return (
        keep_latest(valid_df, rules.dedup_keys, rules.order_by)
        if rules.dedup_keys
        else valid_df
    )


def apply_rules_with_metrics(
    df: DataFrame, rules: Rules
) -> tuple[DataFrame, Observation]:
    """Apply the rules as in `apply_rules`, observing `rows_read` and `rows_rejected` in the same pass.

    Spark double-counts metrics observed before a shuffle when it reruns a lost task. To avoid this, dropped
    rows pass through deduplication as two groups with nulled columns and are counted afterwards.
    """
    typed_df = cast_columns(cleanse(df), rules.casts)
    row_status = (
        when(~rules.selected(), "filtered")
        .when(~rules.valid(), "rejected")
        .otherwise("kept")
    )
    tagged_df = typed_df.withColumns({"_fate": row_status, "_copies": lit(1)})
    if rules.dedup_keys:
        masked_cols = [
            f"if(_fate = 'kept', {quoted(name)}, NULL) AS {quoted(name)}"
            for name in typed_df.columns
        ]
        keys = [*rules.dedup_keys, "_fate"]
        tagged_df = keep_latest(
            tagged_df.selectExpr(*masked_cols, "_fate"),
            keys,
            rules.order_by,
            {"_copies": count("*")},
        )
    metrics = Observation()
    observed_df = tagged_df.observe(
        metrics,
        expr("coalesce(sum(_copies), 0) AS rows_read"),
        expr("coalesce(sum(if(_fate = 'rejected', _copies, 0)), 0) AS rows_rejected"),
    )
    return observed_df.where("_fate = 'kept'").drop("_fate", "_copies"), metrics


def _parse_string_list(config: dict, key: str) -> tuple[str, ...]:
    value = config.get(key) or []
    values = [value] if isinstance(value, str) else value
    if not isinstance(values, list) or not all(
        isinstance(item, str) for item in values
    ):
        raise ValueError(f"'{key}' must be a list of strings")
    return tuple(dict.fromkeys(values))


def _parse_mapping(config: dict, key: str) -> dict:
    value = config.get(key) or {}
    if not isinstance(value, dict):
        raise ValueError(f"'{key}' must be an object")
    return value


def _parse_bounds(bounds: Any) -> tuple[Any, Any]:
    if not isinstance(bounds, list) or len(bounds) != 2:
        raise ValueError(f"a range must be [low, high], not {bounds!r}")
    return bounds[0], bounds[1]


def _parent(reference: Any) -> ForeignKeyReference:
    if not isinstance(reference, dict) or not all(
        isinstance(reference.get(key), str) for key in ForeignKeyReference._fields
    ):
        raise ValueError(
            f"a reference must name a table and a column, not {reference!r}"
        )
    return ForeignKeyReference(reference["table"], reference["column"])


def _parse_data_type(type_name: Any) -> DataType:
    try:
        return DataType.fromDDL(str(type_name))
    except PySparkException as error:
        raise ValueError(f"unknown type {type_name!r}") from error
