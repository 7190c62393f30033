"""Column name quoting, plus predicates and literals shared across operators."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it as one identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str | None) -> str:
    """Escape a string as a SQL literal. None becomes NULL."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def struct_sql(columns: Iterable[str]) -> str:
    """Build SQL for a struct that compares column by column, nulls first. `columns` may be empty."""
    return f"struct({', '.join(map(quoted, columns)) or 'true'})"


def column(name: str) -> Column:
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are no conditions."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def all_not_null(columns: Iterable[str]) -> Column:
    """True if none of the columns is null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def outside(name: str, lower_bound: float | str, upper_bound: float | str) -> Column:
    """True if the column is outside the inclusive bounds. False for nulls."""
    return coalesce(~column(name).between(lower_bound, upper_bound), lit(False))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in input order, or an empty string if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that is independent of the system and session time zones."""
    return expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")
