"""Strict casts from strings that return null on invalid input instead of failing the job.

Spark's built-in cast accepts '2024', '2024-1-5' and '12<tab>', and raises on values it cannot parse. These
casts require the canonical format; anything else becomes null, which a data quality rule can then count.
"""

from collections.abc import Mapping

from pyspark.sql.types import DataType, StringType

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Required string format for each type. Other types fall back to Spark's cast.
TYPE_PATTERNS = {
    "byte": _INTEGER_PATTERN,
    "short": _INTEGER_PATTERN,
    "integer": _INTEGER_PATTERN,
    "long": _INTEGER_PATTERN,
    "float": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "boolean": "true|false",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}[T ]{TIME_PATTERN}(\.[0-9]{{1,6}})?",
}


def strict_cast_sql(
    expr: str, data_type: DataType, patterns: Mapping[str, str] = TYPE_PATTERNS
) -> str:
    """Build SQL that casts a string to `data_type`, or to null if it is malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return expr
    pattern = patterns.get(data_type.typeName())
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    return (
        rf"if({expr} RLIKE r'\A(?:{pattern})\z', {cast_expr}, NULL)"
        if pattern
        else cast_expr
    )
