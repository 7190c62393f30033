"""Detect schema drift by comparing a table's actual and expected schemas."""

from typing import NamedTuple

from pyspark.sql.types import DataType, StructType

MISSING = "MISSING"
EXTRA = "EXTRA"
TYPE_MISMATCH = "TYPE_MISMATCH"


class ColumnDrift(NamedTuple):
    """A column that is MISSING, EXTRA or has a TYPE_MISMATCH. The type is None for a schema that lacks the column."""

    column_name: str
    issue: str
    expected_type: str | None
    actual_type: str | None


def detect_schema_drift(actual: StructType, expected: StructType) -> list[ColumnDrift]:
    """Return the columns that differ between the schemas, ignoring name case, column order and nullability."""
    actual_types = _get_column_types(actual)
    expected_types = _get_column_types(expected)
    return [
        ColumnDrift(
            name,
            _classify_drift(expected_types.get(name), actual_types.get(name)),
            expected_types.get(name),
            actual_types.get(name),
        )
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise ValueError if an expected column is missing or has a different type. Extra columns are allowed."""
    errors = [
        f"{drift.column_name} should be {drift.expected_type} but is {drift.actual_type or 'absent'}"
        for drift in detect_schema_drift(actual, expected)
        if drift.issue != EXTRA
    ]
    if errors:
        raise ValueError("the schema has drifted: " + "; ".join(errors))


def _classify_drift(expected_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return MISSING
    return EXTRA if expected_type is None else TYPE_MISMATCH


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): _spelling(field.dataType) for field in schema}


def _spelling(data_type: DataType) -> str:
    """Return the type's name in a JSON schema, or its `simpleString` form for nested types."""
    json_value = data_type.jsonValue()
    return json_value if isinstance(json_value, str) else data_type.simpleString()
