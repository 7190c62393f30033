"""Reading JSON text against a declared schema, so that one bad value spoils nothing else."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from hearthlake.functions.casts import (
    TIME_PATTERN,
    DATE_PATTERN,
    TYPE_PATTERNS,
    strict_cast_sql,
)
from hearthlake.functions.columns import quoted, sql_string

_FROM_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_misfit')"

# JSON has no timestamp type; the source services use a 'T' separator and second precision.
_JSON_TYPE_PATTERNS = {
    **TYPE_PATTERNS,
    "timestamp_ntz": f"{DATE_PATTERN}T{TIME_PATTERN}",
}


def parse_object_sql(expr: str, fields_ddl: str) -> str:
    """Build SQL that parses the declared fields, yielding null unless the input is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the input
    is parsed as the first element of an array, with a sentinel as the second.
    """
    pair = _from_json(
        f"""concat('[', {expr}, ',{{"_end":true}}]')""",
        f"array<struct<{fields_ddl}, _end: boolean>>",
    )
    return _let(
        "_pair", pair, "if(size(_pair) = 2 AND get(_pair, 1)._end, get(_pair, 0), NULL)"
    )


def parse_records_sql(expr: str, array_field: str, schema: StructType) -> str:
    """Build SQL that extracts an array of records from a JSON object. `record_fields_sql` applies the final casts."""
    return f"{parse_envelope_sql(expr, array_field, schema)}.{quoted(array_field)}"


def parse_envelope_sql(
    expr: str,
    array_field: str,
    schema: StructType,
    extra_fields: Mapping[str, str] | None = None,
) -> str:
    """Like `parse_object_sql`, for an object with records in `array_field` and `extra_fields` of the given types.

    The fast path parses the input once. On a type mismatch Spark discards more than the invalid value, so
    the fallback parses the records as strings and casts each field, nulling only the invalid values.
    """
    record_schema = StructType()
    for field in schema:
        record_schema.add(
            field.name,
            field.dataType if _is_native_json_type(field.dataType) else StringType(),
        )
    array_name, extra_fields = quoted(array_field), {
        quoted(name): dtype for name, dtype in (extra_fields or {}).items()
    }

    def build_ddl(element_type: str) -> str:
        return ", ".join(
            f"{name}: {dtype}"
            for name, dtype in {
                array_name: f"array<{element_type}>",
                **extra_fields,
            }.items()
        )

    def build_struct(envelope: str, records: str) -> str:
        fields = "".join(f", {envelope}.{name} AS {name}" for name in extra_fields)
        return (
            f"if({envelope} IS NULL, NULL, struct({records} AS {array_name}{fields}))"
        )

    wrapped = f"""concat('{{"pair":[', {expr}, ',{{"_end":true}}]}}')"""
    parsed = _from_json(
        wrapped,
        f"pair array<struct<{build_ddl(_to_ddl(record_schema))}, _end: boolean>>, _misfit string",
    )
    fast_path = build_struct("get(_whole.pair, 0)", f"get(_whole.pair, 0).{array_name}")
    fallback = build_struct(
        "_raw",
        f"transform(_raw.{array_name}, _item -> {cast_value_sql('_item', record_schema)})",
    )
    is_valid = (
        "_whole._misfit IS NULL AND size(_whole.pair) = 2 AND get(_whole.pair, 1)._end"
    )
    return _let(
        "_whole",
        parsed,
        f"if({is_valid}, {fast_path}, {_let('_raw', parse_object_sql(expr, build_ddl('string')), fallback)})",
    )


def record_fields_sql(record: str, schema: StructType) -> list[str]:
    """Build select expressions for a `parse_records_sql` element, casting the types that JSON encodes as strings."""
    field_exprs = [(f"{record}.{quoted(field.name)}", field) for field in schema]
    return [
        f"{expr if _is_native_json_type(field.dataType) else cast_value_sql(expr, field.dataType)} AS {quoted(field.name)}"
        for expr, field in field_exprs
    ]


def cast_value_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts a JSON value read as a string to its declared type, or to null if it is invalid."""
    lambda_var = f"_inner_{depth}"
    if isinstance(data_type, ArrayType):
        element = cast_value_sql(lambda_var, data_type.elementType, depth + 1)
        return (
            f"transform({_from_json(expr, 'array<string>')}, {lambda_var} -> {element})"
        )
    if isinstance(data_type, StructType):
        raw_struct = _from_json(
            expr, ", ".join(f"{quoted(name)} string" for name in data_type.names)
        )
        fields = ", ".join(
            f"{sql_string(field.name)}, {cast_value_sql(f'{lambda_var}.{quoted(field.name)}', field.dataType, depth + 1)}"
            for field in data_type
        )
        return f"if(startswith({expr}, '{{'), {_let(lambda_var, raw_struct, f'named_struct({fields})')}, NULL)"
    return strict_cast_sql(expr, data_type, _JSON_TYPE_PATTERNS)


def _from_json(expr: str, schema: str) -> str:
    return f"from_json({expr}, {sql_string(schema)}, {_FROM_JSON_OPTIONS})"


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`. Without the binding, Spark reparses the JSON for every reference."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_native_json_type(data_type: DataType) -> bool:
    """Return whether the type has a native JSON representation."""
    if isinstance(data_type, StructType):
        return all(_is_native_json_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_native_json_type(data_type.elementType)
    return isinstance(data_type, (StringType, BooleanType, IntegralType, DoubleType))


def _to_ddl(data_type: DataType) -> str:
    """Render a type as DDL. Unlike `simpleString`, this quotes field names such as `first-name`."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(field.name)}: {_to_ddl(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()
