"""Schema evolution that adds columns and widens types without losing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType

from hearthlake.functions.columns import column

# In each chain, a type losslessly represents those before it, and Spark can read existing files as the wider type.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, with existing columns first. Raise ValueError if a column's types are incompatible."""
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        types[field.name] = _widen_type(
            field.name, types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    ).toNullable()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    if [(field.name, field.dataType.simpleString()) for field in schema] == df.dtypes:
        return df
    input_cols = set(df.columns)
    exprs = {
        name: column(name) if name in input_cols else lit(None) for name in schema.names
    }
    return df.select(
        *[exprs[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def _widen_type(name: str, existing: DataType, incoming: DataType) -> DataType:
    old_type = existing.simpleString()
    new_type = incoming.simpleString()
    if old_type == new_type:
        return existing
    for chain in _TYPE_WIDENING_CHAINS:
        if old_type in chain and new_type in chain:
            return (
                incoming if chain.index(new_type) > chain.index(old_type) else existing
            )
    raise ValueError(
        f"column {name} is stored as {old_type} and cannot take {new_type}"
    )
