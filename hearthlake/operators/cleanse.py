"""Standard cleansing and configured casts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StringType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.columns import column, quoted
from hearthlake.functions.text import trimmed_sql


def cleanse(rows: DataFrame) -> DataFrame:
    """Trim every string column and convert empty strings to null, in a single projection."""
    return rows.selectExpr(
        *[
            (
                f"{trimmed_sql(quoted(field.name))} AS {quoted(field.name)}"
                if isinstance(field.dataType, StringType)
                else quoted(field.name)
            )
            for field in rows.schema
        ]
    )


def cast_columns(rows: DataFrame, casts: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types, preserving column order. Values that cannot be cast become null."""
    string_columns = {
        field.name.lower()
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    }

    def cast_column(name: str, data_type: DataType) -> Column:
        if name.lower() in string_columns:
            return expr(strict_cast_sql(quoted(name), data_type))
        return column(name).try_cast(data_type)

    return (
        rows.withColumns(
            {name: cast_column(name, data_type) for name, data_type in casts.items()}
        )
        if casts
        else rows
    )
