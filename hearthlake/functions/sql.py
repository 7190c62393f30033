"""Library expressions exposed as named SQL functions for business rules and validation scripts."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.text import normalised_sql

_DEFINITIONS = {
    "normalise_code": f"(code STRING) RETURNS STRING RETURN {normalised_sql('code')}",
    "iso_date": f"(text STRING) RETURNS DATE RETURN {strict_cast_sql('text', DateType())}",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register `normalise_code(text)` and `iso_date(text)` as session-scoped SQL functions. Spark inlines both."""
    for name, definition in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
