"""Run a directory of SQL validation scripts against a release.

Each script is a single SELECT over the release tables that returns one row per defect. Scripts can
call the library's SQL functions. A script with a `${column}` placeholder runs once per column.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from hearthlake.functions.columns import quoted
from hearthlake.functions.sql import register_sql_functions
from hearthlake.operators.joins import even_join
from hearthlake.reconciliation.reports import store_report
from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.frames import local_frame, run_sql_with_tables, union_all
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.tasks import format_error, map_concurrently
from hearthlake.tables.lakehouse import Lakehouse

SCRIPT_DEFECTS = "audit.script_defects"
SCRIPT_RESULTS = "audit.script_results"

# Batching scripts into one Spark job amortises start-up cost and reuses identical shuffles.
SCRIPTS_PER_JOB = 8

_DEFECTS_SCHEMA = "script string, defect string"


def read_scripts(
    spark: SparkSession, directory: str, columns: Sequence[str] = ()
) -> dict[str, str]:
    """The `.sql` files below a folder, named by their path within it, such as `keys/repeated`."""
    fs = FileSystem(spark, directory)
    root = fs.qualified(directory)
    scripts = {}
    for path in fs.files_under(root):
        if not path.endswith(".sql"):
            continue
        name = path[len(root) + 1 : -len(".sql")]
        query = fs.read_text(path)
        if "${column}" in query:
            scripts |= {
                f"{name}[{column}]": query.replace("${column}", quoted(column))
                for column in columns
            }
        else:
            scripts[name] = query
    return scripts


def build_release_tables(
    source: DataFrame, target: DataFrame, released_on: date
) -> dict[str, DataFrame]:
    """Return the tables available to validation scripts: `source`, `target` and the single-row `release`."""
    release_df = local_frame(source.sparkSession, [(released_on,)], "released_on date")
    return {"source": source, "target": target, "release": release_df}


def run_scripts(
    lake: Lakehouse,
    scripts: Mapping[str, str],
    tables: Mapping[str, DataFrame],
    release_id: str,
) -> DataFrame:
    """Run all scripts and return one row per script: PASSED, FAILED with a defect count, or ERROR.

    Defects are written as JSON to `audit.script_defects` and the returned rows to `audit.script_results`,
    both under the release ID. A script error is reported without stopping the other scripts.
    """
    spark = lake.spark
    register_sql_functions(spark)
    errors: dict[str, str] = {}

    def query_defects(name: str) -> DataFrame:
        output_df = run_sql_with_tables(spark, scripts[name], tables)
        defect_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        return output_df.select(lit(name).alias("script"), defect_json.alias("defect"))

    def run_batch(names: Sequence[str]) -> list[DataFrame]:
        try:
            return [materialize(union_all(map(query_defects, names)), "script-defects")]
        except Exception as error:
            if len(names) > 1:
                return [df for name in names for df in run_batch([name])]
            errors[names[0]] = format_error(error)
            return []

    defect_dfs = [
        df
        for batch_dfs in map_concurrently(
            spark, run_batch, batched(scripts, SCRIPTS_PER_JOB)
        )
        for df in batch_dfs
    ]
    defects_df = union_all(defect_dfs or [local_frame(spark, [], _DEFECTS_SCHEMA)])
    counts_df = (
        store_report(lake, SCRIPT_DEFECTS, defects_df, release_id, "release_id")
        .groupBy("script")
        .count()
    )
    scripts_df = local_frame(
        spark,
        [(name, errors.get(name)) for name in scripts],
        "script string, message string",
    )
    results_df = even_join(scripts_df.coalesce(1), counts_df, ["script"]).selectExpr(
        "script",
        "CASE WHEN message IS NOT NULL THEN 'ERROR' WHEN count > 0 THEN 'FAILED' ELSE 'PASSED' END AS status",
        "if(message IS NULL, coalesce(count, 0), NULL) AS defects",
        "message",
    )
    return store_report(lake, SCRIPT_RESULTS, results_df, release_id, "release_id")
