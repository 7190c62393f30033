"""The control table, with one row per configured load job."""

import json
from dataclasses import dataclass, fields

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthlake.operators.transform import Rules

CONTROL_SCHEMA = (
    "job_id string, source_type string, source_config string, target_layer string, target_table string,"
    " schema_json string, transform_rules string, dependencies array<string>, schedule_cron string, enabled int"
)

LAYERS = ("bronze", "silver", "gold")

# Sanity limit: control rows are maintained by hand and each one launches Spark jobs.
MAX_JOBS = 100_000


@dataclass(frozen=True)
class ControlRow:
    """Configuration for one load job. JSON fields are parsed lazily, so a malformed row fails only its own job.

    `source_config` specifies a `table`, `query` or `endpoint`. Optional keys are `database`,
    `schema` and `split_by` for warehouse sources, `format` and `multi_line` for files, `path` for
    endpoints, and `watermark_column`. `schedule_cron` is for the scheduler that triggers the runs.
    """

    job_id: str
    source_type: str
    source_config: str
    target_layer: str
    target_table: str
    schema_json: str | None
    transform_rules: str | None
    dependencies: list[str | None] | None
    enabled: int

    @property
    def is_enabled(self) -> bool:
        return self.enabled == 1

    @property
    def target(self) -> str:
        """The qualified target table name, always in `target_layer`. Any other schema becomes a table name prefix."""
        *catalog, prefix, table = (
            self.target_table.split(".")
            if "." in self.target_table
            else ("", self.target_table)
        )
        name = (
            table
            if prefix.lower() in ("", self.target_layer.lower())
            else f"{prefix}_{table}"
        )
        return ".".join([*catalog, self.target_layer, name]).lower()

    @property
    def upstream(self) -> tuple[str, ...]:
        """The distinct IDs of the jobs this job depends on."""
        return tuple(
            dict.fromkeys(
                job_id for job_id in self.dependencies or () if job_id is not None
            )
        )

    def settings(self) -> dict:
        """Parse `source_config`. Raises ValueError if it is malformed."""
        settings = json.loads(self.source_config)
        if not isinstance(settings, dict):
            raise ValueError("source_config must be a JSON object")
        return settings

    def setting(self, key: str) -> str | None:
        """Return a string from `source_config`, or None if the key has no string value or the config is malformed."""
        try:
            value = self.settings().get(key)
        except ValueError:
            return None
        return value if isinstance(value, str) else None

    def rules(self) -> Rules:
        """Parse `transform_rules`. Raises ValueError if it is malformed."""
        return Rules.parse(self.transform_rules)

    def require_loadable(self) -> None:
        """Raise ValueError if the target layer is unknown or the transform rules are invalid."""
        if self.target_layer not in LAYERS:
            raise ValueError(f"unknown layer {self.target_layer!r}")
        if (rules := self.rules()).change_cols and not rules.dedup_keys:
            raise ValueError(
                "change_cols needs dedup_keys to say whose history is kept"
            )

    def expected_schema(self) -> StructType | None:
        """Parse `schema_json`, or return None if it is not set. Raises ValueError if it is malformed."""
        if self.schema_json is None:
            return None
        try:
            return StructType.fromJson(json.loads(self.schema_json))
        except (AttributeError, KeyError, TypeError, PySparkException) as error:
            raise ValueError(f"schema_json is not a schema: {error}") from error


def collect_control_rows(control_df: DataFrame) -> list[ControlRow]:
    """Collect the control table rows to the driver, sorted by job ID."""
    rows = control_df.select(*[field.name for field in fields(ControlRow)]).take(
        MAX_JOBS + 1
    )
    if len(rows) > MAX_JOBS:
        raise ValueError(f"the control table has more than {MAX_JOBS} rows")
    return sorted((ControlRow(*row) for row in rows), key=lambda row: row.job_id)
