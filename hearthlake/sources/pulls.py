"""Parsing of raw API responses into typed items.

A pull is one paginated listing of an endpoint, read from page 1 until a page has no `next`. Each
page uses its first successful attempt, meaning status 200 and a valid JSON object. If any of these
pages has no successful attempt, the pull is FAILED and all its items are discarded, because
downstream consumers would interpret a partial listing as deletions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from hearthlake.functions.columns import sql_string
from hearthlake.functions.json import (
    parse_envelope_sql,
    parse_object_sql,
    record_fields_sql,
)
from hearthlake.operators.joins import even_join, lookup_join
from hearthlake.runtime.frames import union_all
from hearthlake.runtime.scratch import materialize, materialize_if_large
from hearthlake.sources.files import LandingZone
from hearthlake.sources.http_pages import PageClient
from hearthlake.sources.registry import Endpoint

RESPONSE_SCHEMA = "pull_id bigint, endpoint string, page_no int, attempt int, http_status int, body string"

COMPLETE = "COMPLETE"
FAILED = "FAILED"

# Ordering columns for items. Pull IDs increase over time, so the highest value is the latest.
ITEM_ORDER = ("_pull_id", "_page_no", "_position")

# JSON values of `next` that indicate the last page.
_EMPTY_NEXT_VALUES = ("null", "false", '""', "[]", "{}")
_NEXT_FIELD = {"next": "variant"}
_PULL_KEYS = ["endpoint", "pull_id"]


class Api(Protocol):
    """Interface for a paginated API, live or recorded."""

    # Maximum attempts per page before the pull fails.
    attempts: int

    def responses(self, endpoints: Sequence[Endpoint]) -> DataFrame:
        """Return the endpoints' raw responses, with one `RESPONSE_SCHEMA` row per pull, page and attempt."""


@dataclass(frozen=True)
class RecordedApi:
    """An API source that replays previously fetched responses from a landing zone dataset."""

    landing: LandingZone
    dataset: str = "api_pages"
    attempts: int = PageClient.attempts

    def responses(self, endpoints: Sequence[Endpoint]) -> DataFrame:
        return self.landing.read(self.dataset).where(
            col("endpoint").isin([e.name for e in endpoints])
        )


class Pulls:
    """Pulls parsed from a DataFrame of responses, with typed items for the endpoints in `schemas`.

    Each body is parsed once, map-side, into a materialized table of envelopes and typed items. Pull
    status and metrics are aggregated from that table's narrow columns, so response bodies are never
    shuffled and a large pull is not concentrated in a single task.
    """

    def __init__(
        self,
        responses: DataFrame,
        schemas: Mapping[str, StructType] | None = None,
        attempts: int = PageClient.attempts,
    ):
        self._schemas = dict(schemas or {})
        self._parsed = materialize(
            _parsed(responses, self._schemas, attempts), "api-answers"
        )
        materialize_fn = materialize if len(self._schemas) > 1 else materialize_if_large
        self._pages = materialize_fn(
            _get_reachable_pages(_get_page_responses(self._parsed)), "api-pages"
        )

    @classmethod
    def of(cls, api: Api, endpoints: Sequence[Endpoint]) -> "Pulls":
        schemas = {
            endpoint.name: StructType.fromDDL(endpoint.schema) for endpoint in endpoints
        }
        return cls(api.responses(endpoints), schemas, api.attempts)

    def audit(self) -> DataFrame:
        """Return one row per pull with its status, pages read, retry count, failed page and item count."""
        return self._pages.groupBy(*_PULL_KEYS).agg(
            expr(f"if(bool_and(complete), '{COMPLETE}', '{FAILED}') AS status"),
            expr("count(attempt) AS pages_read"),
            expr("coalesce(sum(attempt - 1), 0) AS retries"),
            expr("max(if(complete, NULL, end_page)) AS failed_page"),
            expr("coalesce(sum(if(complete, items, 0)), 0) AS items"),
        )

    def items(self, endpoint: str) -> DataFrame:
        """Return the items from an endpoint's complete pulls, including duplicates, with the `ITEM_ORDER` columns."""
        endpoint_filter = f"endpoint = {sql_string(endpoint)}"
        join_keys = ["pull_id", "page_no", "attempt"]
        complete_pages_df = self._pages.where(
            f"{endpoint_filter} AND complete"
        ).selectExpr(*join_keys)
        explode_expr = f"posexplode(items_{list(self._schemas).index(endpoint)}) AS (_position, _item)"
        return (
            even_join(
                self._parsed.where(endpoint_filter),
                complete_pages_df,
                join_keys,
                "semi",
            )
            .selectExpr("pull_id AS _pull_id", "page_no AS _page_no", explode_expr)
            .selectExpr(
                *record_fields_sql("_item", self._schemas[endpoint]), *ITEM_ORDER
            )
        )


def _parsed(
    responses: DataFrame, schemas: Mapping[str, StructType], attempts: int
) -> DataFrame:
    """Parse each response into an `answer` struct (null if unsuccessful) and its endpoint's `items_<n>` column."""
    body_expr = (
        f"if(http_status = 200 AND attempt BETWEEN 1 AND {attempts}, body, NULL)"
    )
    is_last_expr = f"coalesce(to_json(envelope.next) IN ({', '.join(map(sql_string, _EMPTY_NEXT_VALUES))}), true)"
    summary_expr = f"struct(attempt, {is_last_expr} AS is_last, coalesce(array_size(envelope.items), 0) AS items)"

    def parse_envelopes(
        df: DataFrame, envelope_expr: str, *extra_exprs: str
    ) -> DataFrame:
        envelopes_df = df.selectExpr(
            *_PULL_KEYS, "page_no", "attempt", f"{envelope_expr} AS envelope"
        )
        return envelopes_df.selectExpr(
            *_PULL_KEYS,
            "page_no",
            "attempt",
            f"if(envelope IS NULL, NULL, {summary_expr}) AS answer",
            *extra_exprs,
        )

    endpoint_col = col("endpoint")
    typed_dfs = [
        parse_envelopes(
            responses.where(endpoint_col == name),
            parse_envelope_sql(body_expr, "items", schema, _NEXT_FIELD),
            f"envelope.items AS items_{n}",
        )
        for n, (name, schema) in enumerate(schemas.items())
    ]
    untyped_df = parse_envelopes(
        responses.where(~endpoint_col.isin(*schemas)),
        parse_object_sql(body_expr, "items: array<string>, next: variant"),
    )
    return union_all([*typed_dfs, untyped_df], fill_missing=True)


def _get_reachable_pages(pages_df: DataFrame) -> DataFrame:
    """Return each pull's pages up to and including the first that has no `next` or no successful response."""
    end_pages_df = (
        pages_df.where("attempt IS NULL OR is_last")
        .groupBy(*_PULL_KEYS)
        .agg(
            expr("min(page_no) AS end_page"),
            expr("min(if(is_last, page_no, NULL)) AS last_page"),
        )
        .selectExpr(*_PULL_KEYS, "end_page", "end_page <=> last_page AS complete")
    )
    return lookup_join(
        pages_df, end_pages_df, _PULL_KEYS, "inner", where=expr("page_no <= end_page")
    )


def _get_page_responses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per page with its first successful `attempt`, or null if there is none.

    Rows are also generated for page 1 and the page after each observed page, so gaps appear as failed pages.
    """
    return (
        parsed_df.selectExpr(
            *_PULL_KEYS,
            "stack(3, page_no, answer, try_add(page_no, 1), NULL, 1, NULL) AS (page_no, answer)",
        )
        .where("page_no >= 1")
        .groupBy(*_PULL_KEYS, "page_no")
        .agg(F.min("answer").alias("answer"))
        .select(*_PULL_KEYS, "page_no", "answer.*")
    )
