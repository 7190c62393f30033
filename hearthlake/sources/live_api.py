"""Distributed fetching of a live paginated API on the executors."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlake.operators.joins import even_join
from hearthlake.runtime.frames import local_frame, union_all
from hearthlake.runtime.scratch import materialize
from hearthlake.sources import http_pages
from hearthlake.sources.http_pages import PageClient
from hearthlake.sources.pulls import RESPONSE_SCHEMA
from hearthlake.sources.registry import Endpoint
from hearthlake.tables.lakehouse import Lakehouse

cloudpickle.register_pickle_by_value(http_pages)

LISTING_SCHEMA = "pull_id bigint, endpoint string, url string"

# A response body can be a few hundred kilobytes, so keep Arrow batches small.
RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class LiveApi:
    """An API source that fetches one listing per endpoint on every call and stores the raw responses in `table`."""

    lake: Lakehouse
    base_url: str
    client: PageClient
    connections: int = 8
    table: str = "bronze.api_pages"

    @property
    def attempts(self) -> int:
        return self.client.attempts

    def responses(self, endpoints: Sequence[Endpoint]) -> DataFrame:
        base_pull_id = time.time_ns() // 1000
        listings = [
            (base_pull_id + i, e.name, self.base_url.rstrip("/") + e.path)
            for i, e in enumerate(endpoints)
        ]
        responses_df = fetch_listings(
            local_frame(self.lake.spark, listings, LISTING_SCHEMA),
            self.client,
            self.connections,
        )
        partition_filter = {"endpoint": [endpoint.name for endpoint in endpoints]}
        self.lake.append(
            self.table, responses_df, ["endpoint"], replacing=partition_filter
        )
        return self.lake.table(self.table, partition_filter)


def fetch_listings(
    listings_df: DataFrame,
    client: PageClient,
    connections: int = 8,
    first_pages: int = 16,
) -> DataFrame:
    """Fetch every page of every listing, with at most `connections` concurrent requests.

    Page counts are not known in advance, so pages are fetched in ranges, each four times the size of
    the previous one, until all listings are finished. Once fewer listings than connections remain, each
    listing's range is split across several tasks. Tasks stop at the end of a listing, so each requests
    at most one extra page. Every range is materialized to shared storage, so losing an executor only
    requires refetching that executor's pages.
    """
    response_dfs: list[DataFrame] = []
    pages = range(1, 1 + first_pages)
    tasks_per_listing = 1
    while True:
        responses_df = _fetch_page_range(
            listings_df, client, pages, tasks_per_listing, connections
        )
        response_dfs.append(materialize(responses_df, "api-responses"))

        finished_df = (
            response_dfs[-1].where("ends").select("endpoint", "pull_id").distinct()
        )
        pending_df = even_join(
            listings_df, finished_df, ["endpoint", "pull_id"], "anti"
        )
        pending_metrics = Observation()
        listings_df = materialize(
            pending_df.observe(pending_metrics, count("*").alias("listings")),
            "api-listings",
        )
        if not pending_metrics.get["listings"]:
            return union_all(response_dfs).drop("ends")
        pages = range(pages.stop, pages.stop + 4 * len(pages))
        tasks_per_listing = max(connections // pending_metrics.get["listings"], 1)


def fetch_pages(
    requests_df: DataFrame, client_factory: Callable[[dict], PageClient]
) -> DataFrame:
    """Fetch pages `first_page` to `last_page` from each row's `url`, stopping early at a response flagged `ends`.

    `client_factory` receives the full row, so each listing can use its own token or transport.
    """
    schema = StructType.fromDDL(f"{RESPONSE_SCHEMA}, ends boolean")
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            dict(zip(arrow_schema.names, (row["pull_id"], row["endpoint"], *response)))
            for batch in batches
            for row in batch.to_pylist()
            for response in client_factory(row).fetch(
                row["url"], range(row["first_page"], row["last_page"] + 1)
            )
        )
        for response_batch in batched(responses, RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(response_batch), arrow_schema)

    return requests_df.mapInArrow(fetch_partition, schema)


def _fetch_page_range(
    listings_df: DataFrame,
    client: PageClient,
    pages: range,
    tasks_per_listing: int,
    connections: int,
) -> DataFrame:
    pages_per_task = math.ceil(len(pages) / tasks_per_listing)
    start_pages_df = listings_df.selectExpr(
        "*",
        f"explode(sequence({pages[0]}, {pages[-1]}, {pages_per_task})) AS first_page",
    )
    requests_df = start_pages_df.selectExpr(
        "*", f"least(first_page + {pages_per_task - 1}, {pages[-1]}) AS last_page"
    )
    return fetch_pages(
        requests_df.repartition(connections).sortWithinPartitions(
            "pull_id", "first_page"
        ),
        lambda _: client,
    )
