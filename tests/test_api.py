import io
import json
import random
import urllib.error
import urllib.request
from datetime import datetime
from itertools import count
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.types import StructType

from hearthlake.jobs.silver import PULL_AUDIT, load_endpoints
from hearthlake.sources import http_pages
from hearthlake.sources.http_pages import NO_RESPONSE, PageClient, http_get
from hearthlake.sources.live_api import LISTING_SCHEMA, LiveApi, fetch_listings
from hearthlake.sources.pulls import RESPONSE_SCHEMA, Pulls
from hearthlake.sources.registry import Endpoint
from tests.odd_rows import generate_edge_case_responses
from tests.support import to_multiset, physical_plan

# Dummy token for tests; not a real credential.
TOKEN = "test-token"
RUN_TIME = datetime(2025, 7, 1, 9)
HOMES_ENDPOINT = Endpoint(
    "homes", "/homes?pages=3", "silver.homes", ("id",), "id int, page int"
)


def parse_paginated_responses(responses):
    """Return a pull's successful pages as (page, attempt, items) tuples, and the failed page number or None."""
    pages = []
    for page in count(1):
        ok_attempts = sorted(
            (r["attempt"], r["body"])
            for r in responses
            if r["page_no"] == page and r["http_status"] == 200
        )
        parsed_attempts = [
            (attempt, parse_json_object(body))
            for attempt, body in ok_attempts
            if attempt in (1, 2, 3)
        ]
        attempt, envelope = next(
            ((n, payload) for n, payload in parsed_attempts if payload is not None),
            (None, None),
        )
        if envelope is None:
            return pages, page
        pages.append((page, attempt, envelope.get("items") or []))
        if not envelope.get("next"):
            return pages, None


def parse_json_object(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def make_fake_transport(broken_page=None):
    """Return a fake transport whose page count is the `pages` query parameter. Page n contains IDs n and n + 1."""

    def transport(url, headers, timeout):
        query = {
            name: int(values[0])
            for name, values in parse_qs(urlsplit(url).query).items()
        }
        page, num_pages = query["page"], query["pages"]
        if page == broken_page or page > num_pages:
            return 503, ""
        items = [{"id": page + offset, "page": page} for offset in (0, 1)]
        return 200, json.dumps({"items": items, "next": page < num_pages and "/more"})

    return transport


def test_pulls_match_sequential_pagination(frame, either_size):
    responses = generate_edge_case_responses(random.Random(2))
    expected_audit, expected_items = [], []
    for endpoint, pull_id in {(r["endpoint"], r["pull_id"]) for r in responses}:
        pages, failed_page = parse_paginated_responses(
            [r for r in responses if r["pull_id"] == pull_id]
        )
        items = (
            []
            if failed_page
            else [
                (page, n, item)
                for page, _, page_items in pages
                for n, item in enumerate(page_items)
            ]
        )
        status = "FAILED" if failed_page else "COMPLETE"
        retries = sum(attempt - 1 for _, attempt, _ in pages)
        expected_audit.append(
            (endpoint, pull_id, status, len(pages), retries, failed_page, len(items))
        )
        expected_items += [
            (item.get("tenant_id"), pull_id, page, n)
            for page, n, item in items
            if endpoint == "tenants"
        ]
    responses_df = frame(
        [tuple(response.values()) for response in responses], RESPONSE_SCHEMA
    )
    pulls = Pulls(responses_df, {"tenants": StructType.fromDDL("tenant_id bigint")})
    assert to_multiset(pulls.audit()) == to_multiset(expected_audit)
    assert expected_items and to_multiset(pulls.items("tenants")) == to_multiset(
        expected_items
    )
    assert "body" not in physical_plan(pulls.items("tenants")) + physical_plan(
        pulls.audit()
    )


def test_page_is_loaded_on_last_configured_attempt(lake):
    responses = [(503, "")] * 3 + [(200, '{"items": [{"id": 1}]}')]
    client = PageClient(
        TOKEN, attempts=5, first_wait=0, transport=lambda *_: responses.pop(0)
    )
    (result,) = load_endpoints(
        lake, LiveApi(lake, "https://api.example", client), [HOMES_ENDPOINT], RUN_TIME
    )
    assert (result.rows_written, result.pulls_failed) == (1, 0)


def test_client_retries_with_exponential_backoff_until_max_attempts(monkeypatch):
    delays, requests = [], []
    responses = iter(
        [(NO_RESPONSE, ""), (200, '{"next"'), (200, '{"next": "/2"}'), *[(500, "")] * 3]
    )
    monkeypatch.setattr(http_pages.time, "sleep", delays.append)

    def transport(*request):
        requests.append(request)
        return next(responses)

    client = PageClient(TOKEN, transport=transport)
    attempts = [
        (page, attempt, is_last)
        for page, attempt, _, _, is_last in client.fetch(
            "https://api.example/a", range(1, 9)
        )
    ]
    assert attempts == [
        (1, 1, False),
        (1, 2, False),
        (1, 3, False),
        (2, 1, False),
        (2, 2, False),
        (2, 3, True),
    ]
    assert delays == [1, 2, 1, 2]
    url, headers, timeout = requests[-1]
    assert (url, headers["Authorization"], timeout) == (
        "https://api.example/a?page=2&size=1000",
        f"Bearer {TOKEN}",
        30,
    )
    assert TOKEN not in repr(client)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (None, (200, "é")),
        (
            urllib.error.HTTPError("https://api.example", 429, "slow down", {}, None),
            (429, ""),
        ),
        (TimeoutError(), (NO_RESPONSE, "")),
    ],
)
def test_http_get_returns_status_on_success_error_and_timeout(
    monkeypatch, error, expected
):
    def urlopen(request, timeout):
        assert (request.unredirected_hdrs, timeout) == ({"Authorization": TOKEN}, 5)
        if error:
            raise error
        response = io.BytesIO("é".encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get("https://api.example", {"Authorization": TOKEN}, 5) == expected


def test_listings_of_unknown_length_are_fully_fetched_with_bounded_overfetch(frame):
    page_counts = {1: 1, 2: 2, 3: 37}
    listings_df = frame(
        [
            (n, "homes", f"https://api.example?pages={page_counts[n]}")
            for n in page_counts
        ],
        LISTING_SCHEMA,
    )
    client = PageClient(TOKEN, first_wait=0, transport=make_fake_transport())
    responses_df = fetch_listings(listings_df, client, connections=4, first_pages=2)
    successful_df = responses_df.where("http_status = 200").select("pull_id", "page_no")
    assert to_multiset(successful_df) == to_multiset(
        (n, page + 1)
        for n, num_pages in page_counts.items()
        for page in range(num_pages)
    )
    assert responses_df.where("http_status <> 200 AND attempt = 1").count() < 4


def test_api_outage_is_audited_and_leaves_table_unchanged(lake):
    def load(transport):
        api = LiveApi(
            lake,
            "https://api.example/",
            PageClient(TOKEN, first_wait=0, transport=transport),
            connections=2,
        )
        (result,) = load_endpoints(lake, api, [HOMES_ENDPOINT], RUN_TIME)
        return result.rows_read, result.rows_written, result.pulls_failed

    assert load(make_fake_transport()) == (6, 4, 0)
    assert load(make_fake_transport(broken_page=2)) == (0, 0, 1)
    assert to_multiset(
        lake.table(HOMES_ENDPOINT.target).select("id", "page")
    ) == to_multiset([(1, 1), (2, 2), (3, 3), (4, 3)])
    assert lake.table(PULL_AUDIT).select("status", "failed_page").collect() == [
        ("FAILED", 2)
    ]
