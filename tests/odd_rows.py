"""Generate small extracts of edge-case data with the same schemas as the real extracts.

All values defined here, including the malformed JSON, are synthetic test data.
"""

import json
import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The non-nullable column of each table, if it has one.
NON_NULL_KEYS = {
    "property_details": "property_id",
    "contractor_info": "contractor_id",
    "tenancy_records": None,
    "repair_history": "repair_id",
    "compliance_records": "certificate_id",
    "financial_transactions": "transaction_id",
    "tenant_change_requests": "landing_date",
    "document_uploads": "landing_date",
    "property_updates": "landing_date",
    "events": "event_id",
    "patient_dumps": "side",
    "patient_next_release": None,
}
MASTER_TABLES = ("property_details", "contractor_info")

IDS = [1, 1, 2, 3, 4, 5, -1, 2**40, 2**63 - 1]
TEXT_IDS = ["k1", " k1", "K1", "k2 ", "k2\t", "", " ", *(f"k{n}" for n in range(15))]
TEXTS = [
    *(
        "",
        " ",
        "  a ",
        "a",
        "A",
        "\ta",
        "é",
        "\N{GRINNING FACE}",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "\N{NO-BREAK SPACE}",
    ),
    *(
        'q"r,s',
        "x\ny",
        "x\r\ny",
        "b\\",
        '\\"',
        '""',
        "'",
        "null",
        "a|b",
        "#c",
        "007",
        "7",
    ),
    *("a/b", "50%", "a=b", "a:b", "a+b", "[x]", "{y,z}", "*", "..", "_u"),
]
TEXT_DATES = [
    "2024-02-29",
    "2023-02-29",
    " 2024-01-05 ",
    "2024-1-5",
    "2024-01-05\n",
    "1582-10-10",
    "9999-12-31",
]
DAYS = [
    date(2025, *day)
    for day in (
        (4, 30),
        (5, 1),
        (5, 31),
        (6, 1),
        (6, 24),
        (6, 30),
        (7, 1),
        (7, 31),
        (8, 1),
    )
]
TIMESTAMPS = [
    *(datetime(2025, 6, 1, 0, minute) for minute in (0, 20, 40)),
    *(
        datetime(2025, 3, 30, 1, 30),
        datetime(2025, 5, 31, 23, 59, 59, 999999),
        datetime(2025, 6, 28, 5, 0, 0, 120),
    ),
]
NUMBERS = [0, 1, -1, 20, 21, 100_000, 200_000, 2_000_001]
VALUES_BY_COLUMN = {
    "side": ["source", "target"] * 9 + ["Source"],
    "patient_id": range(70),
    "start_date": TEXT_DATES,
    "end_date": TEXT_DATES,
    "size_bytes": ["+5", "-0", "9223372036854775808", "1.0", " 12 ", "12\t", "700"],
    "details": [
        *(
            "{}",
            "[]",
            "null",
            " ",
            '{"changes":[]}',
            '{"changes":null} x',
            '\t{"channel":" a "}\n',
            '{"channel":"a',
        ),
        *(
            '{"changes":[null,{}],"urgent":null}',
            '{"changes":[{"field":"f","old":"\\u00e9"}],"urgent":true}',
        ),
    ],
}

_API_TIMESTAMPS = [
    f"2025-{day}T09:00:00" for day in ("05-15", "06-15", "07-01", "07-02", "02-30")
] + ["soon", "2025-06-15"]
ITEM_FIELDS = {
    "tenants": {
        "tenant_id": IDS,
        "full_name": TEXTS,
        "email": TEXTS,
        "age": [0, 40, 120, 121, -1, 2**40, "x"],
        "household": [
            {"adults": 1, "children": 2},
            {},
            {"adults": "x", "children": 1},
            7,
        ],
        "support_needs": [[], ["a", None], ["b", "a"], "a"],
    },
    "occupancy": {
        "property_id": IDS,
        "as_of_date": TEXT_DATES,
        "region": TEXTS,
        "occupied_units": [0, 1, 5, 2**31 - 1, "x"],
        "available_units": [0, 2, 2**31 - 1],
    },
    "maintenance_requests": {
        "request_id": range(40),
        **dict.fromkeys(["property_id", "contractor_id"], IDS),
        **dict.fromkeys(["category", "priority"], TEXTS),
        **dict.fromkeys(["raised_at", "due_date", "completed_at"], _API_TIMESTAMPS),
    },
    "contractor_status": {
        "contractor_id": IDS,
        "status": TEXTS,
        "crews": [1, "x"],
        "rating": [4, 4.5, "good"],
    },
    "unheard_of": {"nested": [{"items": [1], "next": "/page"}]},
}


def write_edge_case_extracts(source_dir: Path, output_dir: Path) -> Path:
    rng = random.Random(1)
    for table, non_null_key in NON_NULL_KEYS.items():
        source_table = pq.read_table(source_dir / f"{table}.parquet")
        candidates = {
            field.name: _get_candidate_values(field, source_table)
            for field in source_table.schema
        }
        for name in candidates.keys() - {non_null_key}:
            candidates[name] = candidates[name] * 6 + [None] * len(candidates[name])
        rows = [
            {name: rng.choice(values) for name, values in candidates.items()}
            for _ in range(150)
        ]
        rows = (
            list({row[non_null_key]: row for row in rows}.values())
            if table in MASTER_TABLES
            else rows + rows[:20]
        )
        _write(source_dir, output_dir, table, rows)
    _write(source_dir, output_dir, "api_pages", generate_edge_case_responses(rng))
    _write(source_dir, output_dir, "job_runs", _generate_edge_case_runs(rng))
    shutil.copyfile(
        source_dir / "etl_config.parquet", output_dir / "etl_config.parquet"
    )
    return output_dir


def write_empty_extracts(source_dir: Path, output_dir: Path) -> Path:
    for table in (*NON_NULL_KEYS, "api_pages", "job_runs"):
        _write(source_dir, output_dir, table, [])
    shutil.copyfile(
        source_dir / "etl_config.parquet", output_dir / "etl_config.parquet"
    )
    return output_dir


def generate_edge_case_responses(rng: random.Random, num_pulls: int = 60) -> list[dict]:
    """Generate API pulls with missing or stale pages, out-of-range pages and attempts, HTTP errors and invalid bodies."""
    responses = []
    for pull_id in range(num_pulls):
        endpoint = rng.choice(list(ITEM_FIELDS))
        num_pages = rng.randint(1, 4)
        pages = range(
            rng.choice([1, 1, 1, 1, 0, 2]), num_pages + rng.choice([1, 1, 2, 3])
        )
        for page_no in (page for page in pages if rng.random() > 0.05):
            for attempt in range(rng.choice([1, 1, 0, 2]), rng.randint(3, 5)):
                body = _generate_page_body(
                    rng, endpoint, is_last=page_no >= num_pages and rng.random() < 0.9
                )
                invalid_bodies = [
                    body[:-1],
                    body[: len(body) // 2],
                    f"{body}x",
                    f"[{body}]",
                    "",
                    "null",
                    "<html>",
                ]
                status, body = rng.choices(
                    [(200, body), (200, rng.choice(invalid_bodies)), (500, body)],
                    [4, 1, 1],
                )[0]
                request_key = {
                    "pull_id": pull_id,
                    "endpoint": endpoint,
                    "page_no": page_no,
                    "attempt": attempt,
                }
                responses.append({**request_key, "http_status": status, "body": body})
    rng.shuffle(responses)
    return responses


def _generate_edge_case_runs(rng: random.Random) -> list[dict]:
    candidates = {
        "job_key": [1] * 20 + list(range(2, 12)),
        "status": ["SUCCEEDED"] * 6
        + ["FAILED", "FAILED", "succeeded", " FAILED", None],
        **dict.fromkeys(["started_at", "ended_at"], [*TIMESTAMPS, None]),
        "rows_written": [0, 5, 10, 10, 20, 21, -3, 2**63 - 1, None],
    }
    runs = [
        {
            "run_id": n,
            **{name: rng.choice(values) for name, values in candidates.items()},
        }
        for n in range(400)
    ]
    return runs + runs[:30]


def _generate_page_body(rng: random.Random, endpoint: str, is_last: bool) -> str:
    def sample_fields(candidates: dict) -> dict:
        return {
            name: rng.choice([*values, None])
            for name, values in candidates.items()
            if rng.random() > 0.1
        }

    items = [sample_fields(ITEM_FIELDS[endpoint]) for _ in range(rng.randrange(9))]
    next_link = (
        sample_fields({"next": [False, ""]})
        if is_last
        else {"next": rng.choice(["/page", "false", "null", " "])}
    )
    return json.dumps(
        sample_fields({"items": [items] * 9}) | next_link, indent=rng.choice([None, 1])
    )


def _get_candidate_values(field: pa.Field, source_table: pa.Table) -> list:
    if field.name in VALUES_BY_COLUMN:
        return list(VALUES_BY_COLUMN[field.name])
    if field.name.endswith("_id"):
        primary_key_ids = (
            range(100, 130)
            if field.name == source_table.column_names[0] != "property_id"
            else ()
        )
        return TEXT_IDS if field.type == pa.string() else [*IDS, *primary_key_ids]
    if field.type == pa.string():
        return TEXTS + source_table[field.name].to_pylist()[: len(TEXTS)]
    if field.type == pa.date32():
        return [*DAYS, date(1900, 1, 1), date(9999, 12, 31)]
    return TIMESTAMPS if pa.types.is_timestamp(field.type) else NUMBERS


def _write(source_dir: Path, output_dir: Path, table: str, rows: list[dict]) -> None:
    schema = pq.read_schema(source_dir / f"{table}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet")
