"""Test every Gold dataset and dashboard against hand-calculated results for three sample properties."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from hearthlake.plans import dashboards, gold
from tests.support import to_multiset

NOW = datetime(2025, 7, 1, 9)
TODAY = NOW.date()
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
END_OF_JUNE = date(2025, 6, 30)
END_OF_JULY = date(2025, 7, 31)
EARLY = datetime(2025, 6, 1)
LATE = datetime(2025, 6, 2)

SILVER = {
    "property_details": (
        "property_id int, region string, status string",
        [(1, "N", "LET"), (2, "S", "LET"), (3, None, "VOID")],
    ),
    # For property 1, tenancy 11 has the latest updated_at and tenancy 10 has the latest effective_date.
    "tenancy_records": (
        "tenancy_id int, property_id int, tenant_id int, status string, effective_date date, updated_at timestamp_ntz",
        [
            (10, 1, 7, "ENDED", JUNE, EARLY),
            (11, 1, 8, "ACTIVE", MAY, LATE),
            (12, 2, 8, "ACTIVE", MAY, EARLY),
        ],
    ),
    "repair_history": (
        "property_id int, category string, repair_date date, cost_pence int",
        [
            (1, "ROOF", MAY, 100),
            (1, "ROOF", JUNE, 20),
            (1, "ROOF", END_OF_JUNE, 3),
            (2, "DOOR", None, 50),
        ],
    ),
    "compliance_records": (
        "certificate_id int, property_id int, certificate_type string, expiry_date date",
        [
            (20, 1, "GAS", END_OF_JUNE),
            (21, 1, "GAS", END_OF_JULY),
            (22, 2, "GAS", END_OF_JUNE),
            (23, 9, "GAS", None),
        ],
    ),
    "occupancy_api": (
        "property_id int, as_of_date date, region string, occupied_units int, available_units int",
        [(1, JUNE, "N", 5, 4), (1, END_OF_JUNE, "N", 1, 4), (3, MAY, "E", 0, 0)],
    ),
    "maintenance_requests_api": (
        "request_id int, property_id int, contractor_id int, due_date timestamp_ntz, completed_at timestamp_ntz",
        [
            (30, 1, 5, EARLY, LATE),
            (31, 1, 5, EARLY, None),
            (32, 2, 6, NOW, LATE),
            (33, None, None, None, None),
        ],
    ),
    "contractor_status_api": ("contractor_id int, status string", [(5, "BUSY")]),
    "contractor_info": (
        "contractor_id int, contractor_name string, region string",
        [(5, "Ash", "W"), (6, "Elm", "W")],
    ),
    "tenant_change_requests": (
        "change_request_id string, property_id int, status string, details string",
        [
            (
                "a",
                2,
                "OPEN",
                '{"urgent": true, "changes": [{"field": "rent", "new": "9"}, {"field": "name"}]}',
            ),
            ("b", 2, "DONE", '{"changes": ['),
            ("c", None, "OPEN", None),
        ],
    ),
    "tenants_api": ("tenant_id int", [(7,), (8,)]),
    "document_uploads": (
        "document_id string, tenant_id int, doc_type string",
        [("x", 8, "IDENTITY"), ("y", 8, "BILL")],
    ),
    "financial_transactions": (
        "property_id int, txn_date date, amount_pence int",
        [(1, JUNE, 500), (9, JUNE, -40)],
    ),
}


@pytest.fixture
def silver(frame):
    return gold.SilverInputs(
        SimpleNamespace(
            table=lambda name: frame(*reversed(SILVER[name.removeprefix("silver.")]))
        )
    )


def assert_rows(df, columns: str, expected):
    assert to_multiset(df.select(columns.split())) == to_multiset(expected)


def test_property_360(silver):
    property_1_rows = [
        (1, 11, 3, END_OF_JUNE, certificate_id, day)
        for certificate_id in (20, 21)
        for day in (JUNE, END_OF_JUNE)
    ]
    assert_rows(
        gold.property_360(silver, NOW),
        "property_id tenancy_id repair_count_lifetime last_repair_date certificate_id as_of_date",
        [
            *property_1_rows,
            (2, 12, 1, None, 22, None),
            (3, None, None, None, None, MAY),
        ],
    )


def test_maintenance_ops_and_service_levels(silver):
    requests_df = gold.maintenance_ops(silver, NOW)
    breached_rows = [
        (request_id, "BUSY", "Ash", "N", "BREACHED") for request_id in (30, 31)
    ]
    assert_rows(
        requests_df,
        "request_id contractor_status contractor_name region sla_status",
        [*breached_rows, (32, None, "Elm", "S", "OK"), (33, None, None, None, "OK")],
    )
    assert_rows(
        dashboards.contractor_service_levels(requests_df),
        "contractor_id requests breached open_breached completed_late late_rate",
        [(5, 2, 2, 1, 1, 1.0), (6, 1, 0, 0, 0, 0.0), (None, 1, 0, 0, 0, None)],
    )


def test_compliance_audit(silver):
    property_2_rows = [(22, "S", request_id, "EXPIRED") for request_id in "ab"]
    assert_rows(
        gold.compliance_audit(silver, NOW),
        "certificate_id region change_request_id compliance_status",
        [
            (20, "N", None, "EXPIRED"),
            (21, "N", None, "EXPIRING_SOON"),
            *property_2_rows,
            (23, None, None, "VALID"),
        ],
    )


def test_housing_support(silver):
    occupancy_rows = [(11, JUNE, "N"), (11, END_OF_JUNE, "N"), (12, None, None)]
    assert_rows(
        gold.housing_support(silver, NOW),
        "tenant_id tenancy_id as_of_date region document_id",
        [
            (7, None, None, None, None),
            *((8, *row, document_id) for row in occupancy_rows for document_id in "xy"),
        ],
    )


def test_tenancy_360(silver):
    property_1_rows = [
        (1, 10, request_id, certificate_id)
        for request_id in (30, 31)
        for certificate_id in (20, 21)
    ]
    assert_rows(
        gold.tenancy_360(silver, NOW),
        "property_id tenancy_id request_id certificate_id",
        [*property_1_rows, (2, 12, 32, 22)],
    )


def test_occupancy_by_month(silver):
    assert to_multiset(dashboards.occupancy_by_month(silver)) == to_multiset(
        [("N", JUNE, 6, 8, 0.75), ("E", MAY, 0, 0, None)]
    )


def test_current_properties(silver):
    assert_rows(
        dashboards.current_properties(silver, TODAY),
        "property_id tenant_id certificates next_expiry as_of_date occupied_units",
        [
            (1, 8, 2, END_OF_JULY, END_OF_JUNE, 1),
            (2, 8, 1, None, None, None),
            (3, None, 0, None, MAY, 0),
        ],
    )


def test_compliance_by_region(silver):
    expected = [("N", "GAS", 1, 0, 1, 0, 1.0), ("S", "GAS", 1, 1, 0, 0, 0.0)]
    assert to_multiset(dashboards.compliance_by_region(silver, TODAY)) == to_multiset(
        expected
    )


def test_support_caseload(silver):
    expected = [(7, 0, 0, False, False, None), (8, 2, 2, True, True, END_OF_JUNE)]
    assert to_multiset(dashboards.support_caseload(silver)) == to_multiset(expected)


def test_repeat_repairs(silver):
    # Consecutive ROOF repairs are 31 and 29 days apart.
    assert to_multiset(dashboards.repeat_repairs(silver)) == to_multiset(
        [(1, 3, END_OF_JUNE, 3, 1), (2, 1, None, 0, 0)]
    )


def test_income_and_repair_spend(silver):
    expected = [
        ("N", MAY, 0, 0, 1, 100, -100),
        ("N", JUNE, 1, 500, 2, 23, 477),
        (None, JUNE, 1, -40, 0, 0, -40),
    ]
    assert to_multiset(dashboards.income_and_repair_spend(silver)) == to_multiset(
        expected
    )


def test_estimate_join_fanout(silver):
    expected = [(1, 2, 2, 0, 4, 2), (2, 1, 0, 2, 1, 2), (3, 0, 1, 0, 1, 0)]
    assert to_multiset(dashboards.estimate_join_fanout(silver)) == to_multiset(expected)


def test_requested_changes(silver):
    unparsed_rows = [
        ("b", "MALFORMED", None, None, None, None),
        ("c", "EMPTY", None, None, None, None),
    ]
    assert_rows(
        dashboards.requested_changes(silver),
        "change_request_id parse_status urgent change_no field_name new_value",
        [
            ("a", "OK", True, 1, "rent", "9"),
            ("a", "OK", True, 2, "name", None),
            *unparsed_rows,
        ],
    )
