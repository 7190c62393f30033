"""Status rules shared by the Gold tables and dashboards."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, when

from hearthlake.functions.columns import timestamp_ntz_literal

# SLA statuses of a maintenance request.
BREACHED = "BREACHED"
OK = "OK"

# Certificate statuses and the expiry warning window in days.
EXPIRED = "EXPIRED"
EXPIRING_SOON = "EXPIRING_SOON"
VALID = "VALID"
EXPIRY_WARNING_DAYS = 30


def sla_status(due_at: Column, now: datetime) -> Column:
    """Return BREACHED once the due time has passed, even if the work is complete. A null due time is OK."""
    return when(due_at < timestamp_ntz_literal(now), BREACHED).otherwise(OK)


def compliance_status(expiry_date: Column, as_of_date: date) -> Column:
    """Return a certificate's status on `as_of_date`. It is EXPIRED only after its expiry date; null is VALID."""
    days_left = datediff(expiry_date, lit(as_of_date))
    return (
        when(days_left < 0, EXPIRED)
        .when(days_left <= EXPIRY_WARNING_DAYS, EXPIRING_SOON)
        .otherwise(VALID)
    )
