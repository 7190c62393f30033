"""Reconciliation queries for the migrated patient register and the lakehouse sources."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from hearthlake import reconciliation
from hearthlake.jobs.audit import audit_feed_key_coverage
from hearthlake.plans.properties import reconcile_feed_with_master, get_valid_updates
from hearthlake.plans.silver import BOOKED_STATUSES
from hearthlake.queries.extracts import RUN_ID, RUN_TIME, Extracts
from hearthlake.reconciliation import rows, totals
from hearthlake.reconciliation.release import check_release
from hearthlake.reconciliation.reports import (
    compute_defect_trend,
    report_defects,
    store_report,
)
from hearthlake.reconciliation.scripts import (
    read_scripts,
    build_release_tables,
    run_scripts,
)
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.tables.lakehouse import Lakehouse

PATIENT = ("patient_id",)
PATIENT_DETAILS = ("dob", "gender", "postcode")
PATIENT_SCRIPTS = f"file:{Path(reconciliation.__file__).with_name('patient_scripts')}"


def patient_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a defect report of the patients dropped, added or changed by the migration."""
    defects_df = rows.find_hash_defects(
        *_load_patient_dumps(spark, folder), PATIENT, PATIENT_DETAILS
    )
    return store_report(
        Lakehouse.scratch(spark), "audit.patient_defects", defects_df, RUN_ID
    )


def patient_reconciliation_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return one defect type per affected patient, also detecting null IDs, duplicate IDs and column shifts."""
    return rows.get_strict_defects(
        rows.reconcile_rows(
            *_load_patient_dumps(spark, folder), PATIENT, PATIENT_DETAILS
        ),
        PATIENT,
    )


def release_defect_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Classify patient defects as fixed, persisting or new from the stored reports of two migration releases."""
    extracts = Extracts(spark, folder)
    lake = Lakehouse.scratch(spark)
    source_df, first_release_df = extracts.patient_dumps()
    releases = {"first": first_release_df, "next": extracts.raw("patient_next_release")}

    def write_defect_report(release: str) -> None:
        report_defects(
            lake,
            "patient",
            source_df,
            releases[release],
            PATIENT,
            PATIENT_DETAILS,
            release,
        )

    map_concurrently(spark, write_defect_report, releases)
    return compute_defect_trend(lake, "patient", PATIENT, *releases)


def defect_summary_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients per reconciliation outcome. The MATCHED percentage is the release's accuracy."""
    reconciled_df = rows.reconcile_rows(
        *_load_patient_dumps(spark, folder), PATIENT, PATIENT_DETAILS
    )
    return rows.summarise_outcomes(reconciled_df).withColumnRenamed("keys", "patients")


def sampled_accuracy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the release's accuracy from a 10% sample of patients."""
    return rows.estimate_accuracy(
        *_load_patient_dumps(spark, folder), PATIENT, PATIENT_DETAILS, fraction=0.1
    )


def column_delta_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a delta report of each changed value, before and after the migration."""
    compare_cols = ["site_code", *PATIENT_DETAILS]
    deltas_df = rows.get_column_deltas(
        rows.reconcile_rows(*_load_patient_dumps(spark, folder), PATIENT, compare_cols),
        PATIENT,
        compare_cols,
    )
    return store_report(
        Lakehouse.scratch(spark), "audit.patient_deltas", deltas_df, RUN_ID
    )


def normalised_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each patient mismatch as a formatting difference or a real value change."""
    classified_df = rows.classify_mismatches(
        *_load_patient_dumps(spark, folder),
        PATIENT,
        exact=["dob"],
        codes=["gender", "postcode"],
    )
    return classified_df.drop("source_gender", "target_gender")


def partition_checksum_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target checksums per site, and count unmatched rows where they differ."""
    return totals.reconcile_partitions(
        *_load_patient_dumps(spark, folder), ["site_code"], [*PATIENT, *PATIENT_DETAILS]
    )


def migration_release_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run the row count, ID, null and content checks required to sign off the migration."""
    return check_release(
        Lakehouse.scratch(spark),
        "patients",
        *_load_patient_dumps(spark, folder),
        PATIENT,
        RUN_ID,
    ).checks


def validation_script_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL validation scripts for the patient register and return each script's result."""
    source_df, target_df = _load_patient_dumps(spark, folder)
    scripts = read_scripts(spark, PATIENT_SCRIPTS, source_df.columns)
    return run_scripts(
        Lakehouse.scratch(spark),
        scripts,
        build_release_tables(source_df, target_df, RUN_TIME.date()),
        RUN_ID,
    )


def property_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the properties that differ between the update feed and the warehouse master table."""
    extracts = Extracts(spark, folder)
    return reconcile_feed_with_master(
        get_valid_updates(extracts.raw("property_updates")),
        extracts.silver()["property_details"],
    )


def feed_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file feed's published Silver table contains every landed key exactly once."""
    extracts = Extracts(spark, folder)
    lake = extracts.publish_silver(feed.name for feed in HOUSING_REGISTRY.feeds)
    return audit_feed_key_coverage(
        lake, extracts.systems.landing, HOUSING_REGISTRY.feeds
    )


def ledger_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the published ledger's monthly totals with the source, net of excluded statuses."""
    extracts = Extracts(spark, folder)
    ledger_df = extracts.publish_silver(["financial_transactions"]).table(
        "silver.financial_transactions"
    )
    is_excluded = ~trim("status").isin(*BOOKED_STATUSES).eqNullSafe(True)
    source_df = extracts.raw("financial_transactions")
    return totals.reconcile_monthly_totals(
        source_df, ledger_df, is_excluded, "txn_date", "amount_pence"
    )


def _load_patient_dumps(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return Extracts(spark, folder).patient_dumps()
