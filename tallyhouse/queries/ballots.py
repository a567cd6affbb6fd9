"""Decode ballot-box reports, check their internal consistency, and reconcile them with published section votes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import ballots
from tallyhouse.queries.outputs import updating
from tallyhouse.runtime import materialise
from tallyhouse.sources.ballot_reports import (
    decode_reports,
    filter_readable,
    filter_unreadable,
)
from tallyhouse.warehouse import DataSource, Warehouse


def ballot_report_scan(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write the vote entries of readable reports to `report_votes`, and the other reports to `unreadable_reports`."""
    decoded_df = materialise(_load_decoded_reports(spark, data))
    with updating(spark, output) as store:
        store.replace_all(
            {
                "report_votes": ballots.flatten_report_votes(
                    filter_readable(decoded_df)
                ),
                "unreadable_reports": filter_unreadable(decoded_df),
            }
        )
    return store.table("report_votes")


def unreadable_ballot_reports(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the truncated or corrupt reports, which must be resent."""
    return filter_unreadable(_load_decoded_reports(spark, data))


def check_ballot_reports(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the offices in each report whose votes do not sum to the turnout."""
    return ballots.find_unbalanced_offices(
        filter_readable(_load_decoded_reports(spark, data)),
        Warehouse.of(spark, data).config,
    )


def ballot_report_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ballot numbers whose published section votes differ from the section's latest report."""
    latest_reports_df = materialise(
        ballots.one_report_per_section(
            filter_readable(_load_decoded_reports(spark, data))
        )
    )
    warehouse = Warehouse.of(spark, data)
    return ballots.audit_against_reports(
        latest_reports_df, warehouse["section_votes"], warehouse.config
    )


def _load_decoded_reports(spark: SparkSession, data: DataSource) -> DataFrame:
    return decode_reports(Warehouse.of(spark, data)["ballot_reports"])
