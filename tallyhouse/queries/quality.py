"""Data quality checks, privacy audits and profiling queries for the staged data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import checks
from tallyhouse.audits.quality_gate import CHECKS, run_period_gates, run_quality_gate
from tallyhouse.audits.reconciliation import find_tally_differences
from tallyhouse.audits.table_privacy import audit_tables
from tallyhouse.keys import PERIOD_KEY
from tallyhouse.operators import profiles
from tallyhouse.operators.crosswalk import get_canonical_map_codes
from tallyhouse.operators.frames import (
    create_literal_df,
    collect_periods,
    union_by_name,
)
from tallyhouse.sources.layouts import STAGED
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.warehouse import DataSource, Warehouse


def quality_gate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run all 24 quality rules and return violation counts, examples and whether the data can be published."""
    return run_quality_gate(Warehouse.of(spark, data)).as_table(spark)


def period_gate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run the quality gate separately for each stored election.

    Completeness and sum checks apply per election (`scope` is `period`); the other rules apply to the whole store.
    """
    warehouse = Warehouse.of(spark, data)
    stored_periods = collect_periods(
        union_by_name(
            warehouse[name].select(*PERIOD_KEY)
            for name in ("candidate_votes", "zone_totals")
        )
    )
    reports = run_period_gates(
        warehouse,
        [period for period in stored_periods if period in warehouse.config.periods],
    )
    scope_by_rule = {rule: "period" for check in CHECKS for rule in check.period_rules}
    rows = [
        (*period, rule, scope_by_rule.get(rule, "store"), *outcome, report.passed)
        for period, report in reports.items()
        for rule, *outcome in report.results
    ]
    schema = (
        "ano int, turno int, rule string, scope string, severity string, violations bigint, examples array<string>, "
        "gate_passed boolean"
    )
    return create_literal_df(spark, rows, schema)


def tally_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find vote and participation counts that differ between a municipality's official tally and its sections."""
    return find_tally_differences(Warehouse.of(spark, data))


def check_section_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find sections whose votes don't sum to their turnout."""
    return checks.section_balance(Warehouse.of(spark, data))


def check_zone_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find zone totals whose counts by vote type don't sum to their turnout."""
    return checks.zone_balance(Warehouse.of(spark, data))


def check_unique_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find duplicate natural keys in the staged tables."""
    return checks.unique_keys(Warehouse.of(spark, data))


def check_value_domains(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count unconfigured offices and negative values."""
    return checks.value_domains(Warehouse.of(spark, data))


def check_section_candidates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find candidates with section votes who are missing from the official tally, or from both tally and register."""
    return checks.section_candidates(Warehouse.of(spark, data))


def check_completeness(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find states missing from a first round and municipalities with no section data for an office."""
    return checks.completeness(Warehouse.of(spark, data))


def check_shares_total(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find majoritarian contests whose vote shares don't sum to 100."""
    return checks.shares_total(Warehouse.of(spark, data))


def check_crosswalk(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find municipalities that are unmatched, have duplicate matches or have no polygon."""
    return checks.crosswalk(Warehouse.of(spark, data))


def check_level_sums(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find totals that don't reconcile from zone to municipality or from municipality to state."""
    return checks.level_sums(Warehouse.of(spark, data))


def check_party_total(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find municipal contests whose party votes don't sum to the valid votes."""
    return checks.party_total(Warehouse.of(spark, data))


def privacy_audit_tables(spark: SparkSession, data: DataSource) -> DataFrame:
    """Scan every column of the staged and geography tables for PII and return masked findings.

    An empty result means the audit passed.
    """
    tables = Warehouse.of(spark, data).tables
    read_table = (
        tables.table_as_stored if isinstance(tables, ParquetFolder) else tables.table
    )
    table_names = [*(layout.table for layout in STAGED), "gazetteer", "name_overrides"]
    return audit_tables({name: read_table(name) for name in table_names}).findings


def duplicate_party_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the full rows of each party that appears more than once in a zone."""
    return profiles.duplicate_party_rows(Warehouse.of(spark, data)["party_votes"])


def coverage_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the municipalities, zones, sections and polling places covered by each election."""
    warehouse = Warehouse.of(spark, data)
    return profiles.coverage_profile(
        warehouse["candidate_votes"],
        warehouse["section_votes"],
        warehouse["polling_places"],
    )


def approx_coverage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct section, polling place and candidate counts per state and nationally in a single pass."""
    return profiles.approx_coverage(Warehouse.of(spark, data)["section_votes"])


def approx_rate_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate quantiles of section-level abstention, blank and void rates, per state and nationally."""
    return profiles.approx_rate_quantiles(Warehouse.of(spark, data)["section_totals"])


def dominant_municipality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the municipality with the most section vote rows, which is recorded in the release manifest."""
    warehouse = Warehouse.of(spark, data)
    return profiles.dominant_municipality(
        warehouse["section_votes"],
        get_canonical_map_codes(warehouse.municipality_crosswalk()),
    )
