"""Validate downloaded files and load them into staged tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits.table_privacy import unauthorised_photos
from tallyhouse.functions.columns import row_count
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import PERIOD_KEY
from tallyhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from tallyhouse.plans import focus, load
from tallyhouse.plans.intake import LoadInspection, ArchiveIngestion, LoadStatus
from tallyhouse.queries.outputs import resolve_output_uri, save_report, updating
from tallyhouse.sources import conform, layouts
from tallyhouse.sources.archives import extract_archives
from tallyhouse.sources.downloads import (
    GAZETTEER_SOURCE,
    MESH_SOURCE,
    compute_download_status,
)
from tallyhouse.sources.gazetteer import find_gazetteer_faults
from tallyhouse.sources.meshes import find_mesh_faults
from tallyhouse.sources.readiness import check_readiness
from tallyhouse.warehouse import DataSource, Warehouse

log = logging.getLogger(__name__)


def changed_sources(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each downloaded file with its register entry, so that intact files are not downloaded again."""
    return compute_download_status(_get_downloads(spark, data))


def source_readiness(
    spark: SparkSession, data: DataSource, added_years: Sequence[int] = (2030,)
) -> DataFrame:
    """Report each source's status and whether a run can start, for the configured years and `added_years`."""
    warehouse = Warehouse.of(spark, data)
    extended_config = replace(
        warehouse.config, years=tuple({*warehouse.config.years, *added_years})
    )
    reports = check_readiness(warehouse["source_files"], extended_config)
    for report in reports:
        if report.failing:
            log.error("%d is not ready: %s", report.year, ", ".join(report.failing))
        if report.absent_optional:
            log.warning(
                "%d lacks optional sources: %s",
                report.year,
                ", ".join(report.absent_optional),
            )
    schema = "ano int, fonte string, required boolean, files bigint, usable bigint, status string, year_ready boolean"
    rows = [
        (report.year, *source_status, not report.failing)
        for report in reports
        for source_status in report.sources
    ]
    return create_literal_df(spark, rows, schema)


def source_lineage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the URL, hash and size of each loadable election's archives, as recorded by `replace_period`."""
    warehouse = Warehouse.of(spark, data)
    return LoadInspection(warehouse["source_files"], config=warehouse.config).lineage


def archive_scan(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Extract the relevant CSV members from all archives, and list every member."""
    return extract_archives(
        _get_downloads(spark, data), resolve_output_uri(spark, output, "members")
    ).drop("extracted_to")


def source_faults(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Report all faults in the CSV archives that block a load, and any missing optional sources.

    The stored `source_faults` table also has a `message` column listing the accepted headers for a missing column.
    """
    downloads = _get_downloads(spark, data)
    faults_df = union_by_name(
        conform.faults(conform.read_records(downloads, layout), layout)
        for layout in layouts.STAGED
    )
    return save_report("source_faults", faults_df, output).drop("message")


def geography_faults(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the unusable gazetteer and mesh files, with the reason for each."""
    downloads = _get_downloads(spark, data)
    return union_with_label(
        "fonte",
        {
            GAZETTEER_SOURCE: find_gazetteer_faults(downloads),
            MESH_SOURCE: find_mesh_faults(downloads),
        },
    )


def load_candidate_votes(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load candidate votes for all years into one typed table, handling schema drift."""
    return _load_staged_table(spark, data, layouts.CANDIDATE_VOTES, output)


def load_zone_totals(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load zone turnout into one typed table, handling count columns that were renamed between years."""
    return _load_staged_table(spark, data, layouts.ZONE_TOTALS, output)


def load_party_votes(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load party votes for proportional offices into one typed table."""
    return _load_staged_table(spark, data, layouts.PARTY_VOTES, output)


def load_section_votes(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load section votes, falling back to the national file where state files have no presidential rows."""
    return _load_staged_table(spark, data, layouts.SECTION_VOTES, output)


def load_section_totals(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load section turnout, falling back to the national file for presidential rows."""
    return _load_staged_table(spark, data, layouts.SECTION_TOTALS, output)


def load_candidates(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load the candidate register. Only allowlisted columns are read, so no personal data is ingested."""
    return _load_staged_table(spark, data, layouts.CANDIDATES, output)


def load_polling_places(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load polling places and their coordinates into one typed table."""
    return _load_staged_table(spark, data, layouts.POLLING_PLACES, output)


def load_gazetteer(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Overwrite the stored gazetteer with the downloaded version."""
    with updating(spark, output) as store:
        load.load_gazetteer(store, _get_downloads(spark, data))
    return store.table("gazetteer")


def load_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarise a dry run of each election's load: status, table and photo counts, and missing sources."""
    warehouse = Warehouse.of(spark, data)
    with ArchiveIngestion(
        warehouse["source_files"], config=warehouse.config, whole_election=True
    ) as ingestion:
        return ingestion.summary


def photo_allowlist(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load the presidential candidates' photos, and report which photos are stored, missing or rejected."""
    candidate_votes_df = Warehouse.of(spark, data)["candidate_votes"]
    with updating(spark, output) as store:
        allowlist_df = load.load_photos(
            store, _get_downloads(spark, data), candidate_votes_df
        )
        if not unauthorised_photos(store.table("photos"), candidate_votes_df).isEmpty():
            raise RuntimeError(
                "A stored photo shows none of its period's presidential candidates"
            )
    return allowlist_df.drop("url", "member_index")


def replace_period(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Initialise a store from the staged tables, then reload every election whose archives are valid.

    Returns the row count and summed count columns per table and period, and whether the period was reloaded.
    """
    warehouse = Warehouse.of(spark, data)
    store_root = resolve_output_uri(spark, output, "store")
    ingestion = ArchiveIngestion(
        warehouse["source_files"], config=warehouse.config, store_root=store_root
    )
    with ingestion, updating(spark, store_root) as store:
        load.import_staged(store, warehouse.tables)
        statuses = load.replace_periods(store, ingestion, warehouse.config.periods)

    def sum_count_columns(layout: layouts.Layout) -> DataFrame:
        sum_expr = " + ".join(
            ["0L", *(f"coalesce({name}, 0)" for name in layout.count_columns)]
        )
        return store.table(layout.table).selectExpr(
            *PERIOD_KEY, f"{sum_expr} AS counts"
        )

    loaded_periods = [
        period for period, status in statuses.items() if status is LoadStatus.LOADED
    ]
    return (
        union_with_label(
            "table_name",
            {layout.table: sum_count_columns(layout) for layout in layouts.STAGED},
        )
        .groupBy("table_name", *PERIOD_KEY)
        .agg(row_count(), F.sum("counts").alias("count_total"))
        .withColumn("loaded", in_periods(loaded_periods))
    )


def focus_extract(
    spark: SparkSession,
    data: DataSource,
    state: str = "VA",
    name: str = "porto velurio",
    output: str | None = None,
) -> DataFrame:
    """Store one municipality's section-level data, matched by name in each election, and return a summary."""
    with updating(spark, output) as store:
        focus.extract_municipality(store, Warehouse.of(spark, data).tables, state, name)
    return focus.summarise_extract(store)


def _get_downloads(spark: SparkSession, data: DataSource) -> DataFrame:
    return Warehouse.of(spark, data)["source_files"]


def _load_staged_table(
    spark: SparkSession, data: DataSource, layout: layouts.Layout, output: str | None
) -> DataFrame:
    warehouse = Warehouse.of(spark, data)
    with updating(spark, output) as store:
        load.load_table(store, warehouse["source_files"], layout, warehouse.config)
    return store.table(layout.table)
