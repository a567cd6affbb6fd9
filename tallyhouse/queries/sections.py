"""Queries that aggregate section-level results by section, polling place, neighbourhood, zone and municipality."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    POLLING_PLACE_KEY,
    SECTION_KEY,
    ZONE_KEY,
    contest_area_key,
)
from tallyhouse.operators import choices, places
from tallyhouse.warehouse import DataSource, Warehouse


def classify_votes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Label each section vote row with its class (candidate, list, blank, void or annulled) and party."""
    warehouse = Warehouse.of(spark, data)
    votes = warehouse["section_votes"].select(
        *contest_area_key(SECTION_KEY), "nr_votavel", "sq_candidato", "qt_votos"
    )
    return choices.classify(votes, warehouse.roster()).drop("ballot_name")


def choices_municipality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return candidate, list, blank, void and annulled votes per municipality."""
    return Warehouse.of(spark, data).choices_municipality()


def choices_zone(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the full results for each zone."""
    return Warehouse.of(spark, data).choices_zone()


def choices_place(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the full results for each polling place, with its name, address, neighbourhood and coordinates."""
    return Warehouse.of(spark, data).choices_place()


def choices_section(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the full results for each polling section."""
    return Warehouse.of(spark, data).choices_section()


def turnout_section(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return participation counts and the turnout rate per section and office."""
    return Warehouse.of(spark, data).turnout_section()


def section_lookup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per section and office, with its results as an array of named choices."""
    warehouse = Warehouse.of(spark, data)
    return choices.build_section_lookup(
        warehouse["section_votes"],
        warehouse["section_totals"],
        warehouse.choice_names(),
        warehouse.config,
    )


def place_leaderboard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the rows for each polling place page: all majoritarian results, top ten deputy choices, invalid votes."""
    return (
        Warehouse.of(spark, data)
        .choices(POLLING_PLACE_KEY, named=False)
        .filter(choices.is_on_leaderboard())
    )


def zone_leaders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each zone's leading candidates and each municipality's top three for its main office."""
    warehouse = Warehouse.of(spark, data)
    return choices.get_zone_leaders(
        warehouse.choices(ZONE_KEY, named=False),
        warehouse.choices(MUNICIPALITY_KEY, named=False),
    )


def municipality_deputies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the deputy candidates with votes in each municipality, and whether they won a seat in the state."""
    warehouse = Warehouse.of(spark, data)
    return choices.get_municipality_deputies(
        warehouse.choices(MUNICIPALITY_KEY, named=True),
        warehouse["candidate_votes"],
        warehouse["zone_totals"],
    )


def place_directory(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per polling place and election, with its attributes and sections."""
    return Warehouse.of(spark, data).place_directory()


def place_participation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return polling place map points, with electorate and participation aggregated from their sections."""
    warehouse = Warehouse.of(spark, data)
    return places.compute_place_participation(
        warehouse.mapped_places(), warehouse["section_totals"]
    ).drop("sections")


def neighbourhood_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return neighbourhood map points, aggregated from their polling places."""
    warehouse = Warehouse.of(spark, data)
    participation_by_place = places.compute_place_participation(
        warehouse.mapped_places(), warehouse["section_totals"]
    )
    return places.aggregate_by_neighbourhood(
        participation_by_place, warehouse["section_votes"]
    )


def local_podium(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top three candidates per polling place and neighbourhood."""
    return places.get_local_top_candidates(_get_local_votes(Warehouse.of(spark, data)))


def local_areas_won(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the polling places and neighbourhoods where each candidate leads, per municipality."""
    return places.count_local_areas_won(_get_local_votes(Warehouse.of(spark, data)))


def local_rate_bands(spark: SparkSession, data: DataSource) -> DataFrame:
    """Bucket abstention, blank and void rates into bands per section, place, neighbourhood and municipality."""
    warehouse = Warehouse.of(spark, data)
    return places.compute_local_rate_bands(
        warehouse.mapped_places(), warehouse["section_totals"], warehouse.config
    )


def core_extent(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each municipality's initial map extent: the bounding box of the 80% of places nearest its centre."""
    return places.compute_core_extent(Warehouse.of(spark, data).mapped_places())


def _get_local_votes(warehouse: Warehouse) -> DataFrame:
    return places.sum_local_candidate_votes(
        warehouse["section_votes"],
        warehouse["polling_places"],
        warehouse.roster(),
        warehouse.config,
    )
