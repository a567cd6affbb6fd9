"""Attributes and aggregates for polling places and their neighbourhoods.

A place is *mapped* in a period if it has a place number, both coordinates and vote records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    asc,
    avg,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.config import DEFAULT_CONFIG, MAJORITARIAN_OFFICE_CODES, ElectionConfig
from tallyhouse.functions.columns import bounding_box
from tallyhouse.functions.lists import or_empty, collect_sorted_list, make_struct
from tallyhouse.functions.numbers import (
    ABSTENTION_BANDS,
    INVALID_VOTE_BANDS,
    band_label,
    percent,
)
from tallyhouse.functions.text import portuguese_sort_key
from tallyhouse.functions.votes import (
    PARTICIPATION_COLUMNS,
    is_majoritarian,
    is_presidential,
    participation_sums,
)
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    NEIGHBOURHOOD_KEY,
    OFFICE_COLUMN,
    POLLING_PLACE_KEY,
    SECTION_KEY,
    contest_area_key,
    period_area_key,
)
from tallyhouse.operators.choices import CANDIDATE, sum_and_classify_votes
from tallyhouse.operators.frames import (
    expand_grouping_sets,
    repartition_by_keys,
    min_labels_by_key,
)
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ranking import top_n_per_group, with_row_numbers
from tallyhouse.runtime import materialise

NO_NEIGHBOURHOOD = "Sem bairro"

_PLACE_KEY = period_area_key(POLLING_PLACE_KEY)
_MAP_LEVELS = {"place": POLLING_PLACE_KEY, "neighbourhood": NEIGHBOURHOOD_KEY}
_MAP_AREA_COLUMNS = (*NEIGHBOURHOOD_KEY, "nr_zona", "nr_local_votacao")


def get_place_labels(section_votes: DataFrame) -> DataFrame:
    """Return the name and address per period and place with votes. Both are null if the place number is null."""
    has_place_number = isnotnull("nr_local_votacao")
    name, address = (
        when(has_place_number, col(label))
        for label in ("nm_local_votacao", "ds_local_votacao_endereco")
    )
    return min_labels_by_key(
        section_votes, _PLACE_KEY, place_name=name, address=address
    )


def get_place_locations(polling_places: DataFrame) -> DataFrame:
    """Return each place's neighbourhood and coordinates, ignoring null values in individual sections."""
    return polling_places.groupBy(*_PLACE_KEY).agg(
        F.min("nm_bairro").alias("neighbourhood"),
        F.min("nr_latitude").alias("latitude"),
        F.min("nr_longitude").alias("longitude"),
    )


def get_place_attributes(
    section_votes: DataFrame, polling_places: DataFrame
) -> DataFrame:
    return get_place_labels(section_votes).join(
        get_place_locations(polling_places), _PLACE_KEY, "left"
    )


def with_place_attributes(
    place_choices: DataFrame,
    section_votes: DataFrame,
    polling_places: DataFrame,
    num_partitions: int = 0,
) -> DataFrame:
    """Add name, address, neighbourhood and coordinates to place-level results, preserving the row count.

    Results already partitioned by place into `num_partitions` partitions are not shuffled again.
    """
    attributes = repartition_by_keys(
        get_place_attributes(section_votes, polling_places), _PLACE_KEY, num_partitions
    )
    return place_choices.join(attributes, _PLACE_KEY, "left")


def place_directory(
    section_votes: DataFrame,
    section_totals: DataFrame,
    polling_places: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one row per period and place, with its attributes and sections."""
    attributes = get_place_attributes(
        section_votes.filter(config.covers()), polling_places
    )
    sections = (
        section_totals.filter(config.covers())
        .groupBy(*_PLACE_KEY)
        .agg(_distinct_sections())
    )
    return attributes.join(sections, _PLACE_KEY, "left").select(
        *attributes.columns, or_empty("sections")
    )


def mapped_places(
    section_votes: DataFrame,
    polling_places: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    places_with_votes = (
        section_votes.filter(config.covers()).select(*_PLACE_KEY).distinct()
    )
    return _get_geolocated_places(polling_places).join(
        places_with_votes, _PLACE_KEY, "left_semi"
    )


def compute_place_participation(
    places: DataFrame, section_totals: DataFrame
) -> DataFrame:
    """Add `participation` per majoritarian office, and the contributing `sections`, to mapped places.

    `electorate` comes from the presidential contest, falling back to the largest electorate of any
    other majoritarian contest.
    """
    place_totals = (
        section_totals.filter(is_majoritarian())
        .groupBy(*contest_area_key(POLLING_PLACE_KEY))
        .agg(*participation_sums(nulls_as_zero=True), _distinct_sections())
        .groupBy(*_PLACE_KEY)
        .agg(
            F.max(when(is_presidential(), col("eligible"))).alias("presidential"),
            F.max("eligible").alias("largest"),
            collect_sorted_list(struct(OFFICE_COLUMN, *PARTICIPATION_COLUMNS)).alias(
                "participation"
            ),
            sort_array(array_distinct(flatten(collect_list("sections")))).alias(
                "sections"
            ),
        )
    )
    electorate = expr("coalesce(presidential, greatest(largest, 0)) AS electorate")
    return places.join(place_totals, _PLACE_KEY, "left").select(
        *places.columns, electorate, or_empty("participation"), or_empty("sections")
    )


def aggregate_by_neighbourhood(
    participation: DataFrame, section_votes: DataFrame
) -> DataFrame:
    """Aggregate `compute_place_participation` output by neighbourhood, using the unweighted mean of coordinates."""

    def sum_office_participation(office_code: int) -> Column:
        office_entry = expr(
            f"get(participation, int(array_position(participation.{OFFICE_COLUMN}, {office_code})) - 1)"
        )
        sums = {name: F.sum(office_entry[name]) for name in PARTICIPATION_COLUMNS}
        return when(
            F.count(office_entry) > 0, make_struct(cd_cargo=lit(office_code), **sums)
        )

    place_names = min_labels_by_key(
        section_votes, _PLACE_KEY, place_name="nm_local_votacao"
    )
    display_name = expr("coalesce(place_name, 'Local ' || nr_local_votacao)")
    return (
        participation.join(place_names, _PLACE_KEY, "left")
        .groupBy(*period_area_key(NEIGHBOURHOOD_KEY))
        .agg(
            F.count("*").alias("places"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            F.sum("electorate").alias("electorate"),
            array_compact(
                array(*map(sum_office_participation, MAJORITARIAN_OFFICE_CODES))
            ).alias("participation"),
            sort_array(flatten(collect_list("sections"))).alias("sections"),
            array_join(
                collect_sorted_list(display_name, portuguese_sort_key(display_name)),
                " · ",
            ).alias("place_names"),
        )
    )


def sum_local_candidate_votes(
    section_votes: DataFrame,
    polling_places: DataFrame,
    roster: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sum majoritarian candidates' votes per mapped place and neighbourhood."""
    place_votes = sum_and_classify_votes(
        section_votes.filter(config.covers() & is_majoritarian()),
        roster,
        POLLING_PLACE_KEY,
    )
    geolocated_votes = place_votes.filter(col("vote_class") == CANDIDATE).join(
        _get_geolocated_places(polling_places), _PLACE_KEY
    )
    return (
        expand_grouping_sets(geolocated_votes, _MAP_LEVELS, POLLING_PLACE_KEY)
        .groupBy("level", *contest_area_key(_MAP_AREA_COLUMNS), "nr_votavel")
        .agg(zeroifnull(F.sum("votes")).alias("votes"))
    )


def get_local_top_candidates(local_votes: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` candidates per area. Shares are of candidate votes only, or 0 if the total is 0."""
    keys = ["level", *contest_area_key(_MAP_AREA_COLUMNS)]
    share = zeroifnull(percent("votes", F.sum("votes").over(Window.partitionBy(*keys))))
    top_candidates = top_n_per_group(
        local_votes.withColumn("share", share), keys, _candidate_sort_order(), count
    )
    return top_candidates.select(*keys, "list_order", "nr_votavel", "votes", "share")


def count_local_areas_won(local_votes: DataFrame) -> DataFrame:
    """Count the places and neighbourhoods that each candidate leads in each municipality."""
    leaders = top_n_per_group(
        local_votes,
        ["level", *contest_area_key(_MAP_AREA_COLUMNS)],
        _candidate_sort_order(),
    )
    return leaders.groupBy(
        "level", *contest_area_key(MUNICIPALITY_KEY), "nr_votavel"
    ).agg(F.count("*").alias("areas_won"))


def compute_local_rate_bands(
    places: DataFrame,
    section_totals: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute and bucket abstention, blank and void rates per section, mapped place, neighbourhood and municipality.

    On local maps, blank and void rates are percentages of turnout, even when each voter has two votes.
    """
    levels = {"section": SECTION_KEY, **_MAP_LEVELS, "municipality": MUNICIPALITY_KEY}
    area_columns = (*_MAP_AREA_COLUMNS, "nr_secao")
    totals = section_totals.filter(config.covers() & is_majoritarian())
    totals_with_neighbourhood = join_summary(
        totals, places.select(*_PLACE_KEY, "neighbourhood"), _PLACE_KEY, "left"
    )
    area_totals = (
        expand_grouping_sets(
            totals_with_neighbourhood.withColumn("mapped", isnotnull("neighbourhood")),
            levels,
            area_columns,
        )
        .filter(col("mapped") | ~col("level").isin(*_MAP_LEVELS))
        .groupBy("level", *contest_area_key(area_columns))
        .agg(*participation_sums(nulls_as_zero=True))
    )
    rates = area_totals.select(
        "level",
        *contest_area_key(area_columns),
        percent("abstentions", "eligible").alias("abstention_rate"),
        percent("blank", "turnout").alias("blank_rate"),
        percent("void", "turnout").alias("void_rate"),
    )
    return rates.withColumns(
        {
            "abstention_band": band_label("abstention_rate", ABSTENTION_BANDS),
            "blank_band": band_label("blank_rate", INVALID_VOTE_BANDS),
            "void_band": band_label("void_rate", INVALID_VOTE_BANDS),
        }
    )


def compute_core_extent(places: DataFrame, coverage_percent: int = 80) -> DataFrame:
    """Compute each municipality's initial map view: the bounding box of the mapped places nearest its centre.

    The centre is the upper median of each axis, which is robust to outliers such as remote rural places.
    Coordinates and distances are ranked with range partitioning to avoid sorting a large city in one task.
    """
    keys = period_area_key(MUNICIPALITY_KEY)
    points = materialise(places.drop("neighbourhood"))
    coordinates = points.unpivot(keys, ["latitude", "longitude"], "axis", "degrees")
    centres = (
        with_row_numbers(coordinates, [*keys, "axis"], ["degrees"])
        .filter("list_order = group_size div 2 + 1")
        .groupBy(*keys)
        .agg(
            expr("max(if(axis = 'latitude', degrees, NULL)) AS centre_latitude"),
            expr("max(if(axis = 'longitude', degrees, NULL)) AS centre_longitude"),
        )
    )
    delta_lat = expr("latitude - centre_latitude")
    delta_lon = expr("longitude - centre_longitude")
    distances = join_summary(points, centres, keys).withColumn(
        "distance", delta_lat * delta_lat + delta_lon * delta_lon
    )
    return (
        with_row_numbers(distances, keys, ["distance", "nr_zona", "nr_local_votacao"])
        .filter(f"(list_order - 1) * 100 < group_size * {coverage_percent:d}")
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("places"),
            F.count("*").alias("kept"),
            *bounding_box(),
        )
    )


def _get_geolocated_places(polling_places: DataFrame) -> DataFrame:
    locations = get_place_locations(polling_places).dropna(
        subset=["nr_local_votacao", "latitude", "longitude"]
    )
    return locations.fillna({"neighbourhood": NO_NEIGHBOURHOOD})


def _distinct_sections() -> Column:
    return sort_array(collect_set("nr_secao")).alias("sections")


def _candidate_sort_order() -> list[Column]:
    return [desc("votes"), asc("nr_votavel")]
