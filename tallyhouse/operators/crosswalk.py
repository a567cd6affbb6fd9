"""Match electoral municipality codes to the gazetteer codes used by the map."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    contains,
    desc,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import min_columns, alias_columns
from tallyhouse.functions.text import fold_case_and_accents, normalise_name
from tallyhouse.keys import ABROAD, MUNICIPALITY_KEY, period_area_key
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ranking import top_n_per_group, with_row_numbers
from tallyhouse.operators.similar_names import find_similar_names
from tallyhouse.runtime import materialise

_NAME_JOIN_KEY = ["sg_uf", "name_key"]


def get_latest_names(zone_totals: DataFrame) -> DataFrame:
    """Return each domestic municipality with its latest non-null name, if any."""
    names_df = (
        zone_totals.filter(col("sg_uf") != ABROAD)
        .select(*period_area_key(MUNICIPALITY_KEY), "nm_municipio")
        .distinct()
    )
    order_by = [isnull("nm_municipio"), desc("ano"), desc("turno"), "nm_municipio"]
    return top_n_per_group(names_df, MUNICIPALITY_KEY, order_by).select(
        *MUNICIPALITY_KEY, "nm_municipio"
    )


def deduplicate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Keep one row per code, so that duplicate codes in a downloaded edition cannot cause join fan-out."""
    deduplicated_df = gazetteer.groupBy("cd_ibge").agg(
        F.min(struct("nm_municipio", "sg_uf")).alias("entry")
    )
    return deduplicated_df.select("cd_ibge", "entry.*")


def municipality_crosswalk(
    zone_totals: DataFrame, gazetteer: DataFrame, name_overrides: DataFrame
) -> DataFrame:
    """Join municipalities to gazetteer codes on state and normalised name, returning one row per match.

    Overrides take precedence over gazetteer names. An ambiguous name produces several rows, and an
    unmatched name produces one row with a null code.
    """
    reference_names_df = union_by_name(
        [
            gazetteer.selectExpr(
                "*", "nm_municipio AS spelling", "false AS by_override"
            ),
            name_overrides.selectExpr("*", "nm_tse AS spelling", "true AS by_override"),
        ]
    )
    code_window = Window.partitionBy("cd_ibge")
    normalised_df = reference_names_df.select(
        *("sg_uf", "cd_ibge", "by_override"),
        normalise_name("spelling").alias("name_key"),
        F.min("nm_municipio").over(code_window).alias("gazetteer_name"),
        bool_or("sem_poligono").over(code_window).alias("no_polygon"),
    )
    override_keys_df = name_overrides.select(
        "sg_uf", *alias_columns(name_key=normalise_name("nm_tse"), overridden=lit(True))
    ).distinct()
    code_lookup_df = (
        join_summary(normalised_df, override_keys_df, _NAME_JOIN_KEY, "left")
        .filter("by_override OR overridden IS NULL")
        .distinct()
    )
    return (
        get_latest_names(zone_totals)
        .withColumn("name_key", normalise_name("nm_municipio"))
        .transform(join_summary, code_lookup_df, _NAME_JOIN_KEY, "left")
        .select(
            *MUNICIPALITY_KEY,
            "cd_ibge",
            "nm_municipio",
            "gazetteer_name",
            "by_override",
            "no_polygon",
        )
        .fillna(False)
    )


def get_canonical_map_codes(crosswalk: DataFrame) -> DataFrame:
    """Return each matched municipality's smallest gazetteer code, which identifies it on the map."""
    return (
        crosswalk.filter("cd_ibge IS NOT NULL")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(*min_columns(["cd_ibge"]))
    )


def find_areas_without_polygon(crosswalk: DataFrame) -> DataFrame:
    """Return the state, code and display name of matched municipalities flagged as having no polygon."""
    display_name = expr(
        "coalesce(min(gazetteer_name), min(nm_municipio), string(cd_ibge)) AS name"
    )
    return crosswalk.filter("no_polygon").groupBy("sg_uf", "cd_ibge").agg(display_name)


def suggest_crosswalk_matches(
    crosswalk: DataFrame, gazetteer: DataFrame, count: int = 3
) -> DataFrame:
    """Return up to `count` fuzzy matches for each unmatched municipality, from gazetteer names in the same state.

    A municipality with no similar name gets a single row with `list_order` 0.
    """
    names_df = crosswalk.filter("cd_ibge IS NULL").select(
        *MUNICIPALITY_KEY, "nm_municipio"
    )
    unmatched_df = materialise(
        names_df.withColumn("name_key", normalise_name("nm_municipio"))
    )
    gazetteer_names_df = gazetteer.select(
        "sg_uf",
        normalise_name("nm_municipio").alias("known"),
        "cd_ibge",
        col("nm_municipio").alias("gazetteer_name"),
    )
    similar_names_df = find_similar_names(
        unmatched_df.select(*_NAME_JOIN_KEY),
        gazetteer_names_df.select("sg_uf", "known"),
    )
    # Entries with the same normalised name tie on similarity and are ordered by code, so only the first `count` can qualify.
    match_candidates_df = top_n_per_group(
        gazetteer_names_df, ["sg_uf", "known"], ["cd_ibge"], count
    ).drop("list_order")
    pairs_df = similar_names_df.withColumnRenamed("sought", "name_key").join(
        match_candidates_df, ["sg_uf", "known"]
    )
    top_matches_df = materialise(
        top_n_per_group(
            pairs_df, _NAME_JOIN_KEY, [desc("similarity"), "cd_ibge"], count
        )
    )
    return unmatched_df.join(top_matches_df, _NAME_JOIN_KEY, "left").select(
        *MUNICIPALITY_KEY,
        zeroifnull("list_order").alias("list_order"),
        *("nm_municipio", "cd_ibge", "gazetteer_name", "similarity"),
    )


def build_municipality_directory(
    gazetteer: DataFrame,
    geometries: DataFrame,
    crosswalk: DataFrame,
    search_term: str = "",
) -> DataFrame:
    """List each state's municipalities in alphabetical order, including those flagged as having no polygon.

    `matches` indicates whether a name contains `search_term`, ignoring case and accents.
    """
    with_polygon_df = gazetteer.join(geometries, "cd_ibge", "left_semi").selectExpr(
        "sg_uf",
        "cd_ibge",
        "coalesce(nm_municipio, string(cd_ibge)) AS name",
        "true AS has_polygon",
    )
    directory_df = (
        union_by_name(
            [
                with_polygon_df,
                find_areas_without_polygon(crosswalk).withColumn(
                    "has_polygon", lit(False)
                ),
            ]
        )
        .groupBy("sg_uf", "cd_ibge")
        .agg(F.min("name").alias("name"), bool_or("has_polygon").alias("has_polygon"))
        .withColumn("folded", fold_case_and_accents("name"))
    )
    return with_row_numbers(directory_df, ["sg_uf"], ["folded", "cd_ibge"]).select(
        *("sg_uf", "cd_ibge", "name", "has_polygon"),
        col("list_order").cast("int"),
        contains("folded", fold_case_and_accents(lit(search_term.strip()))).alias(
            "matches"
        ),
    )
