"""Queries for official results, turnout and winners, computed from the zone tallies."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import results, turnout, winners
from tallyhouse.warehouse import DataSource, Warehouse

_STATUS_COLUMNS = ("ds_sit_tot_turno",)


def results_national(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the presidential results of each election, including votes cast abroad."""
    return Warehouse.of(spark, data).results_national()


def results_state(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each candidate's votes, share of valid votes and rank per state contest."""
    return Warehouse.of(spark, data).results_state()


def results_municipality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each candidate's votes, vote share and rank per municipality."""
    return Warehouse.of(spark, data).results_municipality()


def results_zone(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each candidate's votes, vote share and rank per zone within each municipality."""
    return Warehouse.of(spark, data).results_zone()


def party_results(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each party's total votes (candidate plus list), vote share and rank, per municipality and per zone."""
    return Warehouse.of(spark, data).party_results()


def turnout_levels(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return participation counts and rates at national, state, municipality and zone level."""
    return Warehouse.of(spark, data).turnout_levels()


def largest_electorates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five largest state electorates in each year's first presidential round."""
    return turnout.get_largest_electorates(
        Warehouse.of(spark, data).turnout_at("state")
    )


def top_candidates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top ten deputy candidates per municipality and zone, and the national top three for president."""
    warehouse = Warehouse.of(spark, data)
    return results.get_top_candidates(
        warehouse.results_national(labels=()),
        warehouse.results_municipality(labels=()),
        warehouse.results_zone(labels=()),
    )


def deputy_lists(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each state's deputy candidates, split into those displayed (the top 30 plus all elected) and the rest."""
    return results.build_deputy_lists(
        Warehouse.of(spark, data).results_state(labels=_STATUS_COLUMNS)
    )


def contest_outcome(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the outcome of each presidential election: elected, runoff or leading."""
    return results.determine_contest_outcome(
        Warehouse.of(spark, data).results_national(labels=_STATUS_COLUMNS)
    )


def state_winners(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the leading candidate in each state contest, or the leading party in deputy contests."""
    return Warehouse.of(spark, data).state_winners()


def area_winners(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the winner, vote share and abstention rate per municipality and state, bucketed into map bands."""
    return Warehouse.of(spark, data).area_winners()


def areas_won(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the municipalities won by each candidate or party."""
    warehouse = Warehouse.of(spark, data)
    return winners.areas_won(
        warehouse.municipal_winners(), warehouse.municipality_crosswalk()
    )


def contested_layers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the map layers available for each election, with the offices and states they cover."""
    return winners.get_contested_layers(
        Warehouse.of(spark, data).results_state(labels=())
    )
