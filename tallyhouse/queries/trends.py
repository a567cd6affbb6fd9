"""Queries for voting trends across elections and rounds, and for clustering municipalities by voting pattern."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import clusters, history, transfers
from tallyhouse.warehouse import DataSource, Warehouse


def party_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each party's votes and vote share per municipality, office and election, along with turnout."""
    return Warehouse.of(spark, data).party_history()


def turnout_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each municipality's participation in every election, aggregated from its sections."""
    return Warehouse.of(spark, data).turnout_history()


def party_swing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the change in each party's vote share between a municipality's two latest first rounds."""
    return history.compute_party_swing(
        Warehouse.of(spark, data).party_history(with_turnout=False)
    )


def history_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarise each municipality's history.

    Includes the latest presidential leader, the party that led every governor race (if any) and the turnout range.
    """
    warehouse = Warehouse.of(spark, data)
    return history.summarise_history(
        warehouse.party_history(with_turnout=False), warehouse.turnout_history()
    )


def runoff_transfer_model(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate vote transfers from the first presidential round to the runoff choices using least squares."""
    return transfers.fit_runoff_transfer_model(
        Warehouse.of(spark, data)["section_votes"]
    )


def municipality_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group municipalities into five clusters per year by their first-round presidential results."""
    return clusters.cluster_municipalities(Warehouse.of(spark, data)["candidate_votes"])
