"""Jobs that each write one kind of JSON document and return the documents' content as rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.documents import (
    history,
    map_layer,
    mesh,
    municipality,
    national,
    sections,
    state,
    state_detail,
)
from tallyhouse.documents.shapes import Documents
from tallyhouse.queries.outputs import resolve_output_uri, save_report
from tallyhouse.sources.meshes import find_mesh_faults
from tallyhouse.storage.file_sink import write_files
from tallyhouse.storage.folders import Folder
from tallyhouse.warehouse import DataSource, Warehouse


def doc_national(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write each election's national document: presidential ranking with photos, turnout and state winners."""
    return _write(national.build, spark, data, output)


def doc_state(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write each state's document: all offices with their ranked candidates and turnout."""
    return _write(state.build, spark, data, output)


def doc_map_layer(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write the compact map layers. Returns one row per municipality or state cell."""
    return _write(map_layer.build, spark, data, output)


def doc_state_detail(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write the drill-down document for each state and layer. Returns one row per municipality or zone block."""
    return _write(state_detail.build, spark, data, output)


def doc_municipality(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write each municipality's detail document. Returns one row per office and municipality, zone or polling place."""
    return _write(municipality.build, spark, data, output)


def doc_sections(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write each municipality's document of section counts and votes. Returns one row per section."""
    return _write(sections.build, spark, data, output)


def doc_history(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write each municipality's document of party results and turnout across all elections."""
    return _write(history.build, spark, data, output)


def mesh_attributes(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Write the valid meshes with each polygon's code, name and state. Invalid files are recorded in `mesh_faults`."""
    output = resolve_output_uri(spark, output, "meshes")
    save_report(
        "mesh_faults",
        find_mesh_faults(Warehouse.of(spark, data)["source_files"]),
        output,
    )
    return _write(mesh.build, spark, data, output)


def winner_dictionary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each map layer's legend: the index, key, number, name and party of its winners. Writes no files."""
    warehouse = Warehouse.of(spark, data)
    return map_layer.winner_dictionary(warehouse, map_layer.area_visits(warehouse))


def _write(
    build: Callable[[Warehouse], Documents],
    spark: SparkSession,
    data: DataSource,
    output: str | None,
) -> DataFrame:
    documents = build(Warehouse.of(spark, data))
    write_files(
        documents.pieces,
        Folder(resolve_output_uri(spark, output, "documents")),
        documents.tasks,
    )
    return documents.rows
