"""Queries for municipality codes, boundaries, and regions grouped by zone or winner."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import crosswalk, geometry, regions
from tallyhouse.sources.meshes import extract_mesh_arcs, mesh_geometries
from tallyhouse.warehouse import DataSource, Warehouse


def municipality_crosswalk(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match electoral municipality codes to gazetteer codes by state and name, applying manual overrides."""
    return Warehouse.of(spark, data).municipality_crosswalk()


def crosswalk_suggestions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Suggest the closest gazetteer names for unmatched municipalities, as candidates for manual overrides."""
    warehouse = Warehouse.of(spark, data)
    return crosswalk.suggest_crosswalk_matches(
        warehouse.municipality_crosswalk(), warehouse["gazetteer"]
    )


def municipality_directory(
    spark: SparkSession, data: DataSource, term: str = " SAO "
) -> DataFrame:
    """List each state's municipalities in alphabetical order, flagging names that contain `term`."""
    warehouse = Warehouse.of(spark, data)
    return crosswalk.build_municipality_directory(
        warehouse["gazetteer"],
        warehouse.mesh_geometries(),
        warehouse.municipality_crosswalk(),
        term,
    )


def areas_without_polygon(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return municipalities that have results but are known to lack a polygon, so that a map can list them."""
    return crosswalk.find_areas_without_polygon(
        Warehouse.of(spark, data).municipality_crosswalk()
    )


def area_extents(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the bounding box of each state and of the country."""
    return geometry.area_extents(*_load_attributes_and_arcs(Warehouse.of(spark, data)))


def boundary_arcs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the arcs that form state borders and the national outline."""
    return geometry.boundary_arcs(*_load_attributes_and_arcs(Warehouse.of(spark, data)))


def state_border_lines(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return state borders and the national outline as continuous lines for rendering."""
    return geometry.border_lines(boundary_arcs(spark, data))


def shared_zones(spark: SparkSession, data: DataSource) -> DataFrame:
    """For each zone of a municipality, count the other municipalities it serves."""
    warehouse = Warehouse.of(spark, data)
    return regions.shared_zones(warehouse["zone_totals"], warehouse.config)


def zone_networks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the smallest groups of municipalities within which zone and municipality results are comparable."""
    return regions.zone_networks(Warehouse.of(spark, data)["zone_totals"])


def winner_regions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the contiguous regions won by the same presidential candidate."""
    warehouse = Warehouse.of(spark, data)
    map_codes_df = crosswalk.get_canonical_map_codes(warehouse.municipality_crosswalk())
    return regions.winner_regions(
        warehouse.municipal_winners(), map_codes_df, warehouse.mesh_geometries()
    )


def _load_attributes_and_arcs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    meshes_df = warehouse.meshes()
    return geometry.mesh_attributes(
        mesh_geometries(meshes_df), warehouse["gazetteer"]
    ), extract_mesh_arcs(meshes_df)
