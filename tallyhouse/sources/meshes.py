"""Read municipal boundary meshes (TopoJSON) into geometry and arc tables.

A single task streams each file and only splits it. The arcs and geometries are then distributed across
the cluster as JSON text, and their numeric values are parsed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json

from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise
from tallyhouse.sources.downloads import MESH_SOURCE, filter_by_source
from tallyhouse.sources.json_parts import JsonSelector, split_json

_GEOMETRY_SCHEMA = (
    "struct<type: string, arcs: string, properties: struct<codarea: string>>"
)
_STRUCTURE_PARTS = {
    "kind": JsonSelector("$.type"),
    "object": JsonSelector("$.objects.*"),
    "shape": JsonSelector("$.objects.*.geometries[*]", _GEOMETRY_SCHEMA),
}
# These are republished unchanged.
_COORDINATE_PARTS = {
    "transform": JsonSelector("$.transform", "binary"),
    "arc": JsonSelector("$.arcs[*]", "binary"),
}

_FAULT_SQL = """CASE WHEN any(root = 'absent') THEN 'absent'
                 WHEN any(root = 'unreadable') THEN 'unreadable'
                 WHEN count_if(kind = 'Topology') = 0 THEN 'not_a_topology'
                 WHEN count_if(part = 'object') != 1 THEN 'not_one_object'
                 WHEN count_if(part = 'shape') = 0 THEN 'no_geometry'
                 WHEN count_if(part = 'shape') > count(shape.properties.codarea) THEN 'missing_code' END AS fault"""


def mesh_parts(downloads: DataFrame, with_arcs: bool = True) -> DataFrame:
    """Parse and materialise the files. Pass the result as `parts` to get meshes and faults without reparsing."""
    return materialise(
        _split(downloads, _COORDINATE_PARTS if with_arcs else {}).hint(
            "rebalance", "url", "index"
        )
    )


def read_meshes(
    downloads: DataFrame, with_arcs: bool = True, parts: DataFrame | None = None
) -> DataFrame:
    """Return the parts of each valid mesh: a topology with exactly one object, whose geometries all have a code.

    `part` is `shape` (with `geometry_type` and `cd_ibge`), `arc` or `transform`. `index` is the position in the
    source array. `json` holds the arc indexes for a shape, and the raw JSON for other parts.
    """
    parts = mesh_parts(downloads, with_arcs) if parts is None else parts
    json_sql = (
        "coalesce(shape.arcs, string(arc), nullif(string(transform), 'null'))"
        if with_arcs
        else "shape.arcs"
    )
    valid_parts = join_summary(
        parts, _validate_meshes(parts).filter("fault IS NULL"), ["url"], "left_semi"
    )
    return valid_parts.filter(col("part").isin("shape", *_COORDINATE_PARTS)).selectExpr(
        *("url", "part", "index", f"{json_sql} AS json"),
        *(
            "shape.type AS geometry_type",
            "try_cast(shape.properties.codarea AS bigint) AS cd_ibge",
        ),
    )


def find_mesh_faults(downloads: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Return the invalid mesh files, each with the first validation check it failed."""
    return _validate_meshes(_split(downloads, {}) if parts is None else parts).filter(
        "fault IS NOT NULL"
    )


def mesh_geometries(meshes: DataFrame) -> DataFrame:
    """Return one row per geometry, with its gazetteer code and its arc indexes nested by polygon and ring."""
    polygons_sql = """CASE geometry_type WHEN 'Polygon' THEN array(from_json(json, 'array<array<int>>'))
                                     WHEN 'MultiPolygon' THEN from_json(json, 'array<array<array<int>>>') END"""
    shapes = meshes.filter("part = 'shape'")
    return shapes.selectExpr(
        "url",
        "index AS geometry",
        "cd_ibge",
        "geometry_type",
        f"{polygons_sql} AS polygons",
    )


def extract_mesh_arcs(meshes: DataFrame) -> DataFrame:
    """Return one row per arc, with its stored `positions` and its file's `transform` (null if there is none)."""
    transforms = meshes.filter("part = 'transform'").select(
        "url",
        from_json("json", "scale array<double>, translate array<double>").alias(
            "transform"
        ),
    )
    arcs = join_summary(meshes.filter("part = 'arc'"), transforms, ["url"], "left")
    return arcs.selectExpr(
        "url",
        "transform",
        "index AS arc",
        "from_json(json, 'array<array<double>>') AS positions",
    )


def _split(downloads: DataFrame, extra_parts: dict[str, JsonSelector]) -> DataFrame:
    return split_json(
        filter_by_source(downloads, MESH_SOURCE),
        ["url"],
        **_STRUCTURE_PARTS,
        **extra_parts,
    )


def _validate_meshes(parts: DataFrame) -> DataFrame:
    return parts.groupBy("url").agg(expr(_FAULT_SQL))
