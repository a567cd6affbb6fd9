"""Read results from published releases, accepting only documents verified against a manifest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.votes import office_layer
from tallyhouse.keys import OFFICE_COLUMN, PERIOD_KEY
from tallyhouse.operators.frames import union_by_name, union_with_label
from tallyhouse.operators.joins import join_summary
from tallyhouse.sources.json_parts import JsonSelector, split_json
from tallyhouse.sources.manifests import (
    listed_files,
    listed_periods,
    of_current_version,
    read_manifests,
)

# Capture groups: year, round, state (state documents), then state and layer (municipal documents).
_RESULT_PATH_PATTERN = (
    r"\A([0-9]+)/([0-9]+)/(?:brasil|uf/([^/]+)|municipios/([^/]+)/([^/]+))\.json\z"
)
# Leaf fields are read as strings so that a single type mismatch doesn't discard the whole array.
_CANDIDATES_SCHEMA = "array<struct<numero: string, nome: string, partido: string, votos: string, pct: string>>"
_PARTS = {
    "nation": JsonSelector("$.presidente.candidatos", _CANDIDATES_SCHEMA),
    "race": JsonSelector(
        "$.cargos[*]", f"struct<codigo: string, candidatos: {_CANDIDATES_SCHEMA}>"
    ),
    "area": JsonSelector(
        "$.municipios.*", "struct<total: struct<votos: array<array<string>>>>"
    ),
    "labels": JsonSelector("$.votaveis.*", "struct<nome: string, partido: string>"),
}
_FILE_KEY = ["release_id", "path"]
_FAULT_SQL = """CASE WHEN actual IS NULL THEN 'missing'
                 WHEN listed IS NULL OR period_listed IS NULL THEN 'unlisted'
                 WHEN actual != listed THEN 'altered'
                 WHEN root = 'unreadable' THEN 'unparsable' END AS fault"""


def read_result_documents(release_files: DataFrame) -> DataFrame:
    """Read the national, state and municipal documents present or listed in current-version releases.

    A valid document yields one row per ranking, office, municipality and label. An invalid one yields a single
    row with its `fault`: `missing`, `unlisted` (the file or its period), `altered` or `unparsable`.
    """
    manifests = read_manifests(release_files)
    is_result = col("path").rlike(_RESULT_PATH_PATTERN)
    expected_files = (
        listed_files(manifests)
        .filter(is_result)
        .withColumnRenamed("sha256", "listed")
        .distinct()
    )
    actual_files = release_files.filter(is_result).withColumn(
        "actual", sha2("content", 256)
    )
    parts = join_summary(
        split_json(actual_files, [*_FILE_KEY, "actual"], **_PARTS),
        expected_files,
        _FILE_KEY,
        "left",
    )
    year, round_number, state, municipal_state, layer = (
        nullif(regexp_extract("path", _RESULT_PATH_PATTERN, group), lit(""))
        for group in range(1, 6)
    )
    files = union_by_name(
        [parts, expected_files.join(actual_files, _FILE_KEY, "left_anti")]
    ).select(
        "*",
        *alias_columns(ano=year.try_cast("int"), turno=round_number.try_cast("int")),
        *alias_columns(sg_uf=coalesce(state, municipal_state), layer=layer),
    )
    periods = listed_periods(manifests).withColumn("period_listed", lit(True))
    return (
        join_summary(
            of_current_version(files, manifests),
            periods,
            ["release_id", *PERIOD_KEY],
            "left",
        )
        .selectExpr(
            *_FILE_KEY,
            *PERIOD_KEY,
            "layer",
            "sg_uf",
            "part",
            "key",
            *_PARTS,
            _FAULT_SQL,
        )
        .filter("fault IS NULL OR part IS NULL")
    )


def flatten_results(documents: DataFrame) -> DataFrame:
    """Flatten valid `read_result_documents` output to one row per listed candidate or party, as published."""
    valid_docs = documents.filter("fault IS NULL")
    id_columns = ["release_id", *PERIOD_KEY, "layer", "sg_uf"]

    def explode_candidates(df: DataFrame, ranking_column: str) -> DataFrame:
        entries = df.select(
            *id_columns, posexplode(ranking_column).alias("item", "entry")
        )
        return entries.select(*id_columns, "item", "entry.*").withColumnRenamed(
            "numero", "chave"
        )

    national_docs = valid_docs.filter("sg_uf IS NULL").withColumn(
        "layer", lit("presidente")
    )
    state_races = (
        valid_docs.filter("sg_uf IS NOT NULL AND layer IS NULL")
        .select(*id_columns, "race.*")
        .withColumn(OFFICE_COLUMN, col("codigo").try_cast("int"))
        .withColumn("layer", office_layer())
    )
    municipal_docs = valid_docs.filter("layer IS NOT NULL")
    labels = municipal_docs.filter("part = 'labels'").withColumnRenamed("key", "chave")
    join_key = [*_FILE_KEY, "chave"]
    municipal_results = (
        municipal_docs.withColumnRenamed("key", "cd_ibge")
        .select(
            *id_columns,
            "path",
            "cd_ibge",
            posexplode("area.total.votos").alias("item", "entry"),
        )
        .withColumns(
            {
                name: get("entry", index)
                for index, name in enumerate(("chave", "votos", "pct"))
            }
        )
        .join(
            labels.dropDuplicates(join_key).select(*join_key, "labels.*"),
            join_key,
            "left",
        )
    )
    results_by_level = {
        "nation": explode_candidates(national_docs, "nation"),
        "state": explode_candidates(state_races, "candidatos"),
        "municipality": municipal_results,
    }
    return union_with_label("level", results_by_level).selectExpr(
        *(
            "release_id",
            "level",
            *PERIOD_KEY,
            "layer",
            "sg_uf",
            "try_cast(cd_ibge AS bigint) AS cd_ibge",
            "item",
        ),
        *(
            "chave",
            "nome",
            "partido",
            "try_cast(votos AS bigint) AS votos",
            "try_cast(pct AS double) AS pct",
        ),
    )
