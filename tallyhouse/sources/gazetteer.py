"""Read the statistics office's municipality gazetteer, downloaded as JSON arrays."""

from pyspark.sql import DataFrame

from tallyhouse.runtime import materialise
from tallyhouse.sources.downloads import GAZETTEER_SOURCE, filter_by_source
from tallyhouse.sources.json_parts import JsonSelector, split_json

# The municipality code may be a number or a string of digits, so it is read as a string.
_ENTRY_SELECTOR = JsonSelector(
    "$[*]",
    "struct<`municipio-id`: string, `municipio-nome`: string, `UF-sigla`: string>",
)


def gazetteer_parts(downloads: DataFrame) -> DataFrame:
    """Parse and materialise the files. Pass the result as `parts` to get entries and faults without reparsing."""
    return materialise(_split(downloads))


def read_gazetteer(downloads: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Return one row per entry in each readable file, with text values unmodified."""
    entries = (
        (_split(downloads) if parts is None else parts)
        .filter("part = 'entry'")
        .hint("rebalance")
    )
    return entries.selectExpr(
        "try_cast(entry.`municipio-id` AS bigint) AS cd_ibge",
        "entry.`municipio-nome` AS nm_municipio",
        "entry.`UF-sigla` AS sg_uf",
    )


def find_gazetteer_faults(
    downloads: DataFrame, parts: DataFrame | None = None
) -> DataFrame:
    """Return the files that are `absent` or `unreadable` (not a JSON array)."""
    invalid_files = (_split(downloads) if parts is None else parts).filter(
        "root != 'array'"
    )
    return invalid_files.selectExpr(
        "url", "if(root = 'absent', root, 'unreadable') AS fault"
    )


def _split(downloads: DataFrame) -> DataFrame:
    return split_json(
        filter_by_source(downloads, GAZETTEER_SOURCE), ["url"], entry=_ENTRY_SELECTOR
    )
