"""Input table schemas and providers."""

import os
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.layouts import STAGED

SCHEMAS = {
    **{layout.table: layout.schema for layout in STAGED},
    "gazetteer": "cd_ibge bigint, nm_municipio string, sg_uf string",
    "name_overrides": "cd_ibge bigint, sg_uf string, nm_tse string, sem_poligono boolean",
    "source_files": (
        "url string, fonte string, ano int, tamanho bigint, sha256 string, baixado_em timestamp, "
        "content binary"
    ),
    "ballot_reports": "report_id bigint, ano int, turno int, received_at timestamp, content binary",
    "release_files": "release_id bigint, path string, content binary",
}


class Tables(Protocol):
    """Interface for looking up tables by name, implemented by `ParquetFolder`, `Store` and `Draft`."""

    spark: SparkSession

    def __contains__(self, name: str) -> bool: ...

    def table(self, name: str) -> DataFrame: ...


class ParquetFolder:
    """A folder that stores each input table as `<name>.parquet`, either a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = os.fspath(folder)

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema. Other columns, including personal data, are not read."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def table_as_stored(self, name: str) -> DataFrame:
        """Read the table with the merged schema of its files, for auditing."""
        return self.spark.read.option("mergeSchema", "true").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
