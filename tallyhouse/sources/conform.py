"""Conform raw CSV rows to the staged schema: cast strictly, filter to scope and apply the national fallback."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, every, expr, lit, when

from tallyhouse.config import DEFAULT_CONFIG, ROUNDS, ElectionConfig
from tallyhouse.functions.columns import is_in_codes, decode, row_count
from tallyhouse.functions.votes import is_presidential
from tallyhouse.keys import MUNICIPALITY_KEY, OFFICE_COLUMN, period_area_key
from tallyhouse.operators.joins import join_summary
from tallyhouse.sources.layouts import Field, Layout
from tallyhouse.sources.zipped_csv import RECALLED, read_text_rows

ORDINARY_ELECTION = 2
NATIONAL_MEMBER_SUFFIX = "_BR.csv"

_NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.,][0-9]+)?",
}


def read_records(downloads: DataFrame, layout: Layout) -> DataFrame:
    """Read the layout's source as typed records, with provenance columns and a `fault` code for invalid rows.

    Callers must discard all records from archives returned by `get_corrupt_archive_markers`.
    """
    return cast_numeric_columns(read_text_rows(downloads, layout), layout)


def cast_numeric_columns(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Cast the numeric columns, setting `fault` to `bad_value` on rows with a malformed number."""
    numeric_fields = [
        field for field in layout.fields if field.type in _NUMBER_PATTERNS
    ]
    renamed_df = raw_df.withColumnsRenamed(
        {field.name: f"text_{field.name}" for field in numeric_fields}
    )
    typed_df = renamed_df.selectExpr(
        "*",
        *(f"{_parse_number_sql(field)} AS {field.name}" for field in numeric_fields),
    )
    malformed_sql = ", ".join(
        f"if({f.name} IS NULL AND text_{f.name} IS NOT NULL, '{f.name}', NULL)"
        for f in numeric_fields
    )
    return typed_df.withColumn(
        "malformed", expr(f"concat_ws(',', {malformed_sql})")
    ).selectExpr(
        *("url", "archive_year", "member"),
        "if(malformed = '', fault, 'bad_value') AS fault",
        "if(malformed = '', fault_columns, malformed) AS fault_columns",
        *layout.columns,
    )


def is_loadable_record(
    layout: Layout, config: ElectionConfig = DEFAULT_CONFIG
) -> Column:
    """Return a predicate for valid records of a configured office in an ordinary election of the archive's year."""
    condition = expr("fault IS NULL AND ano = archive_year") & is_in_codes(
        "turno", ROUNDS
    )
    if "cd_tipo_eleicao" in layout.columns:
        condition &= expr(
            f"cd_tipo_eleicao IS NULL OR cd_tipo_eleicao = {ORDINARY_ELECTION}"
        )
    if OFFICE_COLUMN in layout.columns:
        condition &= config.covers_office()
    if layout.offices:
        condition &= is_in_codes(OFFICE_COLUMN, layout.offices)
    return condition


def get_corrupt_archive_markers(records: DataFrame) -> DataFrame:
    """Return the marker rows for archives found to be corrupt after some of their records were read."""
    return records.filter(col("fault") == RECALLED)


def is_fallback(layout: Layout) -> Column:
    """Return a predicate for records that are used only where the state files have no presidential rows."""
    return _is_national_member() & lit(layout.national_fallback)


def to_staged_rows(valid_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert loadable records to staged table rows, without deduplicating."""
    if layout.national_fallback:
        valid_df = valid_df.filter(~_is_national_member()).unionByName(
            get_fallback_records(valid_df)
        )
    return valid_df.select(*layout.columns)


def get_fallback_records(valid_df: DataFrame) -> DataFrame:
    """Return the national file's presidential records for municipalities that have none in the state files."""
    join_keys = period_area_key(MUNICIPALITY_KEY)
    presidential_df = valid_df.filter(is_presidential())
    covered_keys_df = (
        presidential_df.filter(~_is_national_member()).select(*join_keys).distinct()
    )
    return join_summary(
        presidential_df.filter(_is_national_member()),
        covered_keys_df,
        join_keys,
        "left_anti",
        nulls_match=True,
    )


def fallback_use(valid_df: DataFrame) -> DataFrame:
    """Return the periods and municipalities whose presidential rows came from the national file."""
    grouped = valid_df.filter(is_presidential()).groupBy(
        *period_area_key(MUNICIPALITY_KEY)
    )
    counts_df = grouped.agg(
        row_count(), every(_is_national_member()).alias("fell_back")
    )
    return counts_df.filter("fell_back").drop("fell_back")


def faults(records: DataFrame, layout: Layout) -> DataFrame:
    """Summarise rejected input by URL, member, fault and column. Cell values are never included.

    Every fault is an `error` that must abort the load, except a missing optional source, which is a `warning`.
    An archive found to be corrupt mid-read is reported only as `unreadable`. `records` may be pre-aggregated,
    with counts in `row_count`.
    """
    row_count_sql = "row_count" if "row_count" in records.columns else "1"
    is_unreadable = col("fault") == "unreadable"
    faults_df = (
        records.filter("fault IS NOT NULL")
        .replace(RECALLED, "unreadable", ["fault"])
        .selectExpr(
            "*", "explode(split(coalesce(fault_columns, ''), ',')) AS column_name"
        )
        .groupBy(
            "url", "member", "fault", "column_name", col("archive_year").alias("ano")
        )
        .agg(
            expr(
                f"sum(if(fault IN ('bad_value', 'ragged_row'), {row_count_sql}, 0)) AS bad_rows"
            )
        )
        .withColumn(
            "stands",
            is_unreadable == bool_or(is_unreadable).over(Window.partitionBy("url")),
        )
        .filter("stands")
        .drop("stands")
    )
    is_warning = col("fault").isin("absent", "no_member") & lit(layout.optional)
    header_hints = {
        field.name: f"{layout.table}.{field.name} needs one of the headers {', '.join(field.headers)}"
        for field in layout.fields
        if field.required
    }
    return faults_df.withColumns(
        {
            "severity": when(is_warning, "warning").otherwise("error"),
            "message": when(
                col("fault") == "missing_column", decode("column_name", header_hints)
            ),
        }
    )


def _parse_number_sql(field: Field) -> str:
    """Build a SQL expression that parses the field as a number, giving null if it is malformed or out of range."""
    text_col = f"text_{field.name}"
    normalised_sql = (
        f"replace({text_col}, ',', '.')" if field.type == "double" else text_col
    )
    return rf"if({text_col} RLIKE r'\A{_NUMBER_PATTERNS[field.type]}\z', try_cast({normalised_sql} AS {field.type}), NULL)"


def _is_national_member() -> Column:
    return col("member").endswith(NATIONAL_MEMBER_SUFFIX)
