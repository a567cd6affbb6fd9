"""Vote extraction and consistency checks for decoded ballot-box reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, expr, inline, when

from tallyhouse.config import DEFAULT_CONFIG, SENATOR, ElectionConfig
from tallyhouse.functions.columns import is_in_codes, decode
from tallyhouse.functions.votes import (
    ANNULLED_NUMBER,
    BLANK_NUMBER,
    VOID_NUMBER,
    in_periods,
)
from tallyhouse.keys import OFFICE_COLUMN, PERIOD_KEY
from tallyhouse.operators.frames import collect_periods, union_by_name
from tallyhouse.operators.ranking import top_n_per_group

# Reports have no state column; the municipality code is enough to locate a section.
REPORT_SECTION_KEY = [*PERIOD_KEY, "cd_municipio", "nr_zona", "nr_secao"]

# Labels for the vote kind codes in report entries.
VOTE_KINDS = {
    1: "nominal",
    2: "branco",
    3: "nulo",
    4: "legenda",
    5: "cargo sem candidato",
    6: "nominal anulado",
    7: "legenda anulado",
}
# Vote kinds that keep their own ballot number in section_votes, and those that map to a reserved number.
_NUMBERED_KINDS = (1, 4)
_RESERVED_NUMBERS = {
    2: BLANK_NUMBER,
    3: VOID_NUMBER,
    6: ANNULLED_NUMBER,
    7: ANNULLED_NUMBER,
}


def receipt_sort_order(latest_first: bool) -> list[Column]:
    direction = desc if latest_first else asc
    return [direction("received_at"), direction("report_id")]


def one_report_per_section(reports: DataFrame, latest: bool = True) -> DataFrame:
    """Deduplicate to each section's latest report by receipt time and then ID, or its earliest if `latest` is false."""
    return top_n_per_group(
        reports, REPORT_SECTION_KEY, receipt_sort_order(latest)
    ).drop("list_order")


def explode_report_offices(reports: DataFrame) -> DataFrame:
    """Return one row per report and office, with its election, turnout and `entries` array."""
    return _explode_structs(_explode_structs(reports, "results"), "offices")


def explode_report_entries(reports: DataFrame) -> DataFrame:
    return _explode_structs(explode_report_offices(reports), "entries")


def flatten_report_votes(reports: DataFrame) -> DataFrame:
    """Flatten reports to one row per vote entry, decoding each vote kind to its label."""
    vote_kind = coalesce(decode("kind", VOTE_KINDS), col("kind").cast("string"))
    return explode_report_entries(reports).select(
        *(
            "report_id",
            "entry",
            *PERIOD_KEY,
            "cd_municipio",
            "nr_zona",
            "nr_local_votacao",
            "nr_secao",
        ),
        *("election_id", "eligible", "turnout", OFFICE_COLUMN),
        vote_kind.alias("vote_kind"),
        *("nr_partido", "nr_votavel", "votes"),
    )


def find_unbalanced_offices(
    reports: DataFrame, config: ElectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return offices whose votes don't sum to the turnout. Senate races are excluded, as voters cast one or two votes."""
    office_totals_df = explode_report_offices(reports).selectExpr(
        *(
            "report_id",
            "office_index",
            *REPORT_SECTION_KEY,
            "election_id",
            OFFICE_COLUMN,
            "turnout",
        ),
        "aggregate(entries.votes, 0L, (total, votes) -> total + votes) AS votes",
    )
    return office_totals_df.filter(
        config.covers_office()
        & expr(f"{OFFICE_COLUMN} != {SENATOR} AND votes != turnout")
    )


def audit_against_reports(
    current_reports: DataFrame,
    section_votes: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile `section_votes` with the reports, returning the ballot numbers whose vote counts differ.

    Sections without a report are ignored.
    """
    choice_key = [*REPORT_SECTION_KEY, OFFICE_COLUMN, "nr_votavel"]
    ballot_number = when(
        is_in_codes("kind", _NUMBERED_KINDS), col("nr_votavel")
    ).otherwise(decode("kind", _RESERVED_NUMBERS))
    reported_df = (
        explode_report_entries(current_reports)
        .withColumn("nr_votavel", ballot_number)
        .filter("nr_votavel IS NOT NULL")
        .select(*choice_key, "votes")
    )
    published_df = section_votes.filter(
        in_periods(collect_periods(current_reports))
    ).select(*choice_key, "qt_votos")
    mismatches_df = (
        union_by_name([reported_df, published_df])
        .filter(config.covers_office())
        .groupBy(*choice_key)
        .agg(
            expr("coalesce(sum(votes), 0) AS report_votes"),
            expr("coalesce(sum(qt_votos), 0) AS table_votes"),
        )
        .filter("report_votes != table_votes")
    )
    return mismatches_df.join(
        current_reports.select(*REPORT_SECTION_KEY, "report_id"), REPORT_SECTION_KEY
    ).selectExpr(
        *choice_key,
        "report_id",
        "report_votes",
        "table_votes",
        "table_votes - report_votes AS difference",
    )


def _explode_structs(df: DataFrame, array_column: str) -> DataFrame:
    return df.select("*", inline(array_column)).drop(array_column)
