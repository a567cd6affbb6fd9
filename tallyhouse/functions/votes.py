"""Column expressions and predicates for the staged vote tables."""

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql.functions import coalesce, desc, expr, rank

from tallyhouse.config import (
    MAJORITARIAN_OFFICE_CODES,
    OFFICES,
    PRESIDENT,
    PROPORTIONAL_OFFICE_CODES,
)
from tallyhouse.functions.columns import is_in_codes, decode
from tallyhouse.keys import OFFICE_COLUMN, Period

# Maps each participation count to its source column in zone_totals and section_totals.
PARTICIPATION_COLUMNS = {
    "eligible": "qt_aptos",
    "turnout": "qt_comparecimento",
    "abstentions": "qt_abstencoes",
    "blank": "qt_votos_brancos",
    "void": "qt_votos_nulos",
}

# Reserved ballot numbers that do not identify a candidate or party.
BLANK_NUMBER = 95
VOID_NUMBER = 96
ANNULLED_NUMBER = 97


def counted_votes() -> Column:
    """Return a candidate_votes row's valid votes, or its total for older schemas that lack a valid count."""
    return coalesce("qt_votos_nominais_validos", "qt_votos_nominais")


def valid_votes() -> Column:
    """Return a zone_totals row's valid votes, falling back to candidate plus list votes for older schemas."""
    return expr(
        "coalesce(qt_votos_validos, bigint(qt_votos_nominais) + coalesce(qt_votos_legenda, 0))"
    )


def participation_sums(nulls_as_zero: bool = False) -> list[Column]:
    """Return sum aggregates for the five participation counts of a totals table."""
    template = "coalesce(sum({}), 0) AS `{}`" if nulls_as_zero else "sum({}) AS `{}`"
    return [
        expr(template.format(source, name))
        for name, source in PARTICIPATION_COLUMNS.items()
    ]


def rank_by_votes(contest_key: Iterable[str]) -> Column:
    """Rank rows within each contest by `votes` descending, nulls last. Ties share a rank and leave a gap."""
    return rank().over(Window.partitionBy(*contest_key).orderBy(desc("votes")))


def in_periods(periods: Iterable[Period]) -> Column:
    predicates = [
        f"(ano = {year:d} AND turno = {round_number:d})"
        for year, round_number in periods
    ]
    return expr(" OR ".join(predicates) or "false")


def is_presidential() -> Column:
    return is_in_codes(OFFICE_COLUMN, [PRESIDENT])


def is_majoritarian() -> Column:
    return is_in_codes(OFFICE_COLUMN, MAJORITARIAN_OFFICE_CODES)


def is_proportional() -> Column:
    return is_in_codes(OFFICE_COLUMN, PROPORTIONAL_OFFICE_CODES)


def office_name() -> Column:
    return decode(OFFICE_COLUMN, {office.code: office.name for office in OFFICES})


def office_layer() -> Column:
    return decode(OFFICE_COLUMN, {office.code: office.layer for office in OFFICES})
