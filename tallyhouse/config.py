"""Configuration of the supported elections and offices."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.functions.columns import is_in_codes
from tallyhouse.keys import OFFICE_COLUMN, Period


class Office(NamedTuple):
    code: int
    name: str
    layer: str
    proportional: bool


# The offices contested in a general election, each with its map layer.
OFFICES = (
    Office(1, "Presidente", "presidente", False),
    Office(3, "Governador", "governador", False),
    Office(5, "Senador", "senador", False),
    Office(6, "Deputado Federal", "deputado-federal", True),
    Office(7, "Deputado Estadual", "deputado-estadual", True),
    Office(8, "Deputado Distrital", "deputado-estadual", True),
)
PRESIDENT, GOVERNOR, SENATOR = 1, 3, 5
MAJORITARIAN_OFFICE_CODES = tuple(
    office.code for office in OFFICES if not office.proportional
)
PROPORTIONAL_OFFICE_CODES = tuple(
    office.code for office in OFFICES if office.proportional
)
LAYERS = tuple(dict.fromkeys(office.layer for office in OFFICES))

FIRST_ROUND, RUN_OFF = ROUNDS = (1, 2)


@dataclass(frozen=True)
class ElectionConfig:
    """The election years and offices to process. All other rows are excluded from every result.

    `expected_states` lists the states that a first round must cover. It defaults to those in the gazetteer.
    """

    years: tuple[int, ...] = (2018, 2022, 2026)
    two_seat_senate_years: tuple[int, ...] = (2018, 2026)
    offices: tuple[int, ...] = MAJORITARIAN_OFFICE_CODES + PROPORTIONAL_OFFICE_CODES
    expected_states: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the config from a JSON object with any subset of the fields, such as `{"years": [2026, 2030]}`."""
        fields = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(**{name: tuple(values) for name, values in fields.items()})

    def __post_init__(self) -> None:
        if unknown := set(self.offices) - {office.code for office in OFFICES}:
            raise ValueError(f"Unknown offices: {sorted(unknown)}")

    @property
    def periods(self) -> list[Period]:
        """All configured (year, round) periods in chronological order."""
        return [
            Period(year, round_number)
            for year in sorted(self.years)
            for round_number in ROUNDS
        ]

    def require(self, period: Period) -> None:
        if period not in self.periods:
            raise ValueError(
                f"{period} is not a configured election: years {self.years}, rounds {ROUNDS}"
            )

    def covers_office(self) -> Column:
        return is_in_codes(OFFICE_COLUMN, self.offices)

    def covers(self) -> Column:
        """Return a predicate matching the configured years and offices. It is pushed down to the scan."""
        return is_in_codes("ano", self.years) & self.covers_office()

    def votes_per_voter(self) -> Column:
        """Return 2 for Senate contests that fill two seats, otherwise 1."""
        is_two_seat = is_in_codes(OFFICE_COLUMN, [SENATOR]) & is_in_codes(
            "ano", self.two_seat_senate_years
        )
        return when(is_two_seat, 2).otherwise(1)


DEFAULT_CONFIG = ElectionConfig()
