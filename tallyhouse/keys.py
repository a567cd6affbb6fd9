"""Key columns that identify elections, areas and contests.

A *period* is one round of one year's election. An *area* is identified by a tuple of key columns, from
the whole nation (an empty key) down to a polling section. A *contest* is one office in one area and period.
"""

from typing import NamedTuple

AreaKey = tuple[str, ...]

PERIOD_KEY = ("ano", "turno")
OFFICE_COLUMN = "cd_cargo"

NATION_KEY: AreaKey = ()
STATE_KEY: AreaKey = ("sg_uf",)
MUNICIPALITY_KEY: AreaKey = (*STATE_KEY, "cd_municipio")
# A zone number can span several municipalities, so the zone key always includes the municipality.
ZONE_KEY: AreaKey = (*MUNICIPALITY_KEY, "nr_zona")
SECTION_KEY: AreaKey = (*ZONE_KEY, "nr_secao")
POLLING_PLACE_KEY: AreaKey = (*ZONE_KEY, "nr_local_votacao")
NEIGHBOURHOOD_KEY: AreaKey = (*MUNICIPALITY_KEY, "neighbourhood")

# Values of sg_uf that are not states.
ABROAD = "ZZ"
WHOLE_COUNTRY = "BR"


class Period(NamedTuple):
    year: int
    round: int

    def __str__(self) -> str:
        return f"{self.year}/{self.round}"


def period_area_key(area_key: AreaKey) -> list[str]:
    """Return the key columns that identify an area within a period."""
    return [*PERIOD_KEY, *area_key]


def contest_area_key(area_key: AreaKey) -> list[str]:
    """Return the key columns that identify a contest: period, area and office."""
    return [*PERIOD_KEY, *area_key, OFFICE_COLUMN]
