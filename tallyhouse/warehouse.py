"""Every derived table, defined once over a set of input tables."""

import os
from collections.abc import Callable, Hashable, Sequence
from functools import wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import is_in_codes
from tallyhouse.functions.votes import in_periods, office_name
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    PERIOD_KEY,
    POLLING_PLACE_KEY,
    SECTION_KEY,
    STATE_KEY,
    ZONE_KEY,
    AreaKey,
    Period,
    contest_area_key,
    period_area_key,
)
from tallyhouse.operators import (
    choices,
    crosswalk,
    history,
    places,
    results,
    turnout,
    winners,
)
from tallyhouse.operators.frames import (
    repartition_by_keys,
    create_literal_df,
    collect_periods,
    union_with_label,
    estimate_task_count,
)
from tallyhouse.operators.joins import broadcast_if_small, fits_broadcast
from tallyhouse.runtime import materialise, materialise_as_parquet
from tallyhouse.sources import downloads, meshes, photos, readiness
from tallyhouse.sources.tables import ParquetFolder, Tables

# The tables that a refresh stores. Each is the `Warehouse` method of that name.
MARTS = (
    "choices_section",
    "choices_place",
    "choices_zone",
    "choices_municipality",
    "party_history",
    "results_zone",
    "results_municipality",
    "results_state",
    "results_national",
    "party_results",
    "turnout_section",
    "turnout_history",
    "turnout_levels",
    "municipality_crosswalk",
    "offices",
)


def derived(define: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give the stored table of the method's name if there is one, and else the method's plan.

    A method's arguments only narrow what is computed, so the stored table can always stand in.
    """

    @wraps(define)
    def stored_or_planned(warehouse: "Warehouse", **narrowing: Hashable) -> DataFrame:
        if define.__name__ in warehouse.tables:
            return warehouse[define.__name__]
        return warehouse.once(
            (define.__name__, *narrowing.items()),
            lambda: define(warehouse, **narrowing),
        )

    return stored_or_planned


class Warehouse:
    """The input tables by name (`warehouse["zone_totals"]`) and the tables derived from them.

    Asking for fewer labels, where a method allows it, keeps those columns out of the scan. A job that
    needs section results at several levels sets `share_sums`: section_votes is then summed
    once, by place, and all of them roll up from that.
    """

    def __init__(
        self,
        tables: Tables,
        config: ElectionConfig = DEFAULT_CONFIG,
        share_sums: bool = False,
    ):
        self.tables = tables
        self.config = config
        self.share_sums = share_sums
        self.spark = tables.spark
        self._frames: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Warehouse":
        """`data` itself if it is a warehouse, and else that folder of input tables with the default calendar."""
        return data if isinstance(data, Warehouse) else cls(ParquetFolder(spark, data))

    def __getitem__(self, name: str) -> DataFrame:
        return self.once(name, lambda: self.tables.table(name))

    def once[T](self, key: Hashable, make: Callable[[], T]) -> T:
        """The value remembered under `key`. Of several threads that need it, only one makes it."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._frames:
                self._frames[key] = make()
            return self._frames[key]

    def computed(self, name: str) -> DataFrame:
        """A derived table that is cheap to read many times, because it is stored or materialised."""
        if name in self.tables:
            return self[name]
        return self.once(("computed", name), lambda: materialise(getattr(self, name)()))

    def tasks(self, name: str) -> int:
        """How many tasks should share the work on an input table."""
        return estimate_task_count(
            self.once(("row_count", name), lambda: self._row_count(name))
        )

    def by_area(self, rows: DataFrame, area: AreaKey) -> DataFrame:
        """Cluster section results by period and area. Two frames clustered alike join without a shuffle."""
        return repartition_by_keys(
            rows, period_area_key(area), self.tasks("section_votes")
        )

    # Official results

    @derived
    def offices(self) -> DataFrame:
        """Each configured year and office, with its name and votes per voter."""
        pairs = [
            (year, office)
            for year in self.config.years
            for office in self.config.offices
        ]
        return create_literal_df(
            self.spark, pairs, "ano int, cd_cargo int"
        ).withColumns(
            {
                "office_name": office_name(),
                "votes_per_voter": self.config.votes_per_voter(),
            }
        )

    @derived
    def results_zone(
        self, *, labels: Sequence[str] = results.LOCAL_LABELS
    ) -> DataFrame:
        return self._candidate_results(ZONE_KEY, labels)

    @derived
    def results_municipality(
        self, *, labels: Sequence[str] = results.LOCAL_LABELS
    ) -> DataFrame:
        return self._candidate_results(MUNICIPALITY_KEY, labels)

    @derived
    def results_state(
        self, *, labels: Sequence[str] = results.FULL_LABELS
    ) -> DataFrame:
        return self._candidate_results(STATE_KEY, labels)

    @derived
    def results_national(
        self, *, labels: Sequence[str] = results.FULL_LABELS
    ) -> DataFrame:
        return results.compute_national_results(
            self.results_state(labels=labels), self["zone_totals"], self.config
        )

    @derived
    def party_results(
        self, *, labels: Sequence[str] = results.PARTY_LABELS
    ) -> DataFrame:
        tasks = self.tasks("party_votes")
        by_level = {
            level: results.party_results(
                self["party_votes"],
                self["zone_totals"],
                area,
                labels,
                self.config,
                tasks,
            )
            for level, area in (("zone", ZONE_KEY), ("municipality", MUNICIPALITY_KEY))
        }
        return union_with_label("level", by_level)

    @derived
    def turnout_levels(
        self, *, levels: Sequence[str] = tuple(turnout.LEVELS)
    ) -> DataFrame:
        return turnout.turnout_levels(self["zone_totals"], levels, self.config)

    def turnout_at(self, *levels: str) -> DataFrame:
        """Only the given levels of `turnout_levels`."""
        return self.turnout_levels(levels=levels).filter(col("level").isin(*levels))

    def municipal_parties(self) -> DataFrame:
        return self.party_results(labels=()).filter("level = 'municipality'")

    @derived
    def state_winners(self) -> DataFrame:
        return self._leaders("state").drop("level", "cd_municipio")

    @derived
    def municipal_winners(self) -> DataFrame:
        return winners.resolve_winners(self._leaders("municipality")).drop("level")

    @derived
    def area_winners(self) -> DataFrame:
        return winners.resolve_winners(self._leaders(*winners.LEVELS))

    # Results from the sections

    @derived
    def roster(self) -> DataFrame:
        """The lookup that classifies section votes. It is computed and measured on first use."""
        return broadcast_if_small(choices.build_ballot_roster(self["candidate_votes"]))

    def choice_sums(
        self, area: AreaKey, named: bool, one_name: bool = False
    ) -> DataFrame:
        """Classified section votes, summed and clustered by place or larger area. Leaving the names out is cheaper.

        Classes, parties and ballot names are added last, so that no shuffle carries them. `one_name` is for callers
        that prefer the ballot name: where there is one, `nm_votavel` may be emptied before the shuffles.
        """
        votes = (
            self.once("place_sums", self._stored_place_sums)
            if self.share_sums
            else self._votes()
        )
        # A roster that is too large to broadcast would cost another shuffle of all the votes.
        if one_name and self.once("roster_fits", lambda: fits_broadcast(self.roster())):
            votes = choices.clear_redundant_names(votes, self.roster())
        if area == POLLING_PLACE_KEY:
            # A place has few sections, so summing first would not repay a second shuffle.
            sums = choices.sum_votes(self.by_area(votes, area), area, named)
        else:
            sums = self.by_area(choices.sum_votes(votes, area, named), area)
        return choices.classify(sums, self.roster())

    def choices(self, area: AreaKey, named: bool, one_name: bool = False) -> DataFrame:
        return choices.compute_choice_results(
            self.choice_sums(area, named, one_name), area, named
        )

    @derived
    def choice_names(self) -> DataFrame:
        return choices.choice_names(self.choice_sums(MUNICIPALITY_KEY, named=True))

    @derived
    def choices_municipality(self) -> DataFrame:
        return self.choices(MUNICIPALITY_KEY, named=True).drop("ballot_name")

    @derived
    def choices_zone(self) -> DataFrame:
        return self.choices(ZONE_KEY, named=True).drop("ballot_name")

    @derived
    def choices_place(self) -> DataFrame:
        by_place = self.choices(POLLING_PLACE_KEY, named=False)
        tasks = self.tasks("section_votes")
        return places.with_place_attributes(
            by_place, self["section_votes"], self["polling_places"], tasks
        )

    @derived
    def choices_section(self) -> DataFrame:
        """Rows are nearly unique at this level, so they are not summed before their one shuffle."""
        classified = choices.classify(
            self.by_area(self._votes(), SECTION_KEY), self.roster()
        )
        return choices.compute_choice_results(
            classified, (*SECTION_KEY, "nr_local_votacao")
        ).drop("ballot_name")

    @derived
    def turnout_section(self) -> DataFrame:
        return turnout.compute_section_turnout(self["section_totals"], self.config)

    @derived
    def turnout_history(self) -> DataFrame:
        return turnout.turnout_history(self["section_totals"], self.config)

    @derived
    def party_history(self, *, with_turnout: bool = True) -> DataFrame:
        shares = history.compute_party_shares(
            self.choice_sums(MUNICIPALITY_KEY, named=False)
        )
        return (
            history.with_turnout_rate(shares, self.turnout_history())
            if with_turnout
            else shares
        )

    @derived
    def place_directory(self) -> DataFrame:
        return places.place_directory(
            self["section_votes"],
            self["section_totals"],
            self["polling_places"],
            self.config,
        )

    @derived
    def mapped_places(self) -> DataFrame:
        return places.mapped_places(
            self["section_votes"], self["polling_places"], self.config
        )

    # Geography and files

    @derived
    def municipality_crosswalk(self) -> DataFrame:
        return crosswalk.municipality_crosswalk(
            self["zone_totals"], self["gazetteer"], self["name_overrides"]
        )

    @derived
    def meshes(self, *, with_arcs: bool = True) -> DataFrame:
        return meshes.read_meshes(self["source_files"], with_arcs)

    @derived
    def mesh_geometries(self) -> DataFrame:
        return meshes.mesh_geometries(self.meshes(with_arcs=False))

    @derived
    def photo_allowlist(self) -> DataFrame:
        return photos.photo_allowlist(
            photos.list_photos(self["source_files"]), self["candidate_votes"]
        )

    @derived
    def photos(self) -> DataFrame:
        """The bytes of the presidential candidates' photos, by period and candidate."""
        return photos.read_allowed_photos(
            self["source_files"], self.computed("photo_allowlist")
        )

    def photographed(self) -> DataFrame:
        """The candidates that have a photo, found without unpacking any."""
        if "photos" in self.tables:
            return self["photos"].drop("content")
        return self.computed("photo_allowlist").filter("status = 'stored'")

    @derived
    def lineage(self) -> DataFrame:
        """The files behind each period. Where no load has recorded them: the usable ones of periods with results."""
        files = readiness.get_usable_fingerprints(self["source_files"])
        return downloads.lineage(
            files, collect_periods(self["candidate_votes"].filter(self.config.covers()))
        )

    def _leaders(self, *levels: str) -> DataFrame:
        return winners.find_leaders(
            self["candidate_votes"],
            self["party_votes"],
            self["zone_totals"],
            levels,
            self.config,
        )

    def _row_count(self, name: str) -> int:
        """Parquet answers this from its footers, without reading a column."""
        return self.tables.table(name).count()

    def _votes(self) -> DataFrame:
        return (
            self["section_votes"]
            .filter(self.config.covers())
            .withColumnRenamed("qt_votos", "votes")
        )

    def _stored_place_sums(self) -> DataFrame:
        """A municipality's sums for one choice lie in one file, so they add up before a later shuffle."""
        votes = repartition_by_keys(
            self._votes(),
            [*contest_area_key(MUNICIPALITY_KEY), "nr_votavel"],
            self.tasks("section_votes"),
        )
        return materialise_as_parquet(
            choices.sum_votes(votes, POLLING_PLACE_KEY, named=True), "place-sums"
        )

    def _candidate_results(self, area: AreaKey, labels: Sequence[str]) -> DataFrame:
        # A state has one sum per candidate, however many zones it has.
        tasks = 0 if area == STATE_KEY else self.tasks("candidate_votes")
        return results.compute_candidate_results(
            self["candidate_votes"],
            self["zone_totals"],
            area,
            labels,
            self.config,
            tasks,
        )


class PeriodWarehouse(Warehouse):
    """Only some periods of the tables. What it derives for them is what the whole warehouse would."""

    def __init__(
        self, tables: Tables, config: ElectionConfig, periods: Sequence[Period]
    ):
        super().__init__(tables, config, share_sums=True)
        self.periods = periods
        self._whole = Warehouse(tables, config)

    def __getitem__(self, name: str) -> DataFrame:
        rows = self._whole[name]
        return (
            rows.filter(in_periods(self.periods))
            if set(PERIOD_KEY) <= set(rows.columns)
            else rows
        )

    @derived
    def roster(self) -> DataFrame:
        """A party's acronym comes from both rounds of its year."""
        tallies = self._whole["candidate_votes"].filter(
            is_in_codes("ano", {period.year for period in self.periods})
        )
        return broadcast_if_small(choices.build_ballot_roster(tallies))

    def photographed(self) -> DataFrame:
        return self._whole.photographed()

    def municipality_crosswalk(self) -> DataFrame:
        return self._whole.municipality_crosswalk()

    def _row_count(self, name: str) -> int:
        return self[name].count()


# What the ready-made queries read: a folder of input tables, or a warehouse over any tables and calendar.
DataSource = str | os.PathLike | Warehouse
