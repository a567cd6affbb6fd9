"""Test which other periods an incremental refresh reads and recomputes. All elections and files are synthetic."""

import pytest
from tallyhouse.keys import Period
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.load import import_staged
from tallyhouse.plans.rework import (
    YEAR_WIDE_SOURCES,
    RefreshPlan,
    invalidate_other_rounds,
)
from tallyhouse.storage.store import Draft
from tests.support.made_up import table, make_candidate_votes_row

FIRST, RUN_OFF = Period(2022, 1), Period(2022, 2)


def corrupt_partition(folder, partition):
    """Overwrite a partition's Parquet files with invalid data so that reading any of them fails."""
    files = list(folder.glob(f"**/{partition}/**/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"deliberately corrupted for the test")


@pytest.mark.parametrize(
    ("tallies", "photos", "stale"),
    [
        (
            [make_candidate_votes_row(10, 5), make_candidate_votes_row(10, 5)],
            [10],
            [RUN_OFF],
        ),
        (
            [
                make_candidate_votes_row(10, 5, sg_partido=None),
                make_candidate_votes_row(20, 5, nr_partido=None),
            ],
            [],
            [RUN_OFF],
        ),
        ([], [], [RUN_OFF]),
        ([make_candidate_votes_row(10, 5, sg_partido="A10")], [10], [FIRST, RUN_OFF]),
        ([make_candidate_votes_row(30, 5)], [], [FIRST, RUN_OFF]),
        ([make_candidate_votes_row(20, 5)], [20], [FIRST, RUN_OFF]),
    ],
    ids=["repeats", "nulls", "no rows", "other acronym", "new party", "new photo"],
)
def test_other_round_is_invalidated_only_if_party_acronyms_or_photos_change(
    spark, tmp_path, tallies, photos, stale
):
    def stage_period(draft, period, candidate_votes, photo_numbers):
        df = table(
            spark,
            "candidate_votes",
            [row | {"turno": period.round} for row in candidate_votes],
        )
        draft.replace_periods("candidate_votes", df, [period])
        df = create_literal_df(
            spark,
            [(*period, number) for number in photo_numbers],
            "ano int, turno int, nr_candidato int",
        )
        draft.replace_periods("photos", df, [period])

    with Draft(spark, tmp_path) as draft:
        stage_period(
            draft,
            FIRST,
            [make_candidate_votes_row(10, 1), make_candidate_votes_row(20, 1)],
            [10],
        )
        draft.commit()
        stage_period(draft, RUN_OFF, tallies, photos)
        assert (
            invalidate_other_rounds(
                RefreshPlan(YEAR_WIDE_SOURCES, [RUN_OFF]), draft, RUN_OFF
            ).periods
            == stale
        )
