"""Test the physical plan properties that determine whether queries scale to large datasets."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tallyhouse import queries
from tallyhouse.operators import choices
from tallyhouse.operators.joins import broadcast_if_small, join_summary
from tallyhouse.queries import loads, quality, results, sections, sql
from tallyhouse.sources.conform import read_records
from tallyhouse.storage.store import Draft
from tallyhouse.warehouse import MARTS, Warehouse
from tests.support.compare import assert_same_rows, run_named_query
from tests.support.made_up import write_tables

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 5000})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("data") / "empty")


def test_scans_prune_columns_and_push_down_office_filter(spark, tiny_dir, plan_of):
    plan = plan_of(results.top_candidates(spark, tiny_dir))
    assert "In(cd_cargo, [6,7,8])" in plan
    assert {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):string", schema)
    } == {"sg_uf"}


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sections.classify_votes, 0),
        (sections.turnout_section, 0),
        (quality.check_zone_balance, 0),
        (results.turnout_levels, 1),
        (quality.check_value_domains, 1),
        (quality.tally_reconciliation, 1),
        (sections.choices_section, 1),
        (results.results_zone, 3),
        (results.area_winners, 4),
    ],
)
def test_shuffle_count(spark, tiny_dir, plan_of, settings, query, shuffles):
    settings(NO_AUTO_BROADCAST_CONF)
    assert len(re.findall(r"\bExchange ", plan_of(query(spark, tiny_dir)))) == shuffles


def test_area_winners_scans_each_table_once(spark, tiny_dir, plan_of):
    scanned_tables = re.findall(
        r"(\w+)\.parquet", plan_of(results.area_winners(spark, tiny_dir))
    )
    assert sorted(scanned_tables) == ["candidate_votes", "party_votes", "zone_totals"]


def test_marts_above_section_level_reuse_shared_aggregates(spark, tiny_dir, plan_of):
    warehouse = Warehouse(Warehouse.of(spark, tiny_dir).tables, share_sums=True)
    plans = {
        name: plan_of(getattr(warehouse, name)()) for name in (*MARTS, "choice_names")
    }
    assert [name for name, plan in plans.items() if "qt_votos:int" in plan] == [
        "choices_section"
    ]


def test_quality_gate_scans_section_votes_twice(spark, tiny_dir):
    warehouse = Warehouse.of(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)
    votes_df = warehouse.tables.table("section_votes")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    warehouse.once(
        "section_votes", lambda: votes_df.mapInArrow(count_rows, votes_df.schema)
    )
    quality.quality_gate(spark, warehouse)
    assert rows_read.value == 2 * votes_df.count()


def test_source_lineage_writes_no_tables(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "parquet", pytest.fail)
    assert loads.source_lineage(spark, tiny_dir).count() > 0


def test_photo_archives_are_not_shuffled(spark, tiny_dir, plan_of, settings):
    settings(NO_AUTO_BROADCAST_CONF)
    plan = plan_of(Warehouse.of(spark, tiny_dir).photos())
    assert (
        "Exchange"
        not in plan[plan.index("MapInArrow") : plan.index("source_files.parquet")]
    )


def test_roster_over_broadcast_limit_uses_shuffle_join(
    spark, tiny_dir, plan_of, settings
):
    settings(NO_AUTO_BROADCAST_CONF)
    warehouse = Warehouse.of(spark, tiny_dir)
    expected = run_named_query(tiny_dir, "classify_votes")
    roster_df = broadcast_if_small(
        choices.build_ballot_roster(warehouse["candidate_votes"]), limit_bytes=100
    )
    classified_df = choices.classify(warehouse["section_votes"], roster_df).select(
        *expected[0]
    )
    assert "Broadcast" not in plan_of(classified_df)
    assert_same_rows(classified_df, expected)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_summary_splits_skewed_partition(spark, plan_of, settings, nulls_match):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
    }
    settings(
        NO_AUTO_BROADCAST_CONF | skew_join_conf | {"spark.sql.shuffle.partitions": 50}
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], nulls_match=nulls_match
    )
    assert len(joined_df.collect()) == 90_000 and "skew=true" in plan_of(joined_df)


def test_stored_tables_prune_partitions_by_period(spark, tiny_dir, plan_of, tmp_path):
    with Draft(spark, tmp_path) as draft:
        draft.replace("zone_totals", Warehouse.of(spark, tiny_dir)["zone_totals"])
        assert re.search(
            r"PartitionFilters: \[.*ano#\d+ = 2022",
            plan_of(draft.table("zone_totals").filter(col("ano") == 2022)),
        )
