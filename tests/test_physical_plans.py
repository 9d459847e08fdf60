"""Test the physical plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest

from freightmart import frames
from freightmart.plans.analysis import run_sql
from freightmart.queries.results import get_all_queries
from freightmart.sources.scratch import materialise

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "parses", "shuffles"),
    [
        ("rail_movements", 1, 0),
        ("uk_leg_movements", 1, 0),
        ("rail_component_check", 1, 0),
        ("eu_shipments", 1, 1),
        ("uk_top_carriers", 1, 1),
        ("carrier_rate_cards", 2, 2),
        ("utilisation_by_equipment", 3, 2),
        ("measures_by_dimension", 3, 2),
        ("file_gap_alerts", 3, 2),
        ("finance_dashboard", 3, 3),
    ],
)
def test_parses_each_required_feed_once_without_extra_shuffles(
    spark, folder, plan_of, name, parses, shuffles
):
    plan = plan_of(QUERIES[name](spark, folder))
    assert (plan.count("from_json("), plan.count("Exchange hashpartitioning")) == (
        parses,
        shuffles,
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["anomaly_digest", "dearest_lanes", "eu_trade_lanes", "emptiest_carriers"]
)
def test_top_n_queries_avoid_global_sort(spark, folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, folder))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_lookup_is_broadcast_only_when_known_to_be_small(
    spark, folder, plan_of, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in plan_of(QUERIES["cost_per_load"](spark, folder))
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id bigint")
    assert "Broadcast" not in plan_of(
        frames.join_lookup(spark.range(9), unknown_size_df, ["id"])
    )
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 10)
    assert "Broadcast" not in plan_of(QUERIES["cost_per_load"](spark, folder))


def test_payloads_for_hot_lane_and_shipment_keys_are_not_shuffled(
    spark, folder, plan_of, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    plan = plan_of(QUERIES["anomaly_source_rows"](spark, folder))
    shuffle_join_keys = re.findall(r"SortMergeJoin \[(lane|movement_id)", plan)
    assert sorted(shuffle_join_keys) == ["lane", "lane", "movement_id"]
    assert re.findall(r"BroadcastHashJoin \[(\w+).*LeftAnti", plan) == shuffle_join_keys


@pytest.fixture
def tiny_partitions(settings):
    """Lower the adaptive query execution thresholds so that a partition of a few megabytes counts as skewed."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    settings("spark.sql.shuffle.partitions", 32)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_partition_is_split_when_lookup_cannot_be_broadcast(
    spark, plan_of, tiny_partitions, monkeypatch, how
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS text"
    )
    joined_df = frames.join_lookup(
        skewed_df, materialise(spark.range(1000)), ["id"], how
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_unmatchable_rows_are_not_shuffled(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    df = spark.range(0, 300, 1, 5).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key", "'own' AS weight"
    )
    lookup_df = materialise(
        spark.range(200).selectExpr("id AS key", "-id AS value", "id AS weight")
    )
    joined_df = frames.join_skewed_lookup(
        df, lookup_df, ["key"], "weight", "left", can_match="key >= 0"
    )
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [(n, -n if n % 3 and n < 200 else None, "own") for n in range(300)]
    assert sorted((row.id, row.value, row.weight) for row in actual) == expected
    assert len({row.task for row in actual if row.key is None}) == 5


def test_skewed_source_file_is_written_by_multiple_tasks(
    spark, warehouse, tiny_partitions
):
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        *(
            "'rail' AS feed",
            "string(if(id % 3 = 0, 0, id % 500)) AS source_file",
            "now() AS ingested_at",
        ),
        *("id AS row_idx", "md5(string(id)) AS payload_json"),
    )
    warehouse.replace("raw_rail", skewed_df)
    hot_key_df = spark.read.parquet(warehouse.path("raw_rail")).filter(
        "source_file = '0'"
    )
    assert hot_key_df.selectExpr("input_file_name()").distinct().count() >= 8
