"""Tests for the physical plan properties that let jobs scale to large and skewed inputs."""

import pytest
from pyspark.sql import functions as F

from quoteloom.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from quoteloom.operators.movers import daily_digests
from quoteloom.operators.ordering import with_row_numbers
from quoteloom.queries import alerts, bursts, indicators
from quoteloom.session import session_settings
from quoteloom.sources.market_data import MarketData
from tests.helpers import (
    DAY,
    START,
    sum_plan_metric,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id % 100) AS key")


def test_date_and_time_filters_are_pushed_down(spark, sample_market):
    data = MarketData(spark, sample_market)
    assert "EqualTo(folder_date" in get_executed_plan(
        data.snapshot_source().read([DAY])
    )
    assert "EqualTo(time" in get_executed_plan(data.bar_store().on_day(DAY))
    assert "GreaterThan(time" in get_executed_plan(data.bar_store().after(START))


def test_indicators_share_one_shuffle_and_use_no_python_udfs(spark, sample_market):
    plan = get_executed_plan(indicators.indicator_signals(spark, sample_market))
    # One shuffle for deduplication, and one shared by all window functions.
    assert plan.count("Exchange") == 2
    assert not any(udf_marker in plan for udf_marker in ("Python", "Pandas", "Arrow"))
    assert "volume" not in plan


def test_rankings_apply_partial_top_n_before_shuffle(spark, sample_market):
    plan = get_executed_plan(daily_digests(MarketData(spark, sample_market).bars()))
    assert "row_number(), 10, Partial" in plan
    assert "SinglePartition" not in plan and plan.count("FileScan") == 1


def test_digests_shuffle_only_top_n_candidates(spark):
    bars = spark.range(300_000, numPartitions=4).selectExpr(
        "string(id div 3) AS symbol",
        "'X' AS exchange",
        "'stock' AS asset_class",
        "make_timestamp_ntz(2026, 3, int(2 + id % 3), 0, 0, 0) AS time",
        "50000D AS open",
        "double(id div 3) AS close",
        "double(id div 3) AS volume",
    )
    digests = daily_digests(bars)
    assert sum_plan_metric(digests, "shuffleRecordsWritten") < 1000
    assert collect_sorted_rows(digests, "category", "rank", "symbol") == [
        (category, rank, str(rank - 1 if category == "loser" else 100_000 - rank))
        for category in ("gainer", "loser", "volume")
        for rank in range(1, 11)
        for _ in range(3)
    ]


@pytest.mark.parametrize("query", [alerts.rule_matches, bursts.burst_episodes])
def test_messages_are_parsed_once(spark, sample_market, query):
    assert get_executed_plan(query(spark, sample_market)).count("from_json") == 1


@pytest.mark.parametrize(
    "limit, join", [("10000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_respects_broadcast_limit_and_avoids_partition_skew(
    spark, skewed, limit, join
):
    settings = {BROADCAST_LIMIT_SETTING: limit, "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        joined = Lookup(skewed.groupBy("key").count(), ["key"]).attach(skewed, ["id"])
        assert join in get_executed_plan(joined)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_hot_key_row_numbers_are_consecutive_across_range_partitions(skewed):
    counts_by_key, expected = {}, []
    for row in skewed.collect():
        counts_by_key[row.key] = counts_by_key.get(row.key, 0) + 1
        expected.append((row.id, counts_by_key[row.key]))
    assert (
        collect_sorted_rows(
            with_row_numbers(skewed, ["key"], ["id"], "number"), "id", "number"
        )
        == expected
    )
