"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from hailstone.ingest.bucketed import trips_bucket_by_id
from hailstone.ingest.enrich import trip_enrich_batch
from hailstone.marts import publish
from hailstone.reports.revenue import revenue_rollup
from hailstone.sources.inputs import BUCKETED_TRIPS_SETTING
from tests.compare import assert_rows_equal


@pytest.fixture
def plan(capsys, with_settings):
    """Disable auto-broadcast and return a function that captures a DataFrame's physical plan."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_enrichment_has_no_shuffle_or_python_udf(spark, tiny_dir, plan):
    assert not re.search("Exchange|Python", plan(trip_enrich_batch(spark, tiny_dir)))


def test_trip_weather_join_broadcasts_lookups_and_shuffles_once(spark, tiny_dir, plan):
    plan_text = plan(publish.trip_weather_join(spark, tiny_dir))
    assert (
        plan_text.count("BroadcastHashJoin"),
        plan_text.count("Exchange hashpartitioning"),
    ) == (2, 1)


def test_hourly_summary_aggregates_before_join(spark, tiny_dir, plan):
    plan_text = plan(publish.trip_summary_per_hour(spark, tiny_dir))
    assert plan_text.count("Join") == 1
    assert plan_text.index("Join") < plan_text.index("partial_count(trip_id")


def test_mart_prunes_unused_columns(spark, tiny_dir, plan):
    plan_text = plan(publish.high_value_customers(spark, tiny_dir))
    assert "struct<trip_id:bigint,fare_amount:double,tip_amount:double>" in plan_text
    assert "struct<trip_id:bigint,customer_id:bigint,total_spent:double>" in plan_text


def test_bucketed_trips_are_written_once_and_avoid_trip_id_shuffle(
    spark, tiny_dir, tmp_path, plan, with_settings
):
    row_counts = [
        trips_bucket_by_id(spark, tiny_dir, tmp_path, buckets).count()
        for buckets in (5, 7)
    ]
    assert row_counts[0] == row_counts[1]
    assert len(list(tmp_path.rglob("part-*"))) == 5

    raw_rollup_df = revenue_rollup(spark, tiny_dir)
    with_settings({BUCKETED_TRIPS_SETTING: str(tmp_path)})
    bucketed_rollup_df = revenue_rollup(spark, tiny_dir)
    assert "hashpartitioning(trip_id" in plan(raw_rollup_df)
    assert "hashpartitioning(trip_id" not in plan(bucketed_rollup_df)
    assert_rows_equal(bucketed_rollup_df, raw_rollup_df)
