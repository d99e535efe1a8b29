"""Physical plan tests with broadcast joins disabled and a skewed key."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from termhouse.analytics import queries as analytics
from termhouse.operators.joins import lookup, salted_lookup
from termhouse.planning.rooms import find_rooms
from termhouse.quality.queries import check_unique
from termhouse.reports import queries as reports
from termhouse.sources.scratch import materialise
from tests.support import FORCE_SHUFFLE_CONF, get_final_plan, session_settings

# Adaptive Query Execution (AQE) thresholds, scaled down for test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_applies_between_two_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(5000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    with session_settings(spark, FORCE_SHUFFLE_CONF | SMALL_PARTITIONS_CONF):
        joined_df = lookup(skewed_df, lookup_df, ["key"], how).selectExpr(
            "key", "hash(*) AS all_columns"
        )
        max_per_key_df = joined_df.groupBy("key").agg(F.max("all_columns").alias("top"))
        assert "skew=true" in get_final_plan(max_per_key_df.filter("top = 0"))


def test_salted_lookup_splits_skewed_key_regardless_of_partition_size(spark):
    links_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS group_id", "id AS lesson_id"
    )
    groups_df = spark.range(2).selectExpr("id AS group_id", "true AS goes")
    with session_settings(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = salted_lookup(links_df, groups_df, ["group_id"], "left")
        partition_ids = [
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
        ]
        assert joined_df.filter("goes").count() == 3001
    assert (
        len(partition_ids) == 9000
        and max(map(partition_ids.count, set(partition_ids))) < 1500
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.activity_by_group_at_time,
        analytics.group_headcount_history,
        analytics.lookup_results,
        analytics.onboarding_funnel,
        analytics.rolling_active_users,
        analytics.user_sessions,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, tables, query):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plan = get_final_plan(query(spark, tables.folder))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert operator not in plan


def test_report_pushes_down_filters_and_prunes_payload_column(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(reports.command_usage(spark, tables.folder))
    [scan] = [line for line in plan.splitlines() if "raw_actions" in line]
    assert "GreaterThanOrEqual(action_ts,2026-09-16" in scan
    assert "EqualTo(action_type,COMMAND)" in scan
    assert "metadata" not in scan


def test_onboarding_funnel_scans_raw_actions_twice(spark, tables, monkeypatch):
    plans = []

    def materialise_spy(df):
        plans.append(get_final_plan(df))
        return materialise(df)

    monkeypatch.setattr("termhouse.analytics.activity.materialise", materialise_spy)
    with session_settings(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plans.append(get_final_plan(analytics.onboarding_funnel(spark, tables.folder)))
    assert "".join(plans).count("raw_actions.parquet") == 2


def test_uniqueness_check_does_not_shuffle_payload(spark, tables):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plan = get_final_plan(check_unique(spark, tables.folder))
    [payload_column] = re.findall(r"FileScan .*?(metadata#\d+)", plan)
    assert not re.search(rf"(Exchange|Aggregate).*{payload_column}\b", plan)


def test_heavy_users_are_counted_after_partitioning_by_account(spark, tables):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plan = get_final_plan(analytics.approx_heavy_users(spark, tables.folder))
    assert "hashpartitioning(tg_id" in plan and "approx_top_k" not in plan


def test_find_rooms_considers_every_room_in_large_building(spark):
    rooms_df = spark.range(1, 301).selectExpr(
        "'Main' AS building", "string(id) AS auditorium_number", "int(id) AS capacity"
    )
    lessons_df = rooms_df.withColumnRenamed("capacity", "total_students").withColumns(
        {"lesson_date": lit(date(2026, 5, 1)), "lesson_number": lit(1)}
    )
    reassigned_df = find_rooms(lessons_df, rooms_df, lessons_df.filter("false"))
    assert reassigned_df.filter("new_capacity = total_students").count() == 300
