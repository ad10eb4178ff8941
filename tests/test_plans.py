"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rooftally.analytics import queries as analytics
from rooftally.etl import queries as etl
from rooftally.etl import repeats
from rooftally.etl.extract import normalize_feed
from rooftally.operators import skew
from rooftally.operators.distributions import box_statistics
from rooftally.plans import staging, storage
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.workspace import DEFAULT_RUN_DATE
from rooftally.quality import queries as quality
from rooftally.session import session_settings
from rooftally.sources.feeds import RawFeeds
from rooftally.warehouse import queries as warehouse
from rooftally.warehouse.dimensions import join_surrogate_keys
from rooftally.warehouse.layout import CITY, FACT_TABLE, BASE_LAYOUT
from rooftally.warehouse.star import Star

AUTO_BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one third of the rows share a single key."""
    return spark.range(0, 60_000, 1, 6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


@pytest.fixture
def unaided(spark, monkeypatch):
    """Disable auto-broadcast and AQE, and lower the hot-key and local-result thresholds to 1,000 rows."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    monkeypatch.setattr(staging, "MAX_LOCAL_ROWS", 1_000)
    with session_settings(
        spark, AUTO_BROADCAST_DISABLED | {"spark.sql.adaptive.enabled": "false"}
    ):
        yield


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        etl.union_sources,
        etl.luxury_segment,
        etl.listing_price_history,
        warehouse.star_denormalize,
        analytics.price_density,
        analytics.city_luxury_position,
        analytics.index_adjusted_prices,
        quality.value_counts,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, data_dir, plan_of, plans_run, query
):
    results = []
    eager_plans = plans_run(lambda: results.append(query(spark, data_dir)))

    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition", plan_of(results[0])
    )
    for plan in eager_plans:
        assert not re.search("Python|CartesianProduct|NestedLoop", plan)
        # SinglePartition is allowed only for global aggregates, which shuffle one partial row per task.
        assert (
            "SinglePartition" not in plan or "Keys: []" in plan and "Window" not in plan
        )


@pytest.mark.parametrize(
    ("query", "table", "aggregate"),
    [
        (quality.value_counts, "listings", "n_rows"),
        (analytics.dashboard_refresh, "dw_facts", "sum_area_m2"),
    ],
    ids=["value_counts", "dashboard_totals"],
)
def test_large_result_is_aggregated_once(
    spark, awkward_dir, nothing_is_small, plans_run, query, table, aggregate
):
    plans = plans_run(lambda: query(spark, awkward_dir).collect())

    assert sum(f"{table}.parquet" in plan and aggregate in plan for plan in plans) == 1


def test_batch_job_avoids_recomputation_and_cleans_up_scratch_files(
    spark, data_root, tmp_path, plans_run
):
    scratch_dir = Path(
        storage.scratch_path(spark, "probe").removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.iterdir())

    plans = plans_run(
        lambda: etl.etl_end_to_end(spark, str(data_root / "sf0.001"), str(tmp_path))
    )

    assert [
        sum(f"{feed}.parquet" in plan for plan in plans)
        for feed in ("es_houses", "uk_transfers")
    ] == [1, 1]
    assert (
        sum("nl_houses.parquet" in plan and "house_type" in plan for plan in plans) == 1
    )
    assert (
        sum("processed/listings]" in plan and "n_listings" in plan for plan in plans)
        == 1
    )
    assert len(plans) <= 130
    assert set(scratch_dir.iterdir()) == paths_before


def test_only_temporary_stages_are_released(spark, tmp_path):
    stored_df = staging.store(spark.range(3), str(tmp_path))
    with staging.temporary_stages() as retain:
        retained_df = retain(staging.materialize(stored_df))
        long_lived_df = staging.compute_long_lived(
            lambda: staging.materialize(stored_df)
        )
        (temp_df,) = run_concurrently(spark, lambda: staging.materialize(stored_df))
        temp_files = temp_df.inputFiles()
    staging.release_stages(stored_df)
    storage.discard(spark, str(tmp_path))

    assert retained_df.count() == long_lived_df.count() == stored_df.count() == 3
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)


def test_cluster_totals_balance_partitions_for_large_cluster_without_aqe(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    members = spark.range(60_000).selectExpr(
        "id AS node", "2L AS home_size", "7L AS component"
    )
    with session_settings(
        spark, AUTO_BROADCAST_DISABLED | {"spark.sql.adaptive.enabled": "false"}
    ):
        with_totals = repeats._with_cluster_totals(members)
        partition_counts = (
            with_totals.groupBy(F.spark_partition_id(), "cluster_id", "cluster_size")
            .count()
            .collect()
        )

    assert {row[1:3] for row in partition_counts} == {(0, 120_000)}
    assert max(row["count"] for row in partition_counts) < 1.1 * 60_000 / 8


def test_trim_filters_and_column_pruning_are_pushed_down_to_scan(
    spark, data_dir, plan_of
):
    (scan,) = [
        line
        for line in plan_of(analytics.price_histogram(spark, data_dir)).splitlines()
        if "dw_facts" in line
    ]

    assert all(
        f"LessThanOrEqual({name}," in scan
        for name in ("price_eur", "area_m2", "price_per_m2")
    )
    assert (
        "ReadSchema: struct<city_id:bigint,price_eur:double,area_m2:double,price_per_m2:double>"
        in scan
    )


def test_dedup_uses_partial_aggregation_before_single_shuffle(spark, data_dir, plan_of):
    post_shuffle, pre_shuffle = plan_of(etl.dedup_keep_first(spark, data_dir)).split(
        "Exchange"
    )

    assert "partial_min_by" in pre_shuffle and "partial_min_by" not in post_shuffle


@pytest.mark.parametrize("feed", ["spain", "uk", None])
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, plan_of, feed):
    feed_config = RawFeeds.in_data_dir(data_dir)
    df = (
        normalize_feed(spark, feed_config, feed, DEFAULT_RUN_DATE)
        if feed
        else etl.normalize_text(spark, data_dir)
    )

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))

    assert 0 < max(map(int, method_sizes)) < 8_000


def test_lookup_is_broadcast_only_when_measured_size_is_within_limits(
    spark, skewed, plan_of, monkeypatch
):
    def explain_join(lookup_df):
        return plan_of(staging.lookup_join(skewed, staging.pin(lookup_df), ["key"]))

    with session_settings(spark, AUTO_BROADCAST_DISABLED):
        assert "BroadcastHashJoin" in explain_join(
            spark.range(staging.MAX_LOCAL_ROWS).toDF("key")
        )
        assert "Broadcast" not in explain_join(
            spark.range(staging.MAX_LOCAL_ROWS + 1).toDF("key")
        )
        assert "Broadcast" not in explain_join(
            spark.range(2).selectExpr("id AS key", "repeat('x', 5000) AS overlong")
        )
        monkeypatch.setattr(staging, "MAX_LOCAL_BYTES", 1_000)
        assert "Broadcast" not in explain_join(
            spark.range(2).selectExpr("id AS key", "repeat('x', 1000) AS wide")
        )


def test_shuffled_lookup_uses_aqe_skew_join_for_hot_key(
    spark, skewed, plan_of, nothing_is_small
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, AUTO_BROADCAST_DISABLED | skew_join_conf):
        joined = staging.lookup_join(
            skewed, staging.pin(skewed.groupBy("key").count()), ["key"]
        )
        joined.collect()

    assert "SortMergeJoin(skew=true)" in plan_of(joined)


def test_salting_balances_partitions_for_hot_key_without_aqe(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    with session_settings(
        spark, AUTO_BROADCAST_DISABLED | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = skew.skew_aware_lookup(
            skewed,
            spark.range(60_000).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "id",
        )
        assert joined.filter("value = -key").count() == 60_000
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.1 * 60_000 / 8


def test_star_join_balances_partitions_when_dimension_is_too_large_to_broadcast(
    spark, skewed, unaided
):
    cities = spark.range(59_997).selectExpr(
        "id AS city_id", "string(id) AS city", "'Spain' AS country"
    )
    star = Star(
        BASE_LAYOUT,
        {CITY.table: cities, FACT_TABLE: skewed.toDF("fact_id", "city_id")}.get,
    )

    for facts, expected_count in (
        (star.wide(CITY), 60_000),
        (star.matched(CITY), 59_998),
    ):
        assert facts.selectExpr(
            "count(*)", "count_if(city = string(city_id))"
        ).first() == (expected_count, 59_998)
        assert max_partition_fraction(facts) < 1.1 / 8


def test_surrogate_key_join_balances_partitions_when_hot_key_is_null(
    spark, skewed, unaided
):
    natural_key_exprs = "string(nullif(key, 0)) AS city", "'Spain' AS country"
    cities = (
        spark.range(60_000)
        .toDF("key")
        .selectExpr("-key AS city_id", *natural_key_exprs)
    )

    joined = join_surrogate_keys(
        skewed.selectExpr("id AS row_no", "key", *natural_key_exprs), CITY, cities
    )

    assert joined.columns == ["row_no", "key", "city", "country", "city_id"]
    assert joined.filter("city_id = -key").count() == 60_000
    assert max_partition_fraction(joined) < 1.1 / 8


def test_box_statistics_salts_hot_key_with_many_groups(skewed, plan_of, unaided):
    box_stats = box_statistics(
        skewed.selectExpr("key", "double(id) AS price"),
        "price",
        ["key"],
        many_groups=True,
    )

    assert "xxhash64(price" in plan_of(box_stats)
    assert min(box_stats.collect()) == (
        0,
        20_000,
        14_999.25,
        29_998.5,
        44_997.75,
        0,
        59_997,
        0,
    )


def test_stages_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = storage.get_checkpoint_dir(spark).removeprefix("file:")

    assert all(
        checkpoint_dir in file
        for file in staging.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(fake_spark)


def test_run_concurrently_inherits_job_group_and_waits_for_all_actions_before_raising(
    spark,
):
    sc, results = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: results.append(
                    (spark.range(5).count(), sc.getLocalProperty("spark.jobGroup.id"))
                ),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert results == [(5, "nightly")]
