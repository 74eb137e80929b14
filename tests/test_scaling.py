"""Test query plan properties that matter at scale: bounded broadcasts, skew handling and minimal shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, when

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillhouse.operators import star
from tillhouse.operators.joins import join_lookup, salted_join
from tillhouse.queries import (
    modelling,
    promotions,
    reports,
    submissions,
)
from tillhouse.sources.folders import materialize
from tillhouse.sources.warehouse import Layer


@pytest.fixture
def skewed(spark):
    """Return skewed facts (two thirds are duplicates of one row) and a lookup table missing some of their join keys."""
    key = when(col("id") % 3 > 0, 1).when(col("id") % 100 > 0, col("id") % 1000)
    facts = spark.range(0, 60_000, numPartitions=40).select(
        key.alias("key"), lit(5).alias("sales")
    )
    return facts, spark.range(700).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcasts, how):
    facts, lookup = skewed
    assert_same_rows(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_salting_distributes_duplicate_rows_across_partitions(
    skewed, no_broadcasts, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    partition_sizes = (
        salted_join(*skewed, ["key"], "left").groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 20_000


def test_lookup_broadcast_depends_on_byte_size_not_row_count(skewed):
    facts, lookup = skewed
    assert "_salt" not in get_physical_plan(join_lookup(facts, lookup, ["key"]))
    assert "_salt" in get_physical_plan(
        join_lookup(facts, lookup.withColumn("name", repeat("name", 10_000)), ["key"])
    )


def test_date_dimension_join_matches_derived_attributes(spark, awkward_dir):
    wide_facts = modelling.facts_with_dimensions(spark, awkward_dir)
    dates = modelling.dim_date(spark, awkward_dir)
    joined = star.join_dates(
        wide_facts.drop("year", "is_weekend"), dates, "year", "is_weekend"
    )
    assert_same_rows(joined.select(*wide_facts.columns), wide_facts)


def test_recent_days_finds_latest_date_in_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(reports.recent_days(spark, sample_dir)).count("FileScan") == 1
    )


def test_headline_kpis_count_stores_in_single_scan(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    assert (
        len(
            re.findall(
                r"FileScan parquet .*store_days",
                get_physical_plan(reports.headline_kpis(spark, sample_dir)),
            )
        )
        == 1
    )


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of each table written during the test."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = []
    original_replace_table = Layer.replace_table
    monkeypatch.setattr(
        Layer,
        "replace_table",
        lambda *args: plans.append(get_physical_plan(args[2]))
        or original_replace_table(*args),
    )
    return plans


def test_quality_checks_and_models_avoid_redundant_fact_scans(
    spark, sample_dir, written_plans
):
    submissions.forecast_table(spark, sample_dir)
    plans = [
        *written_plans,
        get_physical_plan(modelling.quality_report(spark, sample_dir)),
    ]
    assert [
        len(re.findall(r"FileScan parquet .*store_days", plan)) for plan in plans
    ] == [1, 3]


def test_quarantine_validates_facts_once_for_both_output_tables(
    spark, sample_dir, written_plans
):
    modelling.quarantine_bad_facts(spark, sample_dir)
    assert len(written_plans) == 2 and not any(
        re.search("Join|FileScan", plan) for plan in written_plans
    )


def test_materialized_results_survive_executor_loss_and_source_overwrite(
    spark, tmp_path
):
    spark.range(1000).write.parquet(str(tmp_path / "source"))
    counts = materialize(
        spark.read.parquet(str(tmp_path / "source"))
        .groupBy(expr("id % 4 AS key"))
        .count()
    )
    spark.range(0).write.parquet(str(tmp_path / "source"), mode="overwrite")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(counts) == [(key, 250) for key in range(4)]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(open_flag,1)" in get_physical_plan(
        promotions.promo_panel(spark, sample_dir)
    )
    monthly_plan = get_physical_plan(reports.monthly_sales(spark, sample_dir))
    assert "ReadSchema: struct<sale_date:date,sales:int,customers:int>" in monthly_plan
