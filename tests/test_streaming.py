"""Incremental and streaming upkeep under replays, restarts and unlucky arrival orders."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.made_up import date_at_offset, make_feed_row, make_sales_row
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse.operators.feed import stage_feed
from tillhouse.operators.star import stage_sales
from tillhouse.plans.incremental import DailyReport, FactTable
from tillhouse.queries import inputs, modelling_sql, reports_sql, streams, streams_sql
from tillhouse.sources.tables import FEED_SCHEMA, SALES_SCHEMA, read_table
from tillhouse.sources.versions import VersionedTable
from tillhouse.streaming import feed, forecasts, reports
from tillhouse.streaming.runner import replay

STREAMS = {
    streams.stream_feed_ingest: streams_sql.DISTINCT_MESSAGES,
    streams.stream_upsert_facts: streams_sql.LATEST_SALES_RECORDS,
    streams.stream_quality_monitor: streams_sql.HOURLY_ERROR_COUNTS,
    streams.stream_forecast_error: streams_sql.DAILY_FORECAST_ERRORS,
    streams.stream_daily_sales: streams_sql.DAILY_TOTALS,
    streams.stream_store_summary: reports_sql.STORE_SUMMARY,
    streams.stream_promo_ttest: streams_sql.PROMO_TESTS_BY_TYPE,
    streams.stream_next_day_features: streams_sql.NEXT_DAY_FEATURES,
    streams.stream_sarima_update: None,
}


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_applying_every_batch_twice_changes_nothing(
    spark, awkward_dir, monkeypatch, query
):
    expected = (
        run_sql(STREAMS[query], awkward_dir)
        if STREAMS[query]
        else query(spark, awkward_dir)
    )
    seen = []

    def stuttering(build_job, stream, folder):
        job = build_job(stream, folder)

        def twice(batch, batch_id):
            seen.append(batch_id)
            job.apply_batch(batch, batch_id)
            job.apply_batch(batch, batch_id)

        return replace(job, apply_batch=twice)

    monkeypatch.setattr(
        streams,
        "replay",
        lambda table, build_job: replay(table, partial(stuttering, build_job), (1, 3)),
    )
    assert_same_rows(query(spark, awkward_dir), expected)
    assert seen == [0, 1, 2, 3]


def test_the_message_log_is_compacted_and_survives_a_stop_half_way(
    spark, sample_dir, tmp_path, monkeypatch
):
    first = spark.createDataFrame(
        read_table(spark, sample_dir, "sales_feed").limit(1).toArrow(), FEED_SCHEMA
    )
    batches = [
        stage_feed(first.withColumn("feed_id", lit(number).cast("long")))
        for number in range(3)
    ]
    job = feed.ingest_feed(first, str(tmp_path), compact_every=2)
    job.apply_batch(batches[0], 0)
    job.apply_batch(batches[1], 1)

    def lose_the_week(staged):
        staged.limit(0).write.parquet(
            str(next(tmp_path.glob("messages/rows/part=*"))), mode="overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(job.table, "replace_partitions", lose_the_week)
        job.apply_batch(batches[2], 2)
    job.apply_batch(batches[2], 2)
    assert collect_sorted_rows(job.table.read().select("feed_id")) == [(0,), (1,), (2,)]
    assert len(list(tmp_path.glob("messages/rows/*/*.parquet"))) == 1


def test_a_batch_writes_only_its_own_stores(spark, tmp_path):
    everyone, few = (
        spark.createDataFrame(
            [make_sales_row(store, 0, 10) for store in range(n)], SALES_SCHEMA
        )
        for n in (500, 30)
    )
    job = forecasts.maintain_next_day_features(everyone, str(tmp_path))
    job.apply_batch(stage_sales(everyone), 0)
    before = set(tmp_path.rglob("*.parquet"))
    job.apply_batch(stage_sales(few), 1)
    assert before < set(tmp_path.rglob("*.parquet"))
    assert (
        spark.read.parquet(*map(str, set(tmp_path.rglob("*.parquet")) - before)).count()
        == 30
    )
    assert collect_sorted_rows(job.table.read(), "store_id", "lag_1") == [
        (store, 10 + 10 * (store < 30)) for store in range(500)
    ]


def test_versions_are_folded_without_loss_and_survive_a_failed_batch(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key string, total long", "key", compact_every=2
    )

    def add_up(stored, arrived):
        return stored.union(arrived).groupBy("key").agg(F.sum("total").alias("total"))

    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        batch = spark.range(1, 2).select(
            lit(key).cast("string").alias("key"), col("id").alias("total")
        )
        if batch_id == 2:
            with pytest.raises(Exception, match="made-up failure"):
                table.update(
                    batch_id,
                    batch,
                    lambda _, new: new.filter(raise_error("made-up failure").isNull()),
                )
        table.update(batch_id, batch, add_up)
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 2), ("b", 1)]
    assert len(list((tmp_path / "recent").iterdir())) == 2


def test_a_second_increment_keeps_the_first(spark, tmp_path):
    report = DailyReport(spark, str(tmp_path))
    snapshot = stage_sales(
        spark.createDataFrame(
            [make_sales_row(store, 0, 10) for store in (1, 2, 3)], SALES_SCHEMA
        )
    )
    report.load_snapshot(snapshot)
    for correction in (
        make_feed_row(1, 10, 1, 0, 100),
        make_feed_row(2, 20, 2, 0, 200),
    ):
        report.apply_feed(
            snapshot, stage_feed(spark.createDataFrame([correction], FEED_SCHEMA))
        )
    assert collect_sorted_rows(report.read(), "total_sales", "previous_sales") == [
        (310, 30)
    ]


def test_a_crash_before_progress_is_saved_counts_no_row_twice(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = reports.maintain_daily_sales(
        spark.readStream.schema(SALES_SCHEMA).parquet(f"{inbox}/*"),
        str(tmp_path / "job"),
    )

    def crash(batch, batch_id):
        job.apply_batch(batch, batch_id)
        raise OSError("made-up failure")

    spark.createDataFrame([make_sales_row(1, 400, 10)], SALES_SCHEMA).write.parquet(
        f"{inbox}/first"
    )
    job.start().awaitTermination()
    spark.createDataFrame(
        [make_sales_row(1, 400, 5), make_sales_row(2, 0, 7)], SALES_SCHEMA
    ).write.parquet(f"{inbox}/late")
    with pytest.raises(StreamingQueryException):
        replace(job, apply_batch=crash).start().awaitTermination()
    job.start().awaitTermination()
    assert collect_sorted_rows(job.table.read(), "date_day", "total_sales") == [
        (date_at_offset(0), 7),
        (date_at_offset(400), 15),
    ]


@pytest.mark.parametrize(
    "maintain", [reports.maintain_store_summary, reports.maintain_promo_ttest]
)
def test_stateful_reports_survive_an_empty_store_table(
    spark, clean_dir, empty_dir, maintain
):
    job = partial(maintain, stores=inputs.stores(spark, empty_dir))
    assert replay(read_table(spark, clean_dir, "store_days"), job).isEmpty()


def test_an_outdated_message_does_not_undo_a_correction(spark, tmp_path):
    facts = FactTable(spark, str(tmp_path))
    facts.load_snapshot(
        stage_sales(
            spark.createDataFrame(
                [make_sales_row(1, 0, 10)] * 2 + [make_sales_row(2, 0, 4)] * 2,
                SALES_SCHEMA,
            )
        )
    )
    correction = make_feed_row(5, 90, 1, 0, None)
    outdated = make_feed_row(6, 30, 1, 0, 99)
    for delivery in (correction, outdated, correction):
        facts.apply_feed(stage_feed(spark.createDataFrame([delivery], FEED_SCHEMA)))
    assert collect_sorted_rows(facts.read(), "store_key", "sales", "feed_id") == [
        (1, 0, 5),
        (2, 4, None),
        (2, 4, None),
    ]


def test_applying_the_feed_to_the_daily_report_again_changes_nothing(
    spark, awkward_dir, tmp_path
):
    report = DailyReport(spark, str(tmp_path))
    snapshot = inputs.read_staged_sales(spark, awkward_dir)
    report.load_snapshot(snapshot)
    for _ in range(2):
        report.apply_feed(
            snapshot, stage_feed(read_table(spark, awkward_dir, "sales_feed"))
        )
    assert_same_rows(
        report.read(), run_sql(modelling_sql.UPDATED_DAILY_SALES, awkward_dir)
    )
