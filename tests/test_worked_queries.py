"""End-to-end query tests on a synthetic three-store dataset, with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from tests.made_up import date_at_offset, make_feed_row, make_sales_row, write_tables
from tests.support import collect_sorted_rows
from tillhouse.queries import forecasts, jobs, modelling, reports, streams, submissions


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write the test dataset. Store 3 is missing from the stores table, and day 0 is a Monday."""
    sales = [
        make_sales_row(1, 0, 10, promo=1),
        make_sales_row(1, 7, 20),
        make_sales_row(1, 14, 6),
        make_sales_row(1, 6, 5, promo=2),
    ]
    sales += [
        make_sales_row(2, 0, 30),
        make_sales_row(2, 0, 10),
        make_sales_row(2, 1, 20, holiday="a"),
        make_sales_row(3, 0, 7),
    ]
    forecast_rows = [
        (1, "m", date_at_offset(0), 7.0),
        (1, "m", date_at_offset(7), 23.0),
        (1, "n", date_at_offset(0), 11.0),
        (1, "n", date_at_offset(20), 1.0),
    ]
    forecast_rows += [
        (2, "m", date_at_offset(0), 40.0),
        (2, "n", date_at_offset(0), 45.0),
        (2, "n", date_at_offset(1), None),
    ]
    feed = [
        make_feed_row(1, 5, 1, 0, 99),
        *[make_feed_row(2, 50, 1, 0, 9)] * 2,
        make_feed_row(3, 61, 2, 0, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        store_days=sales,
        stores=[(1, "a", "a", 100.0), (2, "a", "a", 300.0)],
        plan_forecasts=forecast_rows,
        store_closures=[
            (1, date_at_offset(14), "refit", None),
            (1, date_at_offset(14), "again", None),
            (2, None, "undated", None),
        ],
        sales_feed=[*feed, make_feed_row(4, 2 * 24 * 60, 3, 0, 1, promo=9)],
    )


def test_residual_band(spark, tiny_dir):
    intervals_df = submissions.residual_band(spark, tiny_dir).filter("store_id = 1")
    assert collect_sorted_rows(
        intervals_df, "model", "sigma", "yhat_lower", "outside"
    ) == [
        ("m", 3, pytest.approx(7 - 5.88), False),
        ("m", 3, pytest.approx(23 - 5.88), False),
        ("n", 0, 11, True),
    ]


def test_model_leaderboard(spark, tiny_dir):
    assert collect_sorted_rows(submissions.model_leaderboard(spark, tiny_dir)) == [
        (1, "m", 2, 3, 2, 1),
        (2, "n", 3, 2, 2, 1),
    ]


def test_forecast_table(spark, tiny_dir):
    assert collect_sorted_rows(submissions.forecast_table(spark, tiny_dir)) == [
        (date_at_offset(0), "1", "n", 10, 11, 11, 11, False),
        (date_at_offset(0), "2", "m", 40, 40, 40, 40, False),
        (date_at_offset(20), "1", "n", None, 1, 1, 1, True),
    ]


def test_bottom_up_forecast(spark, tiny_dir):
    assert collect_sorted_rows(
        submissions.bottom_up_forecast(spark, tiny_dir)
        .filter("model = 'n'")
        .drop("model")
    ) == [
        (date_at_offset(0), "chain", None, 2, 56, 50),
        (date_at_offset(0), "type", "a", 2, 56, 50),
        (date_at_offset(20), "chain", None, 1, 1, None),
        (date_at_offset(20), "type", "a", 1, 1, None),
    ]


def test_recursive_weekday_forecast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_days=[
            make_sales_row(1, offset, 16 * (offset // 7)) for offset in range(28)
        ],
    )
    forecast_df = forecasts.recursive_weekday_forecast(spark, data_dir).filter(
        "step IN (1, 8, 15)"
    )
    assert collect_sorted_rows(forecast_df, "date", "yhat") == [
        (date_at_offset(28), 24),
        (date_at_offset(35), 30),
        (date_at_offset(42), 33.5),
    ]


def test_quarantine_bad_facts(spark, tiny_dir):
    assert collect_sorted_rows(
        modelling.quarantine_bad_facts(spark, tiny_dir).filter("status != 'clean'"),
        "sales",
        "status",
    ) == [
        (5, "bad_flag"),
        (7, "unknown_store"),
        (10, "repeated_key"),
        (30, "repeated_key"),
    ]


def test_sales_by_competition(spark, tiny_dir):
    assert collect_sorted_rows(reports.sales_by_competition(spark, tiny_dir)) == [
        pytest.approx(("a", 2, 200, 15.125, 9.75 / 200, 1))
    ]


def test_stream_quality_monitor(spark, tiny_dir):
    hourly_metrics = (
        streams.stream_quality_monitor(spark, tiny_dir)
        .toArrow()
        .sort_by("hour_start")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in hourly_metrics] == [
        (datetime(2024, 1, 1, 0, tzinfo=UTC), 2, 0, 0, 0, 0),
        (datetime(2024, 1, 1, 1, tzinfo=UTC), 1, 0, 1, 0, 0),
        (datetime(2024, 1, 3, 0, tzinfo=UTC), 1, 1, 0, 1, 1),
    ]


def test_stream_forecast_error(spark, tiny_dir):
    errors_df = streams.stream_forecast_error(spark, tiny_dir)
    assert collect_sorted_rows(errors_df) == [
        ("m", date_at_offset(0), 2, 9, 47, 21),
        ("n", date_at_offset(0), 2, 9, 56, 23.5),
    ]


def test_feed_to_marts_job_stops_on_failed_forecast_validation(spark, tiny_dir):
    written_df = jobs.feed_to_marts_job(spark, tiny_dir).dropna(subset="n_rows")
    assert collect_sorted_rows(written_df, "object_name", "n_rows", "total_sales") == [
        ("dim_date", 4, None),
        ("dim_store", 2, None),
        ("fct_sales", 5, 9 + 20 + 6 + 0 + 20),
        ("quarantine", 2, 5 + 1),
    ]
