"""Test the refresh pipeline's quality gates, retries, restarts and reruns through the Python API and the CLI."""

from functools import partial

import pytest
from pyspark.sql.functions import assert_true, col

from tests import made_up
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse import cli
from tillhouse.operators import star
from tillhouse.plans import ingest, modelling, publishing
from tillhouse.plans.refresh import TaskOutcome, Refresh, TaskFailed
from tillhouse.queries import jobs, modelling_sql, reports_sql
from tillhouse.sources.warehouse import Warehouse

RESULTS = ("forecast", "forecast_metrics", "promo_effect")


def make_refresh(warehouse, data_dir, **options) -> Refresh:
    return Refresh(
        warehouse,
        partial(ingest.parquet_sources, warehouse.spark, data_dir),
        retry_delay=0,
        **options,
    )


def collect_statuses(outcomes) -> list[str]:
    return [row.status for row in outcomes.orderBy("position").collect()]


def reset_catalog(warehouse) -> None:
    """Drop the warehouse's catalog entries but keep its files, simulating a new application without a metastore."""
    spark = warehouse.spark
    for layer in (warehouse.source, warehouse.raw, warehouse.staging, warehouse.marts):
        for table in (
            spark.catalog.listTables(layer.name)
            if spark.catalog.databaseExists(layer.name)
            else []
        ):
            spark.sql(f"DROP {layer.kind(table.name)} {layer.qualified(table.name)}")


def test_gated_refresh_counts_failed_checks(spark, awkward_dir):
    n_failed = (
        run_sql(modelling_sql.QUALITY_REPORT, awkward_dir)["passed"]
        .to_pylist()
        .count(False)
    )
    assert collect_sorted_rows(jobs.gated_refresh(spark, awkward_dir))[2:5] == [
        (3, "model", "success", None),
        (4, "test", "failed", n_failed),
        (5, "forecast", "skipped", None),
    ]


def test_report_only_gates_record_failures_without_blocking_writes(warehouse, tmp_path):
    short_history_dir = made_up.write_tables(
        tmp_path,
        store_days=[made_up.make_sales_row(1, offset, offset) for offset in range(112)],
    )
    pipeline = make_refresh(warehouse, short_history_dir, enforce_gates=False)
    assert collect_statuses(pipeline.run()) == ["success"] * 7
    assert pipeline.outcome("test") == TaskOutcome(
        "success", gate_passed=False, failed_checks=1
    )
    assert pipeline.outcome("forecast") == TaskOutcome("success", gate_passed=False)
    counts = dict(
        collect_sorted_rows(warehouse.marts.read("row_counts"), "object_name", "n_rows")
    )
    assert (counts["forecast"], counts["promo_effect"], counts["store_summary"]) == (
        0,
        1,
        0,
    )


def test_resumes_after_failed_fact_write_without_rereading_source(
    warehouse, clean_dir, monkeypatch
):
    tasks = ("extract", "load", "model", "publish")
    attempts = []
    original_sales_fact = star.sales_fact

    def failing_sales_fact(staged):
        attempts.append(1)
        return original_sales_fact(staged).filter(
            assert_true(col("store_key") < 4).isNull()
        )

    with monkeypatch.context() as patch, pytest.raises(TaskFailed):
        patch.setattr(star, "sales_fact", failing_sales_fact)
        make_refresh(warehouse, clean_dir).run(*tasks)
    assert len(attempts) == 2
    assert warehouse.marts.has("dim_date") and not warehouse.attach().marts.has(
        "fct_sales"
    )

    resumed_pipeline = Refresh(
        warehouse, lambda: pytest.fail("the source was read again")
    )
    assert [resumed_pipeline.outcome(task).status for task in tasks] == [
        "success",
        "success",
        "failed",
        "skipped",
    ]
    assert (
        collect_statuses(resumed_pipeline.run(*tasks, resume=True)) == ["success"] * 4
    )
    assert_same_rows(
        warehouse.marts.read("daily_sales"), run_sql(reports_sql.DAILY_SALES, clean_dir)
    )


def test_failed_write_preserves_published_tables_and_views(warehouse, clean_dir):
    marts = warehouse.marts
    expected = run_sql(reports_sql.DAILY_SALES, clean_dir)
    make_refresh(warehouse, clean_dir).run("extract", "load", "model", "publish")
    for n_rows in (1, 2, 3):
        marts.replace_table("forecast", warehouse.spark.range(n_rows))
    for name in ("fct_sales", "forecast"):
        with pytest.raises(Exception, match="made-up failure"):
            marts.replace_table(
                name,
                warehouse.spark.sql("SELECT int(raise_error('made-up failure')) x"),
            )
    for _ in range(2):  # Check both before and after reattaching the warehouse.
        assert marts.read("forecast").count() == 3
        assert_same_rows(marts.read("daily_sales"), expected)
        reset_catalog(warehouse)
        warehouse.attach()


def test_report_only_gate_failure_blocks_downstream_tasks_once_enforced(
    warehouse, awkward_dir
):
    make_refresh(warehouse, awkward_dir, enforce_gates=False).run(
        "extract", "load", "model", "test"
    )
    gated_pipeline = make_refresh(warehouse, awkward_dir)
    assert (
        collect_statuses(gated_pipeline.run(resume=True))
        == ["success"] * 3 + ["failed"] + ["skipped"] * 3
    )
    assert collect_sorted_rows(gated_pipeline.run("experiment"), "task", "status") == [
        ("experiment", "skipped"),
        ("test", "failed"),
    ]
    assert not any(warehouse.marts.has(name) for name in RESULTS)


def test_rerunning_task_resets_downstream_tasks_to_pending(warehouse, clean_dir):
    pipeline = make_refresh(warehouse, clean_dir)
    pipeline.run("extract", "load")
    pipeline.run("extract")
    assert pipeline.outcome("load") == TaskOutcome("pending")
    with pytest.raises(ValueError, match="Unknown tasks"):
        pipeline.run("lode")


def test_load_requires_both_extracts(warehouse):
    with pytest.raises(FileNotFoundError, match="run the extract task first"):
        ingest.load(warehouse)


def test_reporting_views_reflect_rebuilt_tables(warehouse, awkward_dir, clean_dir):
    ingest.register_raw_sources(warehouse, clean_dir)
    modelling.build_star(warehouse)
    publishing.publish_views(warehouse.marts)
    ingest.register_raw_sources(warehouse, awkward_dir)
    modelling.build_star(warehouse)
    assert_same_rows(
        warehouse.marts.read("daily_sales"),
        run_sql(reports_sql.DAILY_SALES, awkward_dir),
    )
    assert_same_rows(
        warehouse.marts.read("store_summary"),
        run_sql(reports_sql.STORE_SUMMARY, awkward_dir),
    )


def test_dashboard_extract_rows_are_numbered_in_sort_order(spark, awkward_dir):
    all_rows = collect_sorted_rows(jobs.dashboard_extracts(spark, awkward_dir))

    def get_extract_rows(name):
        extract_rows = [row[1:] for row in all_rows if row[0] == name]
        assert [position for position, *_ in extract_rows] == list(
            range(1, len(extract_rows) + 1)
        )
        return [row[1:] for row in extract_rows]

    def get_expected_rows(sql, label_col, order_by):
        table = run_sql(
            f"SELECT {label_col}::VARCHAR, total_sales FROM ({sql}) ORDER BY {order_by}",
            awkward_dir,
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    daily_rows = get_expected_rows(reports_sql.DAILY_SALES, "date_day", "date_day")
    assert get_extract_rows("daily_sales") == daily_rows
    assert get_extract_rows("store_summary") == get_expected_rows(
        reports_sql.STORE_SUMMARY, "store_key", "total_sales DESC, store_key"
    )
    assert get_extract_rows("forecast") == daily_rows[-84:] + [
        (str(made_up.date_at_offset(371 + i)), None) for i in range(42)
    ]
    assert (
        get_extract_rows("forecast_metrics") + get_extract_rows("promo_effect")
        == [(None, None)] * 4
    )


@pytest.fixture
def seed_options(tmp_path):
    # Synthetic files: one sales line is malformed, and one references an unknown store.
    sales_lines = [
        made_up.SALES_HEADER,
        "1,1,2024-01-01,70,7,1,0,0,0",
        "broken",
        "2,1,2024-01-01,5,1,1,0,0,0",
    ]
    (tmp_path / "sales.csv").write_text("\r\n".join(sales_lines), newline="")
    (tmp_path / "stores.csv").write_text(f"{made_up.STORE_HEADER}\n1,a,b,10\n")
    return (
        "--sales",
        str(tmp_path / "sales.csv"),
        "--stores",
        str(tmp_path / "stores.csv"),
    )


def test_cli_commands_reuse_state_persisted_by_earlier_runs(
    spark, tmp_path, seed_options, capsys, caplog
):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), "cli_")

    def run_cli(command, *options):
        reset_catalog(warehouse)
        return cli.main([command, warehouse.root, "--prefix", "cli_", *options])

    assert run_cli("seed", *seed_options) == 0
    assert collect_sorted_rows(
        warehouse.source.read("rejected_lines"), "line_no", "reason", "line_text"
    ) == [(3, "shape", "broken")]
    assert run_cli("refresh") == 1
    assert "Check relationships on fct_sales.store_key has 1 failures" in caplog.text
    assert run_cli("dashboard") == 2
    assert run_cli("refresh", "--resume", "--report-only") == 0
    assert run_cli("dashboard") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.dashboard}/daily_sales"), "total_sales"
    ) == [(75,)]
    assert "skipped" in capsys.readouterr().out
