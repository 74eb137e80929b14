"""End-to-end refresh pipeline, from source tables to published marts.

Tasks share state only through the warehouse, so each can run standalone or from an external scheduler.
Each task overwrites its own output, so reruns are idempotent.
"""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.plans import experiment, forecast, ingest, modelling, publishing
from tillhouse.sources.folders import StoragePath
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TASKS = ("extract", "load", "model", "test", "forecast", "experiment", "publish")


class TaskFailed(RuntimeError):
    """A task raised an exception on its final attempt. Not raised for quality gate failures."""


@dataclass(frozen=True)
class TaskOutcome:
    """A task's status ('pending', 'success', 'failed' or 'skipped') and its quality gate result, if any."""

    status: str = "pending"
    gate_passed: bool | None = None
    failed_checks: int | None = None


@dataclass
class Refresh:
    """Run the seven refresh tasks against a warehouse. Unenforced quality gates only record their result.

    Only the extract task calls ``open_sources``, so the other tasks can run while the source is unreachable.
    """

    warehouse: Warehouse
    open_sources: Callable[[], Mapping[str, DataFrame]]
    enforce_gates: bool = True
    retries: int = 1
    retry_delay: float = 30.0

    def run(self, *tasks: str, resume: bool = False) -> DataFrame:
        """Run the given tasks (default: all) in order and return their outcomes. Tasks after a failure are skipped.

        With ``resume``, tasks that succeeded in an earlier run are not repeated. Enforced gates persist across
        runs: a previously failed gate is rerun if its task is selected, and otherwise blocks downstream tasks.
        """
        if unknown := set(tasks) - set(TASKS):
            raise ValueError(
                f"Unknown tasks {sorted(unknown)}; the tasks are {', '.join(TASKS)}"
            )
        selected_tasks = [task for task in TASKS if task in (tasks or TASKS)]
        blocking_tasks = []
        for position, task in enumerate(selected_tasks):
            if failed_gates := [
                upstream
                for upstream in TASKS[: TASKS.index(task)]
                if self._is_closed(upstream)
            ]:
                log.warning(
                    "The %s task is skipped because the %s gate has not passed",
                    task,
                    failed_gates[0],
                )
                self._record(selected_tasks[position:], TaskOutcome("skipped"))
                self._record(
                    blocking_tasks := failed_gates[:1],
                    replace(self.outcome(failed_gates[0]), status="failed"),
                )
                break
            if (
                resume
                and self.outcome(task).status == "success"
                and not self._is_closed(task)
            ):
                continue
            error = self._run_task(task)
            if self.outcome(task).status == "failed":
                self._record(selected_tasks[position + 1 :], TaskOutcome("skipped"))
                if error:
                    raise TaskFailed(f"The {task} task failed: {error}") from error
                break
        reported_tasks = [
            task for task in TASKS if task in selected_tasks + blocking_tasks
        ]
        rows = [
            (TASKS.index(task) + 1, task, *asdict(self.outcome(task)).values())
            for task in reported_tasks
        ]
        schema = "position int, task string, status string, gate_passed boolean, failed_checks int"
        return create_local_dataframe(self.warehouse.spark, rows, schema)

    def outcome(self, task: str) -> TaskOutcome:
        """Return the task's persisted outcome. A missing or truncated status file is treated as pending."""
        status_path = self._record_path(task)
        try:
            return (
                TaskOutcome(**json.loads(status_path.read_text()))
                if status_path.exists()
                else TaskOutcome()
            )
        except json.JSONDecodeError:
            return TaskOutcome()

    def extract(self) -> None:
        ingest.extract(self.warehouse, self.open_sources())

    def load(self) -> None:
        ingest.load(self.warehouse)

    def model(self) -> None:
        modelling.build_star(self.warehouse)

    def test(self) -> TaskOutcome:
        failed_checks = modelling.count_failed_checks(
            modelling.validate_star_schema(self.warehouse)
        )
        return self._gate(failed_checks == 0, failed_checks)

    def forecast(self) -> TaskOutcome:
        return self._gate(forecast.forecast_chain(self.warehouse, self.enforce_gates))

    def experiment(self) -> None:
        experiment.estimate_promo_lift(self.warehouse)

    def publish(self) -> None:
        publishing.publish(self.warehouse)

    def _is_closed(self, task: str) -> bool:
        return self.enforce_gates and self.outcome(task).gate_passed is False

    def _gate(self, passed: bool, failed_checks: int | None = None) -> TaskOutcome:
        return TaskOutcome(
            "success" if passed or not self.enforce_gates else "failed",
            passed,
            failed_checks,
        )

    def _run_task(self, task: str) -> Exception | None:
        """Run a task with retries, record its outcome, and return the last exception if every attempt raised."""
        # Reset this task and all downstream tasks to pending, since their outputs are about to become stale.
        self._record(TASKS[TASKS.index(task) :], TaskOutcome())
        for attempts_left in range(self.retries, -1, -1):
            try:
                self._record([task], getattr(self, task)() or TaskOutcome("success"))
                return None
            except Exception as error:
                log.warning(
                    "The %s task stopped with %d attempts left: %s",
                    task,
                    attempts_left,
                    error,
                )
                if not attempts_left:
                    self._record([task], TaskOutcome("failed"))
                    return error
                time.sleep(self.retry_delay)

    def _record(self, tasks: Sequence[str], outcome: TaskOutcome) -> None:
        for task in tasks:
            if self.outcome(task) != outcome:
                self._record_path(task).write_text(json.dumps(asdict(outcome)))

    def _record_path(self, task: str) -> StoragePath:
        return StoragePath(self.warehouse.spark, f"{self.warehouse.status}/{task}.json")
