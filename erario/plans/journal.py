"""Persistent run state, used to resume an interrupted run."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep, time
from typing import Any

from pyspark.sql import DataFrame

from erario.sources.files import Location

log = logging.getLogger(__name__)

_ATTEMPT_SCHEMA = (
    "execution int, task_name string, attempt int, succeeded boolean, error string"
)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed task, and the delay between attempts."""

    retries: int = 3
    delay_seconds: float = 30


class RunJournal:
    """Stores a run's settings, executions and task attempts as small JSON files.

    A run has one initial execution, plus one each time it is resumed.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._attempts = folder / "attempts"

    def save_settings(self, settings: dict[str, Any]) -> None:
        """Save the settings needed to resume the run. They can be written only once."""
        (self._folder / "settings.json").create_json(settings)

    def settings(self) -> dict[str, Any]:
        """Return the settings that the run was started with."""
        return (self._folder / "settings.json").read_json()

    def begin_execution(self) -> int:
        """Record the start of an execution and return its number."""
        executions_dir = self._folder / "executions"
        execution = len(executions_dir.names()) + 1
        (executions_dir / f"{execution:04d}.json").create_json({"started_at": time()})
        return execution

    def end_execution(self, execution: int, unfinished: list[str]) -> None:
        """Record an execution's outcome, marking it as failed if any tasks are unfinished."""
        outcome = {
            "status": "failed" if unfinished else "succeeded",
            "unfinished": unfinished,
        }
        (self._folder / "outcomes" / f"{execution:04d}.json").create_json(outcome)

    def outcomes(self) -> list[dict[str, Any]]:
        """Return the outcomes of completed executions, oldest first."""
        outcomes_dir = self._folder / "outcomes"
        return [(outcomes_dir / name).read_json() for name in outcomes_dir.names()]

    def finished_tasks(self) -> dict[str, int]:
        """Map each task that succeeded in any execution to the table version it wrote."""
        attempts = [
            (self._attempts / name).read_json() for name in self._attempts.names()
        ]
        return {
            entry["task_name"]: entry["version"]
            for entry in attempts
            if entry["succeeded"]
        }

    def attempts(self) -> DataFrame:
        """Return every recorded task attempt and its outcome."""
        return self._folder.spark.read.schema(_ATTEMPT_SCHEMA).json(self._attempts.path)

    def try_task(
        self,
        execution: int,
        task_name: str,
        action: Callable[[], int],
        policy: RetryPolicy,
    ) -> bool:
        """Run a task until it succeeds or exhausts its retries, and return whether it succeeded.

        ``action`` returns the version of the table that it wrote.
        """
        for attempt in range(1, policy.retries + 2):
            if attempt > 1:
                sleep(policy.delay_seconds)
            try:
                version, error = action(), None
            except Exception as exc:
                version, error = None, f"{type(exc).__name__}: {exc}"
                log.warning("attempt %d of %s failed: %s", attempt, task_name, error)
            (
                self._attempts / f"{execution:04d}-{task_name}-{attempt}.json"
            ).create_json(
                {
                    "execution": execution,
                    "task_name": task_name,
                    "attempt": attempt,
                    "succeeded": error is None,
                    "error": error,
                    "version": version,
                }
            )
            if error is None:
                return True
        return False
