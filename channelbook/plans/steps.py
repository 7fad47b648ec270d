"""Run a job's steps in order, with retries, a persisted run log and support for resuming interrupted runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from channelbook.quality.summary import QualityGateError
from channelbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"


@dataclass(frozen=True)
class Step:
    """An idempotent action and the tables it overwrites."""

    name: str
    action: Callable[[], object]
    writes: Sequence[str] = ()


@dataclass(frozen=True)
class RunOptions:
    """Retry settings and an optional step after which to stop early."""

    retries: int = 2
    retry_delay_seconds: float = 1.0
    stop_after: str | None = None


@dataclass
class StepRecord:
    """A run log entry. ``status`` is ``succeeded``, ``skipped``, ``failed`` or ``blocked`` (by the quality gate)."""

    step: str
    status: str
    attempts: int = 0
    duration_seconds: float = 0.0
    error: str | None = None
    table_versions: dict[str, int] = field(default_factory=dict)


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[Step],
    options: RunOptions,
    input_fingerprint: str | None = None,
) -> list[StepRecord]:
    """Run the steps, saving the `RUN_LOG` report after each, and re-raise the first unrecoverable error.

    If the previous run had the same ``input_fingerprint`` and did not finish, its completed steps are skipped,
    provided their output tables are still at the versions it wrote.
    """
    if options.stop_after not in (None, *(step.name for step in steps)):
        raise ValueError(f"there is no step {options.stop_after!r}")
    records = _find_completed_steps(warehouse, steps, input_fingerprint)
    for step in steps[len(records) :]:
        if any(record.step == options.stop_after for record in records):
            break
        record = StepRecord(step.name, "failed")
        records.append(record)
        start_time = time.monotonic()
        try:
            _run_with_retries(step, record, options)
        finally:
            record.duration_seconds = round(time.monotonic() - start_time, 3)
            record.table_versions = _table_versions(warehouse, step)
            ended = record.status == "blocked" or (
                record.status == "succeeded" and step is steps[-1]
            )
            warehouse.report(RUN_LOG).save(
                {
                    "inputs": input_fingerprint,
                    "ended": ended,
                    "steps": list(map(asdict, records)),
                }
            )
            logger.info(
                "%s %s after %.1f s", step.name, record.status, record.duration_seconds
            )
    return records


def _run_with_retries(step: Step, record: StepRecord, options: RunOptions) -> None:
    while record.status != "succeeded":
        record.attempts += 1
        try:
            step.action()
            record.status = "succeeded"
        except QualityGateError as error:
            record.status, record.error = "blocked", str(error)
            raise
        except Exception as error:
            record.error = f"{type(error).__name__}: {error}"
            if record.attempts > options.retries:
                raise
            logger.warning(
                "attempt %d of %s failed: %s", record.attempts, step.name, record.error
            )
            time.sleep(options.retry_delay_seconds)


def _find_completed_steps(
    warehouse: Warehouse, steps: Sequence[Step], input_fingerprint: str | None
) -> list[StepRecord]:
    run_log = warehouse.report(RUN_LOG)
    last_run = run_log.load() if input_fingerprint and run_log.version() else None
    if not last_run or last_run["ended"] or last_run["inputs"] != input_fingerprint:
        return []
    skipped = []
    for step, previous in zip(
        steps, (StepRecord(**entry) for entry in last_run["steps"]), strict=False
    ):
        is_unchanged = (
            previous.step == step.name
            and previous.table_versions == _table_versions(warehouse, step)
        )
        if previous.status == "failed" or not is_unchanged:
            break
        skipped.append(
            StepRecord(step.name, "skipped", table_versions=previous.table_versions)
        )
    return skipped


def _table_versions(warehouse: Warehouse, step: Step) -> dict[str, int]:
    return {name: warehouse.table(name).version() for name in step.writes}
