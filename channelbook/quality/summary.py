"""JSON summary reports of check results, and the quality gate that stops a run on fatal failures."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.operators.stacking import union_all
from channelbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Warehouse report names for the two standard check suites.
STAGING_REPORT = "staging_checks"
BLOCKING_REPORT = "mart_checks"

SUMMARY_COUNT_COLUMNS = ["total_checks", "passed", "failed", "fatal_failures"]
_SUMMARY_SCHEMA = (
    "total_checks bigint, passed bigint, failed bigint, fatal_failures bigint, details array<struct<"
    "check: string, table: string, passed: boolean, severity: string, n_violations: bigint, detail: string>>"
)


class QualityGateError(RuntimeError):
    """Raised when blocking checks fail. This is a data error, so it is not retryable."""

    def __init__(self, fatal_failures: int):
        super().__init__(
            f"{fatal_failures} blocking quality check(s) failed; nothing was published"
        )
        self.fatal_failures = fatal_failures


def summarize(results: DataFrame) -> DataFrame:
    """Aggregate results into one row with the `SUMMARY_COUNT_COLUMNS` and per-check ``details`` in suite order."""
    check_struct = F.struct(
        "position",
        F.col("check_name").alias("check"),
        F.col("table_name").alias("table"),
        "passed",
        "severity",
        "n_violations",
        "detail",
    )
    return results.agg(
        F.count("*").alias("total_checks"),
        F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_if("fatal").alias("fatal_failures"),
        F.transform(
            F.sort_array(F.collect_list(check_struct)),
            lambda x: x.dropFields("position"),
        ).alias("details"),
    )


def save_summary(
    warehouse: Warehouse, report_name: str, results: DataFrame
) -> dict[str, Any]:
    """Evaluate the checks, save their summary as one JSON object and return it. Failures only log a warning."""
    summary = summarize(results).first().asDict(recursive=True)
    warehouse.report(report_name).save(summary)
    logger.info(
        "%s: %d of %d passed", report_name, summary["passed"], summary["total_checks"]
    )
    for check in summary["details"]:
        if not check["passed"]:
            logger.warning("%(check)s on %(table)s: %(detail)s", check)
    return summary


def read_summary(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest summary of the named report, with the same schema as `summarize` returns."""
    return warehouse.spark.read.json(
        warehouse.report(name).path(), _SUMMARY_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def enforce_gate(warehouse: Warehouse, report_name: str, results: DataFrame) -> None:
    """Raise if any result is fatal. The summary is saved first so that a blocked run can be diagnosed."""
    fatal_failures = save_summary(warehouse, report_name, results)["fatal_failures"]
    if fatal_failures:
        raise QualityGateError(fatal_failures)


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Explode a summary into one row per check, repeating the summary counts on each row."""
    return summary.select(
        F.posexplode("details").alias("index", "entry"), *SUMMARY_COUNT_COLUMNS
    ).select(
        (F.col("index") + 1).alias("position"),
        F.col("entry.check").alias("check_name"),
        F.col("entry.table").alias("table_name"),
        "entry.severity",
        "entry.n_violations",
        "entry.detail",
        F.col("entry.passed").alias("check_passed"),
        *SUMMARY_COUNT_COLUMNS,
    )


def quality_before_after(
    staging_summary: DataFrame, blocking_summary: DataFrame
) -> DataFrame:
    """Return the passed and failed check counts before and after cleaning."""
    summaries_by_stage = {
        "Staging (raw)": staging_summary,
        "Marts (cleaned)": blocking_summary,
    }
    return union_all(
        summary.select(F.lit(stage).alias("stage"), "total_checks", "passed", "failed")
        for stage, summary in summaries_by_stage.items()
    )
