"""Declarative data quality checks for any table.

Checks are immutable objects, and `run_checks` turns a list of them into one lazy results DataFrame. Uniqueness,
completeness, range and freshness checks on a table share a single scan. A check's target is a column name, a SQL
expression or a `Column`. A failed check is fatal if its severity is ``"fail"``, and non-fatal if it is ``"warn"``.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.money import sum_or_zero
from channelbook.functions.text import percent_text
from channelbook.functions.times import day_of
from channelbook.operators.stacking import union_all

Severity = Literal["fail", "warn"]
Target = str | Column

RESULT_COLUMNS = [
    "position",
    "check_name",
    "table_name",
    "passed",
    "severity",
    "n_violations",
    "detail",
    "fatal",
]
STALE_MESSAGE = "no data for the last expected day; "


class CheckMessages(NamedTuple):
    """A check's name and detail templates, with ``{violations}``, ``{rows}`` and ``{rate}`` as metric placeholders."""

    check_name: str
    on_pass: str
    on_failure: str


@dataclass(frozen=True, eq=False)
class Uniqueness:
    """Check that keys are unique.

    Violations are the row count minus the distinct key count, so each row with a null key column counts as one.
    """

    table: str
    key: Target | Sequence[Target]
    severity: Severity = "fail"

    @property
    def parts(self) -> list[Target]:
        return [self.key] if isinstance(self.key, Target) else list(self.key)

    def violations(self) -> Column:
        return F.count("*") - F.count_distinct(*map(_target_expression, self.parts))

    def wording(self) -> CheckMessages:
        key = " || ".join(map(_target_label, self.parts))
        return CheckMessages(
            f"uniqueness({key})",
            "no duplicates",
            f"{{violations}} duplicate {key} value(s) out of {{rows}} rows",
        )


@dataclass(frozen=True, eq=False)
class Completeness:
    """Check that the null rate is at most ``max_null_rate``. Nulls count as violations even if the check passes."""

    table: str
    column: Target
    max_null_rate: float = 0.0
    severity: Severity = "warn"

    def violations(self) -> Column:
        return F.count("*") - F.count(_target_expression(self.column))

    def wording(self) -> CheckMessages:
        detail = f"{{violations}}/{{rows}} nulls ({{rate}}), threshold {Decimal(str(self.max_null_rate)):.1%}"
        return CheckMessages(
            f"completeness({_target_label(self.column)})", detail, detail
        )


@dataclass(frozen=True, eq=False)
class ValueRange:
    """Check that values are within the given inclusive bounds. Nulls are ignored."""

    table: str
    column: Target
    min_value: float | None = None
    max_value: float | None = None
    severity: Severity = "fail"

    def violations(self) -> Column:
        value = _target_expression(self.column)
        return F.count_if(
            (value < F.lit(self.min_value)) | (value > F.lit(self.max_value))
        )

    def wording(self) -> CheckMessages:
        failure_message = (
            f"{{violations}} row(s) outside [{self.min_value}, {self.max_value}]"
        )
        return CheckMessages(
            f"value_range({_target_label(self.column)})",
            "all values in range",
            failure_message,
        )


@dataclass(frozen=True, eq=False)
class Freshness:
    """Check that data exists for the day before ``as_of``, with no rows after that day or before ``first_day``.

    Violations are the rows outside that range; null dates are ignored. A table with no rows for the last day fails
    even with zero violations, and its detail starts with `STALE_MESSAGE`.
    """

    table: str
    column: Target
    first_day: date
    as_of: date
    severity: Severity = "warn"

    @property
    def last_day(self) -> date:
        return self.as_of - timedelta(days=1)

    def violations(self) -> Column:
        return F.count_if(
            ~day_of(_target_expression(self.column)).between(
                self.first_day, self.last_day
            )
        )

    def is_stale(self) -> Column:
        return F.count_if(day_of(_target_expression(self.column)) == self.last_day) == 0

    def wording(self) -> CheckMessages:
        failure_message = (
            f"{{violations}} row(s) dated outside [{self.first_day}, {self.last_day}]"
        )
        return CheckMessages(
            f"freshness({_target_label(self.column)})",
            f"data up to {self.last_day}",
            failure_message,
        )


@dataclass(frozen=True, eq=False)
class ReferentialIntegrity:
    """Check that every foreign key matches a parent row.

    Violations are orphan rows, with the same semantics as `channelbook.operators.references`: a single null parent
    key masks all orphans, so also check the parent key for completeness.
    """

    table: str
    column: Target
    parent_table: str
    parent_column: Target
    severity: Severity = "warn"
    allow_null: bool = True

    def wording(self) -> CheckMessages:
        parent = f"{self.parent_table}.{_target_label(self.parent_column)}"
        return CheckMessages(
            f"referential_integrity({self.table}.{_target_label(self.column)} -> {parent})",
            "all references resolve",
            f"{{violations}} orphan reference(s) with no matching {parent}",
        )


TableCheck = Uniqueness | Completeness | ValueRange | Freshness
Check = TableCheck | ReferentialIntegrity


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with `RESULT_COLUMNS` and ``rows_checked``. ``position`` is 1-based."""
    if not checks:
        raise ValueError("there are no checks to run")
    checks_by_table: dict[str, dict[int, TableCheck]] = defaultdict(dict)
    metrics = []
    for position, check in enumerate(checks, 1):
        if check.severity not in get_args(Severity):
            raise ValueError(
                f"severity must be 'fail' or 'warn', not {check.severity!r}"
            )
        if isinstance(check, ReferentialIntegrity):
            metrics.append(_count_orphans(tables, check, position))
        else:
            checks_by_table[check.table][position] = check
    metrics += [
        _measure_table(tables[name], table_checks)
        for name, table_checks in checks_by_table.items()
    ]
    return _with_check_results(union_all(metrics), checks)


def _measure_table(table: DataFrame, checks: Mapping[int, TableCheck]) -> DataFrame:
    counts = [
        F.struct(
            F.lit(position).alias("position"),
            check.violations().alias("n_violations"),
            (check.is_stale() if isinstance(check, Freshness) else F.lit(False)).alias(
                "is_stale"
            ),
        )
        for position, check in checks.items()
    ]
    totals = table.agg(
        F.array(*counts).alias("counts"), F.count("*").alias("rows_checked")
    )
    return totals.select(F.inline("counts"), "rows_checked")


def _count_orphans(
    tables: Mapping[str, DataFrame], check: ReferentialIntegrity, position: int
) -> DataFrame:
    """Count orphan rows by unioning both tables and aggregating by key.

    This avoids a join, so it is not sensitive to skewed keys or a large parent table.
    """
    children = tables[check.table].select(
        _target_expression(check.column).alias("key"), F.lit(1).alias("child")
    )
    parents = tables[check.parent_table].select(
        _target_expression(check.parent_column).alias("key"), F.lit(1).alias("parent")
    )
    key_counts = (
        union_all([children, parents])
        .groupBy("key")
        .agg(F.count("child").alias("children"), F.count("parent").alias("parents"))
    )
    is_null = F.isnull("key")
    n_children = F.col("children")
    n_parents = F.col("parents")
    n_orphans = sum_or_zero(F.when(~is_null & (n_parents == 0), n_children))
    if not check.allow_null:
        n_orphans = F.when(F.sum(n_parents) > 0, n_orphans).otherwise(
            sum_or_zero(n_children)
        )
    return key_counts.agg(
        F.lit(position).alias("position"),
        F.when(F.bool_or(is_null & (n_parents > 0)), 0)
        .otherwise(n_orphans)
        .alias("n_violations"),
        F.lit(False).alias("is_stale"),
        sum_or_zero(n_children).alias("rows_checked"),
    )


def _with_check_results(metrics: DataFrame, checks: Sequence[Check]) -> DataFrame:
    check_metadata = [
        {
            "table_name": check.table,
            "severity": check.severity,
            "tolerated_rate": _tolerated_rate(check),
        }
        | check.wording()._asdict()
        for check in checks
    ]
    metadata_array = F.from_json(
        F.lit(json.dumps(check_metadata)),
        "array<struct<table_name: string, severity: string, tolerated_rate: double, "
        "check_name: string, on_pass: string, on_failure: string>>",
    )
    within_threshold = F.coalesce(
        F.try_divide("n_violations", "rows_checked"), F.lit(0.0)
    ) <= F.col("tolerated_rate")
    passed = within_threshold & ~F.col("is_stale")
    detail = F.when(passed, F.col("on_pass")).otherwise(
        F.concat_ws("", F.when(F.col("is_stale"), STALE_MESSAGE), "on_failure")
    )
    for placeholder, value in {
        "{violations}": F.col("n_violations").cast("string"),
        "{rows}": F.col("rows_checked").cast("string"),
        "{rate}": percent_text("n_violations", "rows_checked"),
    }.items():
        detail = F.replace(detail, F.lit(placeholder), value)
    return (
        metrics.withColumn("check", F.element_at(metadata_array, F.col("position")))
        .select("*", "check.*")
        .withColumns(
            {
                "passed": passed,
                "detail": detail,
                "fatal": ~passed & (F.col("severity") == "fail"),
            }
        )
        .select(*RESULT_COLUMNS, "rows_checked")
    )


def _tolerated_rate(check: Check) -> float:
    return float(check.max_null_rate) if isinstance(check, Completeness) else 0.0


def _target_expression(target: Target) -> Column:
    return F.expr(target) if isinstance(target, str) else target


def _target_label(target: Target) -> str:
    return (
        target
        if isinstance(target, str)
        else repr(target).removeprefix("Column<'").removesuffix("'>")
    )
