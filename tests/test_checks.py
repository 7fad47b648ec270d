from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from channelbook.quality.checks import (
    STALE_MESSAGE,
    Completeness,
    Freshness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
    run_checks,
)
from channelbook.quality.rules import run_rules
from channelbook.quality.summary import (
    QualityGateError,
    enforce_gate,
    read_summary,
    summarize,
)
from channelbook.schemas import DATASET_TABLES
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows, at, day, table


def run_single_check(spark, check, values, parent_keys=()) -> Row:
    tables = {
        "t": create_local_df(spark, zip(values), "v int"),
        "p": create_local_df(spark, zip(parent_keys), "id int"),
    }
    return run_checks(tables, [check]).first()


@pytest.mark.parametrize(
    ("check", "values", "passed", "violations", "detail"),
    [
        (
            Uniqueness("t", "v"),
            [1, 2, 2, 3],
            False,
            1,
            "1 duplicate v value(s) out of 4 rows",
        ),
        (Uniqueness("t", "v"), [1, 2, 3], True, 0, "no duplicates"),
        (
            Uniqueness("t", "v"),
            [1, None],
            False,
            1,
            "1 duplicate v value(s) out of 2 rows",
        ),
        (
            Uniqueness("t", "abs(v)"),
            [1, -1],
            False,
            1,
            "1 duplicate abs(v) value(s) out of 2 rows",
        ),
        (
            Completeness("t", "v"),
            [1, None, 3, 4],
            False,
            1,
            "1/4 nulls (25.0%), threshold 0.0%",
        ),
        (
            Completeness("t", "v", 0.25),
            [1, None, 3, 4],
            True,
            1,
            "1/4 nulls (25.0%), threshold 25.0%",
        ),
        (Completeness("t", "v"), [], True, 0, "0/0 nulls (0.0%), threshold 0.0%"),
        (ValueRange("t", "v", 0), [10, -5, 3], False, 1, "1 row(s) outside [0, None]"),
        (ValueRange("t", "v", 0, 10), [0, 10, None], True, 0, "all values in range"),
        (
            ValueRange("t", "v", 0, 9.5),
            [-1, 10, 5],
            False,
            2,
            "2 row(s) outside [0, 9.5]",
        ),
        (ValueRange("t", "v"), [-99], True, 0, "all values in range"),
    ],
)
def test_check_reports_status_violations_and_detail(
    spark, check, values, passed, violations, detail
):
    result = run_single_check(spark, check, values)
    assert (result.passed, result.n_violations, result.detail) == (
        passed,
        violations,
        detail,
    )


@pytest.mark.parametrize(
    ("parents", "allow_null", "violations"),
    [
        ([1, 2], True, 0),
        ([1, 1], True, 2),
        ([1], False, 2),
        ([1, None], False, 0),
        ([], True, 3),
        ([], False, 4),
    ],
)
def test_orphan_rows_are_counted_by_three_valued_logic(
    spark, parents, allow_null, violations
):
    result = run_single_check(
        spark,
        ReferentialIntegrity("t", "v", "p", "id", allow_null=allow_null),
        [1, 2, 2, None],
        parents,
    )
    assert result.check_name == "referential_integrity(t.v -> p.id)"
    assert (result.n_violations, result.passed, result.rows_checked) == (
        violations,
        violations == 0,
        4,
    )


def test_check_accepts_column_expression(spark):
    result = run_single_check(
        spark, ValueRange("t", F.abs("v").cast("decimal(5,2)"), max_value=3), [-4, 2]
    )
    assert (result.check_name, result.n_violations) == (
        "value_range(CAST(abs(v) AS DECIMAL(5,2)))",
        1,
    )


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    keys_df = create_local_df(spark, [("ab", "c"), ("a", "bc")], "x string, y string")
    assert run_checks({"t": keys_df}, [Uniqueness("t", ["x", "y"])]).first().passed


def test_only_failed_blocking_checks_are_fatal(spark):
    assert run_single_check(spark, Uniqueness("t", "v", "fail"), [1, 1]).fatal
    assert not run_single_check(spark, Uniqueness("t", "v", "warn"), [1, 1]).fatal
    with pytest.raises(ValueError, match="severity"):
        run_single_check(spark, Uniqueness("t", "v", "error"), [1])


def test_quality_gate_allows_warnings_and_saves_report_before_raising(spark, warehouse):
    tables = {"t": create_local_df(spark, [(1,), (1,), (None,)], "v int")}
    enforce_gate(warehouse, "checks", run_checks(tables, [Completeness("t", "v")]))

    results = run_checks(
        tables, [Completeness("t", "v"), ValueRange("t", "v", 0), Uniqueness("t", "v")]
    )
    with pytest.raises(QualityGateError, match="1 blocking") as exc_info:
        enforce_gate(warehouse, "checks", results)
    report = warehouse.report("checks").load()
    assert exc_info.value.fatal_failures == 1
    assert [
        report[name] for name in ("total_checks", "passed", "failed", "fatal_failures")
    ] == [3, 1, 2, 1]
    assert [entry["check"] for entry in report["details"]] == [
        "completeness(v)",
        "value_range(v)",
        "uniqueness(v)",
    ]
    assert list(report["details"][0]) == [
        "check",
        "table",
        "passed",
        "severity",
        "n_violations",
        "detail",
    ]
    assert read_summary(warehouse, "checks").collect() == summarize(results).collect()


def test_runs_valid_rules_and_reports_invalid_rules(spark):
    tables = {
        "t": create_local_df(
            spark, [(1, "a"), (1, "b"), (5, None), (None, "b")], "n long, s string"
        ),
        "p": create_local_df(spark, [(1, "a"), (2, None)], "n long, s string"),
    }
    invalid_outcome = (False, None, False)
    cases = [
        (dict(kind="uniqueness"), (True, 2, False)),
        (dict(kind="uniqueness", second_column="s"), (True, 2, False)),
        (dict(kind="uniqueness", second_column="n"), (True, 2, False)),
        (dict(kind="completeness", second_column="unused"), (True, 1, False)),
        (dict(kind="completeness", max_null_rate=0.25), (True, 1, True)),
        (dict(kind="value_range", max_value=4.5), (True, 1, False)),
        (dict(kind="value_range"), (True, 0, True)),
        (
            dict(kind="referential_integrity", parent_table="p", parent_column="n"),
            (True, 1, False),
        ),
        (
            dict(
                kind="referential_integrity",
                column_name="s",
                parent_table="p",
                parent_column="s",
            ),
            (True, 0, True),
        ),
        (
            dict(kind="referential_integrity", parent_table="p", parent_column="s"),
            invalid_outcome,
        ),
        (dict(kind="referential_integrity", parent_column="n"), invalid_outcome),
        (dict(kind="uniqueness", second_column="missing"), invalid_outcome),
        (dict(kind="value_range", column_name="s"), invalid_outcome),
        (dict(kind="completeness", column_name="N"), invalid_outcome),
        (dict(kind="completeness", column_name="n + 1"), invalid_outcome),
        (dict(kind="completeness", table_name=None), invalid_outcome),
        (dict(kind="Completeness"), invalid_outcome),
        (dict(kind=None), invalid_outcome),
    ]
    rules, expected = [], []
    for rule_id, (overrides, outcome) in enumerate(cases):
        severity = ("fail", "warn", None)[rule_id % 3]
        rule = {
            "rule_id": rule_id,
            "table_name": "t",
            "column_name": "n",
            "severity": severity,
        } | overrides
        rules.append([rule.get(name) for name in DATASET_TABLES["check_rules"].names])
        expected.append((rule_id, *outcome, severity == "fail" and not outcome[-1]))
    assert_same_rows(run_rules(table(spark, "check_rules", rules), tables), expected)


@pytest.mark.parametrize(
    ("moments", "passed", "violations", "is_stale"),
    [
        (["03-01 00:00", "03-09 23:59:59", None], True, 0, False),
        (["03-08 23:59:59"], False, 0, True),
        (["02-28 23:59:59", "03-09 12:00", "03-10 00:00"], False, 2, False),
        (["03-10 00:00"], False, 1, True),
        ([], False, 0, True),
    ],
)
def test_freshness_requires_previous_day_data_and_in_range_timestamps(
    spark, moments, passed, violations, is_stale
):
    df = create_local_df(
        spark,
        [(timestamp and at(timestamp),) for timestamp in moments],
        "seen timestamp_ntz",
    )
    result = run_checks(
        {"t": df}, [Freshness("t", "seen", day("03-01"), day("03-10"), "fail")]
    ).first()
    assert (result.passed, result.fatal, result.n_violations) == (
        passed,
        not passed,
        violations,
    )
    assert result.detail.startswith(STALE_MESSAGE) == is_stale
