"""Quality checks configured in a rule table, so that analysts can add checks without a release."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from channelbook.functions.columns import to_column
from channelbook.quality.checks import (
    Check,
    Completeness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
    run_checks,
)
from channelbook.session import create_local_df

logger = logging.getLogger(__name__)


class _InvalidRuleError(ValueError):
    """Raised when a rule cannot be run against the given tables."""


def run_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result per rule. Invalid rules are marked as failed and not ``runnable``; valid rules still run.

    Rules are configuration and are collected to the driver to build the query plan. Their table and column names
    are matched exactly against the tables' schemas and never parsed as SQL.
    """
    checks: list[Check] = []
    rule_metadata = []
    for rule in rules.collect():
        try:
            checks.append(_to_check(rule, tables))
            position = len(checks)
        except _InvalidRuleError as exc:
            logger.warning("rule %s cannot run: %s", rule.rule_id, exc)
            position = None
        rule_metadata.append((rule.rule_id, position, rule.severity == "fail"))

    spark = rules.sparkSession
    result_schema = "position int, n_violations bigint, passed boolean"
    results = (
        run_checks(tables, checks)
        if checks
        else create_local_df(spark, [], result_schema)
    )
    passed = F.coalesce("passed", F.lit(False))
    return (
        create_local_df(
            spark, rule_metadata, "rule_id bigint, position int, is_blocking boolean"
        )
        .join(results, "position", "left")
        .select(
            "rule_id",
            F.isnotnull("position").alias("runnable"),
            "n_violations",
            passed.alias("passed"),
            (~passed & F.col("is_blocking")).alias("fatal"),
        )
    )


def _to_check(rule: Row, tables: Mapping[str, DataFrame]) -> Check:
    data_type = _get_column_type(tables, rule.table_name, rule.column_name)
    table = rule.table_name
    column = to_column(rule.column_name)
    match rule.kind:
        case "uniqueness" if rule.second_column is None:
            return Uniqueness(table, column)
        case "uniqueness":
            _get_column_type(tables, table, rule.second_column)
            return Uniqueness(table, [column, to_column(rule.second_column)])
        case "completeness":
            return Completeness(table, column, rule.max_null_rate or 0.0)
        case "value_range":
            if not isinstance(data_type, NumericType):
                raise _InvalidRuleError(f"{rule.column_name} is not numeric")
            return ValueRange(table, column, rule.min_value, rule.max_value)
        case "referential_integrity":
            if (
                _get_column_type(tables, rule.parent_table, rule.parent_column)
                != data_type
            ):
                raise _InvalidRuleError(
                    f"{rule.column_name} and {rule.parent_column} differ in type"
                )
            return ReferentialIntegrity(
                table, column, rule.parent_table, to_column(rule.parent_column)
            )
    raise _InvalidRuleError(f"unknown kind {rule.kind!r}")


def _get_column_type(
    tables: Mapping[str, DataFrame], table: str | None, column: str | None
) -> DataType:
    if table not in tables:
        raise _InvalidRuleError(f"unknown table {table!r}")
    if column not in tables[table].columns:
        raise _InvalidRuleError(f"{table} has no column {column!r}")
    return tables[table].schema[column].dataType
