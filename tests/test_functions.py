from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from channelbook.functions.money import money_sum, rounded_ratio, to_cents
from channelbook.functions.text import dollar_text, padded_id, percent_text
from channelbook.functions.times import in_units, period_start, week_of
from channelbook.session import create_local_df
from tests.helpers import at, day, collect_rows


def evaluate(spark, schema, rows, expression) -> list:
    return [
        value
        for (value,) in collect_rows(
            create_local_df(spark, rows, schema).select(expression)
        )
    ]


def test_money_sums_are_exact_under_any_partitioning(spark):
    amounts = create_local_df(
        spark, [(0.1,)] * 1000 + [(1e12,), (-1e12,), (None,)], "amount double"
    )
    assert {
        amounts.repartition(n).agg(money_sum("amount")).first()[0] for n in (1, 7)
    } == {100.0}


def test_ratios_round_half_away_from_zero(spark):
    cases = {
        (2.01, 2.0): 1.01,
        (-2.01, 2.0): -1.01,
        (1004999.99, 1e6): 1.0,
        (0.0, 3.0): 0.0,
        (1.0, 0.0): None,
    }
    assert evaluate(
        spark, "a double, b double", cases, rounded_ratio("a", "b", 2)
    ) == list(cases.values())


def test_money_functions_handle_extreme_amounts_without_overflow(spark):
    assert evaluate(
        spark, "amount double", [(1e22,), (3e22,), (5.0,)], money_sum("amount")
    ) == [4e22]
    assert evaluate(
        spark, "amount double", [(1e30,), (1.005,)], to_cents("amount")
    ) == [1e30, 1.01]
    ratios = [(1e30, 2.0), (1e20, 0.5), (1.0, 2.0**-30)]
    assert evaluate(
        spark, "a double, b double", ratios, rounded_ratio("a", "b", 3)
    ) == [5e29, 2e20, 2.0**30]


def test_percentages_round_half_to_even(spark):
    cases = {
        (1, 16): "6.2%",
        (3, 16): "18.8%",
        (3, 2000): "0.2%",
        (0, 0): "0.0%",
        (5, 5): "100.0%",
    }
    assert evaluate(
        spark, "part long, whole long", cases, percent_text("part", "whole")
    ) == list(cases.values())


def test_dollar_amounts_have_separators_and_cents(spark):
    amounts = [(1234567.5,), (0.0,), (None,)]
    assert evaluate(spark, "amount double", amounts, dollar_text("amount")) == [
        "$1,234,567.50",
        "$0.00",
        None,
    ]


def test_ids_are_zero_padded_without_truncation(spark):
    numbers = [(7,), (12345678,), (-1,)]
    assert evaluate(spark, "n long", numbers, padded_id("D", "n", 6)) == [
        "D000007",
        "D12345678",
        f"D{2**64 - 1}",
    ]


def test_time_arithmetic_ignores_dst_in_session_time_zone(spark, as_if_huge):
    rows = [
        (at("03-08 01:00"), at("03-08 02:45:00.000001")),
        (datetime(1969, 1, 1), datetime(1969, 1, 1, 0, 59)),
    ]
    expression = F.struct(
        in_units(F.col("b") - F.col("a"), timedelta(seconds=1)).alias("seconds"),
        period_start("b", timedelta(minutes=30)).alias("period"),
        week_of("b").alias("week"),
    )
    dst_gap, pre_epoch = evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, expression
    )
    assert dst_gap == {
        "seconds": 6300.000001,
        "period": at("03-08 02:30"),
        "week": day("03-02"),
    }
    assert pre_epoch["period"] == datetime(1969, 1, 1, 0, 30)


def test_money_sum_propagates_non_finite_values(spark):
    for non_finite in ("inf", "-inf", "nan"):
        (total,) = evaluate(
            spark, "amount double", [(1.0,), (float(non_finite),)], money_sum("amount")
        )
        assert str(total) == non_finite
