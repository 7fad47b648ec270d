from __future__ import annotations

import logging
import math

from channelbook.dataset import Dataset
from channelbook.operators.sampling import Sample
from channelbook.quality import defects, queries
from channelbook.schemas import PAID_CHANNELS
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows, run_sql


def is_within_sampling_error(actual: int, expected: float) -> bool:
    return abs(actual - expected) <= 1 + 5 * math.sqrt(expected)


def test_inject_duplicates_copies_expected_fraction_of_rows(spark, sample_dir):
    result = queries.inject_duplicates(spark, sample_dir)
    assert_same_rows(
        result.drop("rows_after"),
        run_sql(sample_dir, "SELECT *, count(*) FROM web_events GROUP BY ALL"),
    )
    counts = result.select("rows_before", "rows_after").collect()
    assert all(before <= after <= 2 * before for before, after in counts)
    before, after = map(sum, zip(*counts, strict=True))
    assert is_within_sampling_error(after - before, 0.01 * before)


def test_inject_negatives_affects_exactly_five_rows(spark, awkward_dir):
    result = queries.inject_negatives(spark, awkward_dir)
    assert_same_rows(
        result.drop("injected", "new_spend"),
        Dataset(spark, awkward_dir).raw("ad_spend"),
    )
    rows = result.collect()
    assert sum(row.injected for row in rows) == 5
    assert all(
        row.new_spend == (-abs(row.spend) if row.injected and row.spend else row.spend)
        for row in rows
    )


def test_inject_nulls_affects_exactly_four_rows(spark, awkward_dir):
    result = queries.inject_nulls(spark, awkward_dir)
    assert_same_rows(
        result.drop("injected", "new_close_date"),
        Dataset(spark, awkward_dir).raw("crm_sales"),
    )
    rows = result.collect()
    assert sum(row.injected for row in rows) == 4
    assert all(
        row.new_close_date == (None if row.injected else row.close_date) for row in rows
    )


def test_inject_orphans_affects_only_paid_events_and_logs_count(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "channelbook")
    rows = queries.inject_orphans(spark, sample_dir).collect()
    injected_rows = [row for row in rows if row.injected]
    assert is_within_sampling_error(
        len(injected_rows), 0.05 * sum(row.utm_channel in PAID_CHANNELS for row in rows)
    )
    assert {(row.utm_channel, row.new_campaign_id) for row in injected_rows} == set(
        zip(PAID_CHANNELS, ["GO-999", "FA-999", "TI-999", "LI-999"], strict=True)
    )
    assert all(
        row.injected is False and row.new_campaign_id == row.utm_campaign_id
        for row in set(rows) - set(injected_rows)
    )
    n_suffixed = sum((row.new_campaign_id or "").endswith("-999") for row in rows)
    assert f"{n_suffixed} campaign ids end in -999" in caplog.messages


def test_injection_preserves_schema_and_affects_all_rows_when_sample_exceeds_input(
    spark,
):
    amounts_df = create_local_df(
        spark,
        [(n, ["a"]) for n in (3, -2, 0, None)],
        "`net amount` int, tags array<string>",
    )
    oversized_sample = Sample(count=10)
    negated_df = defects.inject_negatives(amounts_df, "net amount", oversized_sample)
    assert_same_rows(negated_df, [(n, ["a"]) for n in (-3, -2, 0, None)])
    assert_same_rows(
        defects.inject_nulls(amounts_df, "net amount", oversized_sample),
        [(None, ["a"])] * 4,
    )
    duplicated_df = defects.inject_duplicates(amounts_df, oversized_sample)
    assert duplicated_df.dtypes == amounts_df.dtypes
    assert_same_rows(duplicated_df, amounts_df.union(amounts_df))
