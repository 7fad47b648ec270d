"""Tests that evaluate the models on holdout data and check for data leakage."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from channelbook.dataset import Dataset
from channelbook.models import clicks, media_mix, propensity, queries
from channelbook.models.queries import HOLDOUT_START
from tests.helpers import (
    assert_same_rows,
    day,
    event_row,
    get_physical_plan,
    spend_row,
    table,
)


def area_under_roc(scores, labels) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_click_predictions_outperform_global_ctr_baseline_on_holdout(spark, sample_dir):
    spend = (
        Dataset(spark, sample_dir).spend().select("campaign_id", "date", "impressions")
    )
    predictions = queries.impute_missing_clicks(spark, sample_dir)
    rows = (
        predictions.join(spend, ["campaign_id", "date"]).dropna().toArrow().to_pandas()
    )
    train = rows[rows.date < HOLDOUT_START]
    test = rows[rows.date >= HOLDOUT_START]
    baseline = test.impressions * train.clicks.sum() / train.impressions.sum()
    assert (test.predicted_clicks - test.clicks).abs().sum() < 0.5 * (
        baseline - test.clicks
    ).abs().sum()


def test_click_predictions_cover_all_rows_without_holdout_leakage(
    spark, awkward_dir, as_if_huge
):
    spend = Dataset(spark, awkward_dir).spend()
    cutoff = day("03-08")
    result = clicks.impute_missing_clicks(spend, cutoff)
    rows = result.collect()
    assert len(rows) == spend.count()
    assert all(0 <= row.predicted_clicks < float("inf") for row in rows)
    assert all(
        row.filled_clicks
        == (row.predicted_clicks if row.clicks is None else row.clicks)
        for row in rows
    )

    perturbed = spend.withColumn(
        "clicks", F.when(F.col("date") < F.lit(cutoff), F.col("clicks")).otherwise(1e6)
    )
    columns = ["campaign_id", "date", "predicted_clicks"]
    assert_same_rows(
        clicks.impute_missing_clicks(perturbed, cutoff).select(columns),
        result.select(columns),
        0,
    )


def test_clicks_are_imputed_as_zero_without_training_data(spark):
    spend = table(
        spark, "ad_spend", [spend_row("03-01", impressions=None, clicks=None)]
    )
    assert clicks.impute_missing_clicks(spend, day("04-01")).first().filled_clicks == 0


def test_propensity_outperforms_baseline_auc_and_is_calibrated_without_leakage(
    spark, sample_dir
):
    result = queries.purchase_propensity(spark, sample_dir)
    users = result.toArrow().to_pandas()
    assert users.score.between(0, 1).all()
    assert (
        area_under_roc(users.score, users.purchased)
        > area_under_roc(users.prior_events, users.purchased) + 0.1
    )
    assert 0.7 < users.score.mean() / users.purchased.mean() < 1.4

    train = (
        Dataset(spark, sample_dir)
        .events()
        .where(F.to_date("timestamp") < F.lit(HOLDOUT_START))
        .repartition(3)
    )
    assert_same_rows(
        propensity.purchase_propensity(train, HOLDOUT_START).drop("purchased"),
        result.drop("purchased"),
        0,
    )


def test_propensity_labels_respect_horizon_boundaries(spark):
    purchase_times = {
        1: "04-19 23:59:59",
        2: "04-20 00:00",
        3: "05-03 23:59:59",
        4: "05-04 00:00",
        5: "04-21 00:00",
    }
    purchases = [
        event_row(f"p{user}", timestamp, user, "purchase")
        for user, timestamp in purchase_times.items()
    ]
    views = [
        event_row(f"v{user}", "04-19 10:00", user, None) for user in (1, 2, 3, 4, None)
    ]
    result = propensity.purchase_propensity(
        table(spark, "web_events", purchases + views), day("04-20")
    )
    assert_same_rows(
        result,
        [(1, 2, False, 0.5), (2, 1, True, 0.5), (3, 1, True, 0.5), (4, 1, False, 0.5)],
    )


def fit_synthetic_mix(spark, true_params, n_campaigns=3, noise=0.0):
    """Fit the media mix model to data simulated from each channel's (carry-over, half saturation, effect).

    Return the fitted rows sorted by channel and the true incremental revenue per channel.
    """
    rng = random.Random(6)
    spend = []
    events = []
    true_incremental = dict.fromkeys(true_params, 0.0)
    for channel, (carry_over, half_saturation, effect) in true_params.items():
        for campaign_index in range(n_campaigns):
            base_spend = 50.0 * 2 ** (campaign_index % 3)
            amounts = [
                base_spend * factor
                for factor in rng.sample([0.2, 0.5, 1, 1.5, 3] * 12, 60)
            ]
            for n, amount in enumerate(amounts):
                adstock = (1 - carry_over) * sum(
                    past_spend * carry_over**lag
                    for lag, past_spend in enumerate(amounts[n::-1])
                )
                lift = (
                    effect
                    * base_spend
                    * adstock
                    / (adstock + half_saturation * base_spend)
                )
                true_incremental[channel] += lift
                campaign = f"{channel}-{campaign_index}"
                timestamp = datetime(2026, 3, 1) + timedelta(days=n)
                spend.append(
                    (timestamp.date(), channel, campaign, None, amount, 1, 1.0)
                )
                if channel != "untracked":
                    revenue = round(
                        2 * base_spend + lift + rng.gauss(0, noise * base_spend), 2
                    )
                    events.append(
                        (
                            f"{campaign}-{n}",
                            timestamp,
                            1,
                            "purchase",
                            channel,
                            campaign,
                            revenue,
                        )
                    )
    mix = media_mix.media_mix_budget(
        table(spark, "ad_spend", spend), table(spark, "web_events", events)
    )
    return mix.orderBy("channel").collect(), true_incremental


def test_intervals_cover_noisy_off_grid_effects_and_zero_effect_channel_keeps_budget(
    spark,
):
    true_params = {
        "idle": (0.0, 1.0, 0.0),
        "strong": (0.42, 1.7, 9.0),
        "weak": (0.07, 0.85, 2.0),
    }
    (idle, strong, weak), true_incremental = fit_synthetic_mix(
        spark, true_params, n_campaigns=45, noise=0.5
    )
    for fit in (idle, strong, weak):
        assert (
            fit.incremental_low < true_incremental[fit.channel] < fit.incremental_high
        )
    for fit in (strong, weak):
        assert fit.measurable and fit.incremental_revenue == pytest.approx(
            true_incremental[fit.channel], rel=0.2
        )
        assert (
            fit.incremental_high - fit.incremental_low
            < 0.7 * true_incremental[fit.channel]
        )
    assert strong.proposed_budget > strong.current_budget
    assert idle.tracked_revenue > 0 and (idle.measurable, idle.proposed_budget) == (
        False,
        idle.current_budget,
    )


def test_channels_that_differ_only_by_noise_keep_their_budgets(spark):
    fits, _ = fit_synthetic_mix(
        spark, dict.fromkeys("ab", (0.25, 2.0, 4.0)), n_campaigns=9, noise=1.0
    )
    assert all(
        fit.measurable and fit.proposed_budget == fit.current_budget for fit in fits
    )


def test_media_mix_recovers_true_parameters_and_reallocates_budget_to_stronger_channel(
    spark,
):
    true_params = {
        "strong": (0.5, 2.0, 9.0),
        "weak": (0.0, 0.5, 1.0),
        "untracked": (0.0, 1.0, 0.0),
    }
    (strong, untracked, weak), true_incremental = fit_synthetic_mix(spark, true_params)
    for fit in (strong, weak):
        assert (fit.carry_over, fit.half_saturation) == true_params[fit.channel][:2]
        assert fit.r_squared > 0.99
        assert fit.incremental_revenue == pytest.approx(
            true_incremental[fit.channel], rel=0.01
        )
    increase = strong.proposed_budget - strong.current_budget
    decrease = weak.current_budget - weak.proposed_budget
    assert increase == pytest.approx(decrease, abs=0.02)
    assert strong.expected_revenue_change > -weak.expected_revenue_change > 0
    assert (untracked.measurable, untracked.proposed_budget) == (
        False,
        untracked.current_budget,
    )


def test_budget_proposal_preserves_total_and_stays_within_bounds_on_edge_cases(
    spark, awkward_dir
):
    channels = queries.media_mix_budget(spark, awkward_dir).collect()
    assert sum(
        row.proposed_budget - row.current_budget for row in channels
    ) == pytest.approx(0, abs=0.05)
    assert sum(row.expected_revenue_change for row in channels) >= 0
    for row in channels:
        assert (
            abs(row.proposed_budget - row.current_budget)
            <= media_mix.MAX_BUDGET_SHIFT * row.current_budget + 0.01
        )
        assert row.incremental_low <= row.incremental_revenue <= row.incremental_high
        assert row.measurable or row.proposed_budget == row.current_budget


@pytest.mark.parametrize("n_days", [20_000_000, 200_000_000])
def test_curve_fitting_partition_count_scales_with_input_size(spark, n_days):
    campaign_days = spark.range(n_days).selectExpr(
        "id div 90 AS campaign_id",
        "date_from_unix_date(int(id % 90)) AS date",
        "'google_ads' AS channel",
        "id % 4 AS fold",
        *(f"double(id) AS {name}" for name in ("spend", "revenue", "usual")),
    )
    plan = get_physical_plan(media_mix._fit_curves(campaign_days, 28))
    (n_partitions,) = re.findall(
        r"hashpartitioning\(campaign_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert n_days / int(n_partitions) <= 50_000
