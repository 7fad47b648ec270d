"""Impute clicks left null by tracking failures so that aggregates do not count them as zero."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.money import money_sum
from channelbook.operators.joins import lookup_join
from channelbook.schemas import AD_SPEND
from channelbook.session import materialize

# Click predictors in order of preference, mapped to the exposure an observed rate needs to outweigh its prior.
_PRIOR_STRENGTH = {"impressions": 1000.0, "spend": 20.0}


def impute_missing_clicks(spend: DataFrame, train_before: date) -> DataFrame:
    """Return ``predicted_clicks`` and ``filled_clicks`` (clicks with nulls imputed) for each cleaned spend row.

    The model shrinks each campaign's click rate towards its channel rate, and each channel rate towards the
    global rate, so new campaigns and channels fall back on their priors. Rows with null impressions use clicks
    per dollar. Only clicks dated before ``train_before`` are used for training.
    """
    spend_rows = materialize(spend.drop("campaign_name"))
    is_training_row = (F.col("date") < F.lit(train_before)) & (F.col("clicks") >= 0)
    training_columns = {}
    for predictor in _PRIOR_STRENGTH:
        is_usable = is_training_row & (F.col(predictor) > 0)
        training_columns |= {
            f"{predictor}_clicks": F.when(is_usable, F.col("clicks")),
            f"{predictor}_seen": F.when(is_usable, F.col(predictor)),
        }
    sum_exprs = [
        money_sum(value).alias(name) for name, value in training_columns.items()
    ]

    global_totals = spend_rows.agg(*sum_exprs).first()
    channel_rates = (
        spend_rows.groupBy("channel")
        .agg(*sum_exprs)
        .select(
            "channel",
            *[
                _smoothed_click_rate(
                    predictor,
                    global_totals[f"{predictor}_clicks"]
                    / (global_totals[f"{predictor}_seen"] or 1),
                ).alias(f"{predictor}_prior")
                for predictor in _PRIOR_STRENGTH
            ],
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    enriched = lookup_join(
        spend_rows, channel_rates, "channel", "left", identity=AD_SPEND.key
    ).withColumns(
        {
            name: money_sum(value, campaign_window)
            for name, value in training_columns.items()
        }
    )
    estimates = [
        F.col(predictor) * _smoothed_click_rate(predictor, F.col(f"{predictor}_prior"))
        for predictor in _PRIOR_STRENGTH
    ]
    predicted = F.greatest(F.coalesce(*estimates), F.lit(0.0))
    return enriched.select(
        *AD_SPEND.key,
        "clicks",
        predicted.alias("predicted_clicks"),
        F.coalesce("clicks", predicted).alias("filled_clicks"),
    )


def _smoothed_click_rate(predictor: str, prior: Column | float) -> Column:
    strength = _PRIOR_STRENGTH[predictor]
    return (F.col(f"{predictor}_clicks") + strength * prior) / (
        F.col(f"{predictor}_seen") + strength
    )
