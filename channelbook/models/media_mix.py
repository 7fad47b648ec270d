"""Media mix model: incremental revenue per channel, confidence intervals and budget reallocation.

A campaign's daily revenue is modelled as its own baseline plus its channel's response to adstock, a decaying average of
recent spend. The estimates are observational; validate large budget shifts with an experiment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    event_campaign,
    event_date,
    is_purchase,
    purchase_revenue,
)
from channelbook.functions.money import money_sum, sum_or_zero, to_cents
from channelbook.schemas import AD_SPEND
from channelbook.session import materialize

# Hyperparameter grid searched per channel. The decay rate is the fraction of a day's effect carried into the next.
# Half-saturation is the multiple of a campaign's median spend that gives half the maximum effect; 100 is nearly linear.
ADSTOCK_DECAY_RATES = (0.0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75)
HALF_SATURATIONS = (0.25, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0, 10.0, 100.0)

# Maximum relative budget change per channel and number of allocation steps. Larger shifts would extrapolate too far.
MAX_BUDGET_SHIFT = 0.5
_BUDGET_STEPS = 20

# Number of cross-validation folds. Weeks are assigned to folds round-robin.
_FOLDS = 4
# Half-width of a 99% confidence interval, in standard errors.
_Z_SCORE = 2.576
# Target campaign-days per task. Limits memory use, as a task holds the aggregates of every curve for its campaigns.
_DAYS_PER_TASK = 50_000


def media_mix_budget(
    spend: DataFrame,
    events: DataFrame,
    budget_days: int = 28,
    carry_over_days: int = 28,
) -> DataFrame:
    """Estimate incremental revenue per channel and propose a reallocation of the last ``budget_days`` of spend.

    Spend effects last at most ``carry_over_days``. Each channel's curve is selected by cross-validation; ``r_squared``
    is the share of daily within-campaign variance it explains on held-out weeks. ``incremental_low`` and
    ``incremental_high`` bound a 99% confidence interval over all curves with a comparable fit. Estimates are not
    clipped, so a noisy one may be negative or exceed the tracked revenue.

    A channel is ``measurable`` if that interval lies above 0 and ``r_squared`` is positive. Other channels keep their
    budget. Budget is shifted only while the lower bound of one channel's gain exceeds the upper bound of another's loss.
    """
    if budget_days < 1 or carry_over_days < 1:
        raise ValueError("budget_days and carry_over_days must be positive")
    campaign_days = materialize(_build_campaign_days(spend, events, budget_days))
    totals = campaign_days.groupBy("channel").agg(
        money_sum("spend").alias("total_spend"),
        money_sum("revenue").alias("tracked_revenue"),
        money_sum(F.when(F.col("is_current"), F.col("spend"))).alias("current_budget"),
        sum_or_zero(F.when(F.col("is_current"), F.col("usual"))).alias("usual_budget"),
    )
    is_measurable = F.coalesce(
        (F.col("incremental_low") > 0) & (F.col("r_squared") > 0), F.lit(False)
    )
    best_curves = _select_best_curves(_fit_curves(campaign_days, carry_over_days))
    channels = materialize(
        totals.join(best_curves, "channel", "left").withColumn(
            "measurable", is_measurable
        )
    )
    incremental_revenue = F.col("effect") * F.col("response")
    return channels.join(
        _reallocate_budget(channels.filter("measurable")), "channel", "left"
    ).select(
        "channel",
        "measurable",
        "total_spend",
        "tracked_revenue",
        "carry_over",
        "half_saturation",
        F.round("r_squared", 4).alias("r_squared"),
        to_cents(incremental_revenue).alias("incremental_revenue"),
        *(
            to_cents(name).alias(name)
            for name in ("incremental_low", "incremental_high")
        ),
        F.round(F.try_divide(incremental_revenue, F.col("total_spend")), 3).alias(
            "incremental_roas"
        ),
        "current_budget",
        to_cents(F.coalesce("proposed_budget", "current_budget")).alias(
            "proposed_budget"
        ),
        to_cents(F.coalesce("revenue_change", F.lit(0.0))).alias(
            "expected_revenue_change"
        ),
    )


def _build_campaign_days(
    spend: DataFrame, events: DataFrame, budget_days: int
) -> DataFrame:
    """Add daily revenue, the cross-validation fold and the campaign's median nonzero spend (``usual``) to spend rows."""
    max_date = spend.agg(F.max("date")).first()[0]
    daily_revenue = (
        events.filter(is_purchase())
        .groupBy(event_campaign(), event_date())
        .agg(purchase_revenue())
    )
    return spend.join(daily_revenue, list(AD_SPEND.key), "left").select(
        *AD_SPEND.key,
        "channel",
        "spend",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce(
            F.median(F.nullifzero("spend")).over(Window.partitionBy("campaign_id")),
            F.lit(1.0),
        ).alias("usual"),
        F.pmod(F.floor(F.unix_date("date") / 7), F.lit(_FOLDS)).alias("fold"),
        (F.datediff(F.lit(max_date), "date") < budget_days).alias("is_current"),
    )


def _fit_curves(campaign_days: DataFrame, carry_over_days: int) -> DataFrame:
    """Estimate the ``effect``, its standard ``error``, and in-sample and out-of-sample fit per channel and curve.

    All curves are fitted in one pass from sums of squares within each campaign and fold. Campaigns are weighted by
    the inverse of their median spend, since revenue variance grows with campaign size.
    """
    decay = F.col("carry_over")
    median_spend = F.col("usual")
    revenue = F.col("revenue")
    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - carry_over_days, 0)
    )
    adstock = F.aggregate(
        "recent",
        F.lit(0.0),
        lambda acc, day: acc + day.spend * F.pow(decay, F.datediff("date", day.date)),
    )
    response = median_spend * _apply_saturation(F.col("pressure"))
    curve_key = ["channel", "carry_over", "half_saturation"]
    n_partitions = max(
        campaign_days.sparkSession.sparkContext.defaultParallelism,
        math.ceil(campaign_days.count() / _DAYS_PER_TASK),
    )
    campaign_stats = (
        campaign_days.repartition(n_partitions, "campaign_id")
        .withColumn(
            "recent", F.collect_list(F.struct("date", "spend")).over(lookback_window)
        )
        .withColumn("carry_over", F.explode(F.lit(list(ADSTOCK_DECAY_RATES))))
        .withColumn(
            "pressure",
            adstock * (1 - decay) / (1 - F.pow(decay, carry_over_days)) / median_spend,
        )
        .withColumn("half_saturation", F.explode(F.lit(list(HALF_SATURATIONS))))
        .groupBy(*curve_key, "fold", "campaign_id", "usual")
        .agg(
            (F.regr_sxx(revenue, response) / median_spend).alias("xx"),
            (F.regr_sxy(revenue, response) / median_spend).alias("xy"),
            (F.regr_syy(revenue, response) / median_spend).alias("yy"),
            F.sum(response).alias("response"),
            (F.count("*") - 1).alias("freedom"),
        )
    )
    xx, xy, yy, effect = map(F.col, ("xx", "xy", "yy", "effect"))
    campaign_stats = campaign_stats.withColumns(
        {"xx_xx": xx * xx, "xx_xy": xx * xy, "xy_xy": xy * xy}
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("xx", "xy", "yy", "xx_xx", "xx_xy", "xy_xy", "response", "freedom")
    ]

    curve_window = Window.partitionBy(curve_key)
    out_of_fold_effect = F.try_divide(
        F.sum(xy).over(curve_window) - xy, F.sum(xx).over(curve_window) - xx
    )
    fold_stats = campaign_stats.groupBy(*curve_key, "fold").agg(*sum_exprs)
    fold_stats = fold_stats.withColumn(
        "predicted", out_of_fold_effect * (2 * xy - out_of_fold_effect * xx)
    )
    curves = (
        fold_stats.groupBy(curve_key)
        .agg(*sum_exprs, F.sum("predicted").alias("predicted"))
        .filter((xx > 1e-9) & (yy > 0))
    )

    # Use the larger of the classical and cluster-robust variances to allow for rare large orders and autocorrelation.
    classical_variance = F.try_divide(yy - effect * xy, F.col("freedom") - 1) / xx
    robust_variance = (
        F.col("xy_xy") - 2 * effect * F.col("xx_xy") + effect * effect * F.col("xx_xx")
    ) / (xx * xx)
    return curves.withColumn("effect", xy / xx).withColumns(
        {
            "error": F.sqrt(
                F.greatest(classical_variance, robust_variance, F.lit(0.0))
            ),
            "explained": effect * xy,
            "r_squared": F.col("predicted") / yy,
        }
    )


def _select_best_curves(curves: DataFrame) -> DataFrame:
    """Select each channel's best curve, with a confidence interval for incremental revenue profiled over all curves."""
    channel_window = Window.partitionBy("channel")
    # Subtract each curve's excess squared error over the best fit, so worse fits get a narrower interval or none.
    squared_margin = F.pow(_Z_SCORE * F.col("error"), 2) - (
        F.max("explained").over(channel_window) - F.col("explained")
    ) / F.col("xx")
    margin = F.col("reach")
    effect = F.col("effect")
    response = F.col("response")
    with_intervals = curves.withColumn(
        "reach", F.when(squared_margin >= 0, F.sqrt(squared_margin))
    ).withColumns(
        {
            "incremental_low": F.min((effect - margin) * response).over(channel_window),
            "incremental_high": F.max((effect + margin) * response).over(
                channel_window
            ),
            "rank": F.row_number().over(
                channel_window.orderBy(
                    F.desc("r_squared"), "carry_over", "half_saturation"
                )
            ),
        }
    )
    estimate = effect * response
    return with_intervals.filter(F.col("rank") == 1).withColumns(
        {
            "incremental_low": F.least("incremental_low", estimate),
            "incremental_high": F.greatest("incremental_high", estimate),
        }
    )


def _reallocate_budget(channels: DataFrame) -> DataFrame:
    """Reduce each budget to its minimum, then greedily allocate the remainder in steps by descending marginal ROAS.

    Steps up to the current budget use the effect's upper confidence bound; steps beyond it use the lower bound.
    """
    current_budget = F.col("current_budget")
    step = F.col("step")
    min_budget = current_budget * (1 - MAX_BUDGET_SHIFT)
    step_size = current_budget * (2 * MAX_BUDGET_SHIFT / _BUDGET_STEPS)

    def response_at(budget: Column) -> Column:
        return F.col("usual_budget") * _apply_saturation(budget / F.col("usual_budget"))

    conservative_effect = F.col("effect") + F.when(
        2 * step <= _BUDGET_STEPS, _Z_SCORE
    ).otherwise(-_Z_SCORE) * F.col("error")
    gain = conservative_effect * (
        response_at(min_budget + step * step_size)
        - response_at(min_budget + (step - 1) * step_size)
    )
    allocation_window = Window.orderBy(F.desc("productivity"), "step", "channel")
    available_budget = F.sum(step_size / 2).over(
        allocation_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    remaining_budget = (
        available_budget
        - F.sum(step_size).over(
            allocation_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + step_size
    )
    proposed_budget = min_budget + F.sum("granted")
    revenue_change = F.col("effect") * (
        response_at(proposed_budget) - response_at(current_budget)
    )
    return (
        channels.filter(current_budget > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(_BUDGET_STEPS))))
        .withColumn("productivity", gain / step_size)
        .withColumn(
            "granted", F.greatest(F.lit(0.0), F.least(step_size, remaining_budget))
        )
        .groupBy(
            "channel", "current_budget", "usual_budget", "effect", "half_saturation"
        )
        .agg(
            proposed_budget.alias("proposed_budget"),
            revenue_change.alias("revenue_change"),
        )
        .select("channel", "proposed_budget", "revenue_change")
    )


def _apply_saturation(normalized_spend: Column) -> Column:
    return normalized_spend / (normalized_spend + F.col("half_saturation"))
