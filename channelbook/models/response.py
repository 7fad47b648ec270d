"""Model of traffic response to spend, fitted on daily data from all campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import event_campaign, event_date, is_event_type
from channelbook.schemas import AD_SPEND, PAGE_VIEW


def spend_response_curves(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + page views) on ln(spend) over each channel's campaign-days.

    The slope is the ``elasticity``; a value below 1 indicates diminishing returns.
    """
    views = events.filter(is_event_type(PAGE_VIEW) & F.isnotnull("utm_campaign_id"))
    daily_views = views.groupBy(event_campaign(), event_date()).agg(
        F.count("*").alias("views")
    )
    training_data = spend.filter(F.col("spend") > 0).join(
        daily_views, list(AD_SPEND.key), "left"
    )
    x = F.log("spend")
    y = F.log1p(F.coalesce("views", F.lit(0)))
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return training_data.groupBy("channel").agg(
        F.count("*").alias("campaign_days"),
        F.when(x_varies, F.regr_slope(y, x)).alias("elasticity"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    )
