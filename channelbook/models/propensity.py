"""Purchase propensity scoring, used to value the audience acquired through the channels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import has_user, is_purchase, is_event_type
from channelbook.functions.times import day_of
from channelbook.schemas import SIGNUP
from channelbook.session import materialize

# Counts and ages in days, log-transformed so that outliers such as shared terminals cannot dominate the fit.
_FEATURES = (
    "events",
    "recent_events",
    "signups",
    "purchases",
    "recent_purchases",
    "days_idle",
    "days_known",
)
_L2_PENALTY = 0.01


def purchase_propensity(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return the probability (``score``) of a purchase within the horizon for each user seen before ``cutoff``.

    A logistic regression is trained on features as of one horizon before the cutoff, labelled with purchases
    during that horizon, then applied to features as of the cutoff. Later events only populate the ``purchased``
    label, which can be used to evaluate the scores.
    """
    snapshots = materialize(
        events.filter(has_user())
        .groupBy("user_id")
        .agg(
            _feature_snapshot(
                cutoff - timedelta(days=horizon_days), horizon_days
            ).alias("then"),
            _feature_snapshot(cutoff, horizon_days).alias("now"),
        )
    )
    score = _fit_logistic_regression(
        snapshots.select("then.*").filter(F.col("events") > 0)
    )
    scoring_data = snapshots.select("user_id", "now.*").filter(F.col("events") > 0)
    return scoring_data.select(
        "user_id",
        F.col("events").alias("prior_events"),
        "purchased",
        score.alias("score"),
    )


def _feature_snapshot(as_of: date, horizon_days: int) -> Column:
    """Build an aggregate expression for a user's `_FEATURES` at the start of ``as_of`` and the ``purchased`` label."""
    age_days = F.datediff(F.lit(as_of), day_of("timestamp"))
    is_past = age_days > 0
    is_recent = age_days.between(1, horizon_days)
    return F.struct(
        F.count_if(is_past).alias("events"),
        F.count_if(is_recent).alias("recent_events"),
        F.count_if(is_past & is_event_type(SIGNUP)).alias("signups"),
        F.count_if(is_past & is_purchase()).alias("purchases"),
        F.count_if(is_recent & is_purchase()).alias("recent_purchases"),
        F.min(F.when(is_past, age_days)).alias("days_idle"),
        F.max(F.when(is_past, age_days)).alias("days_known"),
        (F.count_if(age_days.between(1 - horizon_days, 0) & is_purchase()) > 0).alias(
            "purchased"
        ),
    )


def _fit_logistic_regression(training_data: DataFrame) -> Column:
    """Fit the model and return a probability expression over `_FEATURES`, or a smoothed constant for one-class data."""
    n_users, n_buyers = training_data.agg(F.count("*"), F.count_if("purchased")).first()
    if n_buyers in (0, n_users):
        return F.lit((n_buyers + 1) / (n_users + 2))
    log_features = training_data.select(
        *[F.log1p(name).alias(name) for name in _FEATURES],
        F.col("purchased").cast("double"),
    )
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(log_features)
    model = LogisticRegression(labelCol="purchased", regParam=_L2_PENALTY).fit(vectors)
    # Round off floating-point noise from the distributed summation order so that reruns give identical results.
    weights = model.coefficients.toArray().round(6).tolist()
    terms = [
        weight * F.log1p(name) for name, weight in zip(_FEATURES, weights, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
