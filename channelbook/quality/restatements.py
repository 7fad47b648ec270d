"""Detection of published daily measures restated by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.money import to_cents
from channelbook.marts.performance import DAILY_KEY, EVENT_MEASURES, SPEND_MEASURES
from channelbook.operators.stacking import union_all

_ADDITIVE_MEASURES = [*SPEND_MEASURES, *EVENT_MEASURES]


def mart_restatements(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return one row per date, channel and measure that differs between two versions of the daily mart.

    Dates absent from ``old_mart`` are new data rather than restatements and are excluded. On the remaining dates, a
    channel missing from one version defaults to 0 for additive measures and null for ROAS in that version.
    """

    def unpivot_measures(mart: DataFrame, value_column: str) -> DataFrame:
        rounded_columns = [
            to_cents(F.col(name).cast("double")).alias(name)
            for name in _ADDITIVE_MEASURES
        ]
        measures = mart.select(*DAILY_KEY, *rounded_columns, "roas")
        return measures.unpivot(
            DAILY_KEY, [*_ADDITIVE_MEASURES, "roas"], "measure", value_column
        )

    default_value = F.when(F.col("measure") != "roas", 0.0)
    comparison = (
        union_all(
            [
                unpivot_measures(old_mart, "old_value"),
                unpivot_measures(new_mart, "new_value"),
            ]
        )
        .groupBy(*DAILY_KEY, "measure")
        .agg(
            F.count("old_value").alias("published"),
            *(
                F.coalesce(F.max(name), default_value).alias(name)
                for name in ("old_value", "new_value")
            ),
        )
        .withColumn("published", F.max("published").over(Window.partitionBy("date")))
    )
    changed = comparison.filter(
        (F.col("published") > 0) & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
    return changed.drop("published").withColumn(
        "difference", F.round(F.col("new_value") - F.col("old_value"), 3)
    )
