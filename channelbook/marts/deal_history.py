"""Deal history as a slowly changing dimension (SCD Type 2), so that historical figures can be reproduced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.marts.cleaning import flag_open_deals
from channelbook.operators.dedup import keep_last
from channelbook.operators.ordered import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from channelbook.operators.stacking import union_all
from channelbook.schemas import CRM_SALES
from channelbook.session import materialize

_VALUE_COLUMNS = [name for name in CRM_SALES.columns if name not in CRM_SALES.key]


def deal_history(deals: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per deal version, with its validity interval.

    The cleaned ``deals`` are the initial versions and have a null ``valid_from``. Among a deal's updates with the same
    ``exported_at``, the last to arrive is used. No-op updates create no version, and a deletion only closes one.
    """
    deduped_updates = keep_last(updates, ["deal_id", "exported_at"], ["update_id"])
    # Values are null for a deleted deal, so all deletions compare equal.
    values = F.when(~F.col("is_deleted").eqNullSafe(True), F.struct(*_VALUE_COLUMNS))
    states = union_all([deduped_updates, deals]).select(
        "deal_id",
        F.col("exported_at").alias("valid_from"),
        F.struct(values.alias("values")).alias("state"),
    )
    with_previous = with_running_aggregates(
        states, "deal_id", ["valid_from"], {"previous": NearestNonNull(F.col("state"))}
    )
    changes = materialize(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("previous"))).select(
            states.columns
        )
    )

    not_deleted = F.isnotnull("state.values")
    aggregates = {
        "version": RunningSum(not_deleted.cast("int")),
        "valid_to": NearestNonNull(F.col("valid_from"), ahead=True),
    }
    return (
        with_running_aggregates(changes, "deal_id", ["valid_from"], aggregates)
        .filter(not_deleted)
        .select(
            "deal_id",
            "state.values.*",
            F.col("version").cast("int"),
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def deals_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the cleaned CRM deals at ``as_of``, for use in the acquisition mart."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return flag_open_deals(
        history.filter(has_started & not_expired).select(CRM_SALES.columns)
    )
