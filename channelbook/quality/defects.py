"""Inject defects into any table to verify at full scale that a check suite detects them.

A `Sample` selects the affected rows. Functions that modify a value preserve the table's schema by default. If
``into`` is given, they write to that column, keep the original and flag the sampled rows in the `INJECTED` column.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.operators.sampling import Sample
from channelbook.schemas import PAID_CHANNELS

logger = logging.getLogger(__name__)

INJECTED = "injected"

# No real campaign ID has this suffix.
ORPHAN_SUFFIX = "-999"


def inject_duplicates(table: DataFrame, sample: Sample) -> DataFrame:
    """Duplicate each sampled row once, simulating a double load."""
    marked = sample.mark(table, INJECTED)
    copy_indices = F.sequence(F.lit(0), F.col(INJECTED).cast("int"))
    return marked.withColumn(INJECTED, F.explode(copy_indices)).drop(INJECTED)


def inject_values(
    table: DataFrame,
    column: str,
    value: Column,
    sample: Sample,
    into: str | None = None,
) -> DataFrame:
    """Set ``column`` to ``value`` on the sampled rows."""
    new_value = F.when(F.col(INJECTED), value).otherwise(to_column(column))
    marked = sample.mark(table, INJECTED)
    return (
        marked.withColumn(into, new_value)
        if into
        else marked.withColumn(column, new_value).drop(INJECTED)
    )


def inject_negatives(
    table: DataFrame, column: str, sample: Sample, into: str | None = None
) -> DataFrame:
    """Make a measure negative on sampled rows, simulating a refund entered as spend. Zeros and nulls are unchanged."""
    value = to_column(column)
    return inject_values(
        table, column, F.when(value > 0, -value).otherwise(value), sample, into
    )


def inject_nulls(
    table: DataFrame, column: str, sample: Sample, into: str | None = None
) -> DataFrame:
    """Set ``column`` to null on the sampled rows, simulating a tracking failure."""
    return inject_values(table, column, F.lit(None), sample, into)


def inject_orphans(
    events: DataFrame,
    sample: Sample,
    into: str | None = None,
    paid_channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """Tag sampled paid events with an unknown campaign ID such as ``GO-999`` and log the orphan count.

    This simulates a manually edited tracking link.
    """
    is_paid = F.col("utm_channel").isin(list(paid_channels))
    paid_sample = replace(
        sample,
        eligible=is_paid if sample.eligible is None else is_paid & sample.eligible,
    )
    unknown_id = F.concat(
        F.upper(F.substring("utm_channel", 1, 2)), F.lit(ORPHAN_SUFFIX)
    )
    corrupted = inject_values(events, "utm_campaign_id", unknown_id, paid_sample, into)
    n_orphans = corrupted.filter(
        F.col(into or "utm_campaign_id").endswith(ORPHAN_SUFFIX)
    ).count()
    logger.info("%d campaign ids end in %s", n_orphans, ORPHAN_SUFFIX)
    return corrupted
