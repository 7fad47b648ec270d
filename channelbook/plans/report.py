"""Build the channel report. It reads only the published output of a refresh, so it runs as a standalone job."""

from __future__ import annotations

from collections.abc import Sequence

from channelbook.marts import reports
from channelbook.quality.summary import (
    BLOCKING_REPORT,
    STAGING_REPORT,
    quality_before_after,
    read_summary,
)
from channelbook.schemas import MARTS, PAID_CHANNELS
from channelbook.sources.warehouse import Warehouse


def run_report(warehouse: Warehouse, paid: Sequence[str] = PAID_CHANNELS) -> list[str]:
    """Store the five report datasets in the warehouse, and return their table names."""
    daily_mart, funnel_mart, acquisition_mart = warehouse.read_together(MARTS)
    summaries = [
        read_summary(warehouse, report) for report in (STAGING_REPORT, BLOCKING_REPORT)
    ]
    datasets = {
        "spend_vs_revenue": reports.spend_vs_revenue(daily_mart, paid),
        "overall_roas": reports.overall_roas(daily_mart, paid),
        "funnel_ranking": reports.funnel_ranking(funnel_mart),
        "cac_ranking": reports.cac_ranking(acquisition_mart),
        "quality_before_after": quality_before_after(*summaries),
    }
    warehouse.replace_tables(datasets)
    return list(datasets)
