"""Standard check suites: warning-level checks on the raw feeds and blocking checks that gate publishing."""

from __future__ import annotations

from datetime import date

from channelbook.quality.checks import (
    Check,
    Completeness,
    Freshness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
)
from channelbook.schemas import AD_SPEND, CRM_SALES, FEEDS, WEB_EVENTS


def staging_suite(
    max_clicks_null_rate: float = 0.02, max_close_date_null_rate: float = 0.0
) -> list[Check]:
    """Return the seven checks for the staging tables. They only warn, since cleaning handles these defects."""
    spend = AD_SPEND.staged
    events = WEB_EVENTS.staged
    deals = CRM_SALES.staged
    return [
        Uniqueness(spend, AD_SPEND.key, "warn"),
        Completeness(spend, "clicks", max_clicks_null_rate, "warn"),
        ValueRange(spend, "spend", 0, None, "warn"),
        Uniqueness(events, WEB_EVENTS.key, "warn"),
        ReferentialIntegrity(events, "utm_campaign_id", spend, "campaign_id", "warn"),
        Uniqueness(deals, CRM_SALES.key, "warn"),
        Completeness(deals, "close_date", max_close_date_null_rate, "warn"),
    ]


def blocking_suite(campaigns: str = AD_SPEND.cleaned) -> list[Check]:
    """Return the five blocking checks for the cleaned tables. A failure means that the marts would be incorrect.

    ``campaigns`` names the parent table for campaign tags. Override it when checking only a subset of spend dates.
    """
    return [
        *[Uniqueness(feed.cleaned, feed.key, "fail") for feed in FEEDS],
        ReferentialIntegrity(
            WEB_EVENTS.cleaned, "utm_campaign_id", campaigns, "campaign_id", "fail"
        ),
        ValueRange(AD_SPEND.cleaned, "spend", 0, None, "fail"),
    ]


def freshness_suite(start_date: date, as_of: date) -> list[Check]:
    """Return one freshness check per cleaned table, to add to the `blocking_suite`.

    Stale spend blocks publishing, because revenue without the matching cost inflates ROAS. The other feeds only warn.
    """
    return [
        Freshness(
            feed.cleaned,
            feed.dated_by,
            start_date,
            as_of,
            "fail" if feed is AD_SPEND else "warn",
        )
        for feed in FEEDS
    ]
