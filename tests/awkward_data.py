"""A small synthetic test dataset with a high density of edge cases.

Tables are skewed towards one user, one campaign, one deal and one set of duplicates. Timestamps are coarse-grained, so
ties and gaps of exactly 30 minutes or 7 days are common. The date range spans a daylight saving time transition.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

_FIRST_DAY = datetime(2026, 2, 26)
_DAYS = 16
_SPEND_CHANNELS = [
    "google_ads",
    "google_ads",
    "facebook_ads",
    "tiktok_ads",
    "podcast_ads",
]
_EVENT_CHANNELS = [
    *_SPEND_CHANNELS[:4],
    "linkedin_ads",
    "organic",
    "direct",
    "Google_Ads",
    "(none)",
    "",
    "é🌿",
    None,
]
_CAMPAIGNS = [
    "GO-1",
    "GO-1",
    "GO-1",
    "GO-11",
    "go-1",
    "FA-2",
    "FA-22",
    "TI-🌿",
    "TI-￮",
    "X" * 80,
]
_LONG_TYPOS = ["X" * 79, "X" * 40 + "y" + "X" * 39]
_BAD_TAGS = [
    " go-1 ",
    "GO-",
    "GO-12",
    "GO-111",
    "FA2",
    "TI-é",
    *_LONG_TYPOS,
    "",
    "NEW-1",
    "NEG-1",
]
_EVENT_TYPES = (
    ["page_view"] * 6 + ["signup"] * 2 + ["purchase"] * 2 + ["Purchase", "refund", None]
)
_USERS = [7] * 20 + [None] * 4 + [-5, 0, 2**63 - 1, *range(100, 130)]
_NAMES = ["spring", " spaced ", 'a "b", c', "two\nlines", "back\\slash", "茶碗", None]
_AMOUNTS = [0.0, 0.01, 0.05, 1.0, 8.0, 16.0, 19.99, 20.1, 1234.5, 987654.32, -3.3, None]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for the three source feeds and their update tables."""
    choice = random.Random(seed).choice

    def random_timestamp(days: range = range(_DAYS)) -> datetime:
        time_of_day = timedelta(
            minutes=30 * choice([0, 1, 2, 3, 4, 5, 6, 7, 16, 47]),
            microseconds=choice([0, 0, 0, 1]),
        )
        return _FIRST_DAY + timedelta(days=choice(days)) + time_of_day

    def make_spend(days: range, campaigns: list[str]) -> tuple:
        measures = (
            choice(_AMOUNTS),
            choice([0, 10, 2500, None]),
            choice([0.0, 3.0, 40.0, None]),
        )
        return (
            random_timestamp(days).date(),
            choice(_SPEND_CHANNELS),
            choice(campaigns),
            choice(_NAMES),
            *measures,
        )

    def make_event(n: int, days: range) -> tuple:
        campaign = choice(
            [choice(_CAMPAIGNS), choice(_CAMPAIGNS), choice(_BAD_TAGS), None]
        )
        return (
            f"e{n}",
            random_timestamp(days),
            choice(_USERS),
            choice(_EVENT_TYPES),
            choice(_EVENT_CHANNELS),
            campaign,
            choice(_AMOUNTS),
        )

    def make_deal(ids: range) -> tuple:
        closed_at = choice([random_timestamp(), random_timestamp(), None])
        return (
            f"d{choice(ids)}",
            choice(_USERS),
            closed_at,
            choice(_AMOUNTS),
            choice(["a", "ü", None]),
            choice(["web", None]),
        )

    update_days = range(_DAYS - 3, _DAYS + 3)
    spend_rows = [make_spend(range(_DAYS), _CAMPAIGNS) for _ in range(150)]
    spend_rows += [
        (_FIRST_DAY.date(), "linkedin_ads", "NEG-1", None, -1.0, 1, 1.0),
        *spend_rows[:10] * 2,
    ]
    events = [make_event(n, range(_DAYS)) for n in range(900)]
    deals = [make_deal(range(60)) for _ in range(90)]
    updates = [
        (
            *make_event(choice(range(880, 980)), update_days),
            random_timestamp(update_days),
        )
        for _ in range(200)
    ]
    unique_updates = {(row[0], row[-1]): row for row in updates}
    hot_key_deals = [make_deal(range(1)) for _ in range(2)]
    return {
        "ad_spend": spend_rows,
        "web_events": events + events[:30] + events[:1] * 400,
        "crm_sales": deals + deals[:5],
        "ad_spend_updates": [
            (
                n * 3 - 50,
                random_timestamp(update_days),
                *make_spend(update_days, [*_CAMPAIGNS, "NEW-1"]),
            )
            for n in range(120)
        ],
        "web_event_updates": [
            *unique_updates.values(),
            *list(unique_updates.values())[:10],
        ],
        "crm_sales_updates": [
            (
                n,
                random_timestamp(update_days),
                *choice(
                    [choice(hot_key_deals), choice(deals), make_deal(range(40, 70))]
                ),
                choice([False] * 3 + [True]),
            )
            for n in range(200)
        ],
    }
