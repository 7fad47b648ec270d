"""Check queries against hand-calculated results for a small, fictional shop. 2 March 2026 is a Monday."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from channelbook.analytics.confidence import roas_confidence
from channelbook.catalog import all_queries
from channelbook.quality.timeliness import detect_traffic_outages
from tests.helpers import (
    assert_same_rows,
    at,
    day,
    deal_row,
    event_row,
    spend_row,
    table,
    write_dataset,
)

GOOGLE = "google_ads"
FACEBOOK = "facebook_ads"
DIRECT = "direct"

EXAMPLE_TABLES = {
    "ad_spend": [
        spend_row("03-02", "GO-1", 40.0),
        spend_row("03-03", "GO-1", -5.0),
        spend_row("03-05", "GO-1", 10.0),
        spend_row("03-16", "FA-1", 20.0, FACEBOOK),
        spend_row("03-17", "FA-1", 0.0, FACEBOOK),
    ],
    "web_events": [
        # User 1 converts after two weeks and four touches, then purchases again eight days later.
        event_row("a1", "03-02 10:00", 1, "page_view", GOOGLE, "GO-1"),
        event_row("a2", "03-09 10:00", 1, "page_view", DIRECT),
        event_row("a3", "03-09 10:00", 1, "signup", DIRECT),
        event_row("a4", "03-16 10:00", 1, "purchase", FACEBOOK, "FA-1", 90.0),
        event_row("a5", "03-24 10:00", 1, "purchase", DIRECT, None, 30.0),
        # User 2 converts immediately without signing up. The purchase has an unknown campaign tag and is duplicated.
        event_row("b1", "03-03 12:00", 2, "page_view", GOOGLE, "GO-1"),
        *[event_row("b2", "03-03 12:00", 2, "purchase", GOOGLE, "typo", 60.0)] * 2,
        # User 3 never converts, and one purchase is anonymous.
        event_row("c1", "03-04 09:00", 3, "page_view", GOOGLE, "GO-1"),
        event_row("d1", "03-04 15:00", None, "purchase", GOOGLE, "GO-1", 20.0),
    ],
    "crm_sales": [
        deal_row("at a touch", 1, "03-16 10:00", 500.0),
        deal_row("second of a customer", 1, "03-17 10:00", 100.0),
        deal_row("after the last touch", 2, "04-01 00:00", 70.0),
        deal_row("before any touch", 3, "03-01 00:00", 5.0),
        deal_row("open", 2, None, 999.0),
    ],
    "ad_spend_updates": [
        (1, at("03-20 09:00"), *spend_row("03-02", "GO-1", 44.5)),
        (2, at("03-19 08:00"), *spend_row("03-18", "GO-1")),
        (3, at("03-19 09:30:59"), *spend_row("03-18", "GO-2")),
        (4, at("03-25 08:00"), *spend_row("03-18", "GO-2")),
        (
            5,
            at("03-05 07:00"),
            *spend_row("03-04", "GO-1", 8.0, impressions=0, clicks=None),
        ),
    ],
    "web_event_updates": [
        (
            *event_row("late", "03-16 23:00", 4, "purchase", FACEBOOK, "FA-1", 10.0),
            at("03-20 00:00"),
        ),
        (
            *event_row("a1", "03-02 10:00", 1, "page_view", GOOGLE, "GO-1"),
            at("03-20 00:00"),
        ),
    ],
}

EXPECTED = {
    "multi_touch_attribution": [
        (GOOGLE, 90.0 + 60, 60.0, 22.5 + 60, 36.0 + 60),
        (DIRECT, 30.0, 30.0, 45.0 + 30, 18.0 + 30),
        (FACEBOOK, 0.0, 90.0, 22.5, 36.0),
    ],
    # The first journey's touch weights are 1/4, 1/2, 1/2 and 1, which normalize to 1/9, 2/9, 2/9 and 4/9.
    "time_decay_attribution": [
        ("GO-1", 1 / 9 + 1 / 2, 10.0 + 30, 50.0, 0.8),
        ("FA-1", 4 / 9, 40.0, 20.0, 2.0),
        (None, 4 / 9 + 1 + 1 / 2, 40.0 + 30 + 30, 0.0, None),
    ],
    "last_touch_cac": [
        (FACEBOOK, 20.0, 2, 1, 600.0, 20.0),
        (GOOGLE, 50.0, 1, 1, 70.0, 50.0),
        (None, 0.0, 1, 1, 5.0, 0.0),
    ],
    "last_paid_touch_attribution": [
        ("a4", 1, 90.0, "a4", "FA-1", at("03-16 10:00")),
        ("a5", 1, 30.0, None, None, None),
        ("b2", 2, 60.0, "b1", "GO-1", at("03-03 12:00")),
        ("d1", None, 20.0, "d1", "GO-1", at("03-04 15:00")),
    ],
    "conversion_paths": [
        (f"{GOOGLE} > {DIRECT} > {FACEBOOK}", 1, 1, 1.0, 90.0),
        (DIRECT, 1, 1, 1.0, 30.0),
        (GOOGLE, 2, 1, 0.5, 60.0),
    ],
    "conversion_lag": [
        (GOOGLE, 0, 1, 60.0, 0.5),
        (GOOGLE, 14, 1, 90.0, 1.0),
        (DIRECT, 0, 1, 30.0, 1.0),
    ],
    "cohort_payback": [
        (day("03-02"), GOOGLE, 0, 1, 1, 60.0, 50.0, 1.2),
        (day("03-16"), FACEBOOK, 0, 1, 1, 90.0, 20.0, 4.5),
        (day("03-16"), FACEBOOK, 1, 1, 1, 120.0, 20.0, 6.0),
    ],
    "user_funnel": [(GOOGLE, 3, 1, 1, 14 * 24.0)],
    "rolling_roas": [
        ("GO-1", day("03-02"), 1, 40.0, 0.0, 0.0),
        ("GO-1", day("03-03"), 1, 40.0, 0.0, 0.0),
        ("GO-1", day("03-04"), 1, 40.0, 20.0, 0.5),
        ("GO-1", day("03-05"), 2, 50.0, 20.0, 0.4),
        ("FA-1", day("03-16"), 1, 20.0, 90.0, 4.5),
        ("FA-1", day("03-17"), 2, 20.0, 90.0, 4.5),
    ],
    "spend_gaps": [("GO-1", day("03-03"), day("03-04"), 2, 1)],
    "spend_delivery_sla": [
        (day("03-04"), GOOGLE, 1, 0, 0, True),
        (day("03-18"), GOOGLE, 2, 1, 90, False),
    ],
    "mart_restatements": [
        (day("03-02"), GOOGLE, "spend", 40.0, 44.5, 4.5),
        (day("03-04"), GOOGLE, "spend", 0.0, 8.0, 8.0),
        (day("03-04"), GOOGLE, "roas", None, 2.5, None),
        (day("03-16"), FACEBOOK, "purchases", 1.0, 2.0, 1.0),
        (day("03-16"), FACEBOOK, "revenue", 90.0, 100.0, 10.0),
        (day("03-16"), FACEBOOK, "roas", 4.5, 5.0, 0.5),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("shop"), EXAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, shop_dir, name):
    assert_same_rows(all_queries()[name](spark, shop_dir), EXPECTED[name])


def test_zero_traffic_days_are_flagged_as_outages_until_baseline_drops(spark):
    event_counts = {
        ("03-01", GOOGLE): 10,
        ("03-02", GOOGLE): 30,
        ("03-03", GOOGLE): 10,
        ("03-09", None): 1,
    }
    events = [
        event_row(f"{event_date}-{i}", f"{event_date} 12:00", channel=channel)
        for (event_date, channel), count in event_counts.items()
        for i in range(count)
    ]
    assert_same_rows(
        detect_traffic_outages(table(spark, "web_events", events), baseline_days=2),
        [
            (day("03-01"), GOOGLE, 10, 0.0, None, False),
            (day("03-02"), GOOGLE, 30, 5.0, 6.0, False),
            (day("03-03"), GOOGLE, 10, 20.0, 0.5, False),
            (day("03-04"), GOOGLE, 0, 20.0, 0.0, True),
            (day("03-05"), GOOGLE, 0, 5.0, 0.0, False),
            (day("03-09"), None, 1, 0.0, None, False),
        ],
    )


@pytest.mark.parametrize("block_buyers", [1, 100])
def test_bootstrap_matches_exhaustive_resampling(spark, block_buyers):
    costs = {GOOGLE: 10.0, FACEBOOK: 20.0, "podcast_ads": 5.0}
    buyers = [
        (1, {GOOGLE: 30.0, FACEBOOK: 20.0}),
        (2, {FACEBOOK: 40.0}),
        (None, {GOOGLE: 10.0}),
        (None, {DIRECT: 5.0}),
    ]
    events = [
        event_row(
            f"{i}{channel}", "03-01 10:00", user_id, "purchase", channel, None, revenue
        )
        for i, (user_id, revenues) in enumerate(buyers)
        for channel, revenue in revenues.items()
    ]
    spend_rows = [
        spend_row("03-01", name, cost, name)
        for name, cost in (costs | {"free": 0.0}).items()
    ]
    spend_df = table(spark, "ad_spend", spend_rows)
    buyer_roas = np.array(
        [
            [revenues.get(channel, 0) / cost for channel, cost in costs.items()]
            for _, revenues in buyers
        ]
    )
    resampled_roas = np.array(
        [sum(sample) for sample in itertools.product(buyer_roas, repeat=len(buyers))]
    )
    is_best = resampled_roas == resampled_roas.max(axis=1, keepdims=True)

    result = roas_confidence(
        spend_df, table(spark, "web_events", events), block_buyers=block_buyers
    ).collect()
    assert len(result) == len(costs)
    for row in result:
        channel_idx = list(costs).index(row.channel)
        quantiles = np.quantile(
            resampled_roas[:, channel_idx],
            [0.005, 0.05, 0.95, 0.995],
            method="inverted_cdf",
        )
        assert row.roas == buyer_roas[:, channel_idx].sum()
        assert (
            quantiles[0] <= row.roas_low <= quantiles[1]
            and quantiles[2] <= row.roas_high <= quantiles[3]
        )
        assert row.chance_best == pytest.approx(
            (is_best[:, channel_idx] / is_best.sum(axis=1)).mean(), abs=0.04
        )
    reversed_events_df = table(spark, "web_events", events[::-1])
    assert_same_rows(
        roas_confidence(spend_df, reversed_events_df, block_buyers=block_buyers), result
    )
