"""Test the fitted attribution models against brute-force reference implementations."""

from __future__ import annotations

import itertools
from collections import Counter
from functools import cache

import numpy as np
import pytest

from channelbook.attribution import coalitions, markov, queries
from channelbook.schemas import STANDARD_CHANNELS
from tests.helpers import (
    assert_same_rows,
    event_row,
    collect_rows,
    run_sql,
    spend_row,
    table,
)

START, WON, LOST = ("start",), ("won",), ("lost",)


@pytest.fixture(params=["sample", "awkward_as_if_huge"])
def data_dir(request) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


def load_journeys(
    data_dir: str, state_expr: str = "utm_channel"
) -> list[tuple[list, bool]]:
    """Return a (states, converted) pair for each user journey."""
    query = f"""SELECT user_id, event_type, {state_expr} FROM (SELECT DISTINCT * FROM web_events)
                WHERE user_id IS NOT NULL ORDER BY user_id, timestamp, event_id"""
    journeys = []
    for _, events in itertools.groupby(
        collect_rows(run_sql(data_dir, query)), key=lambda event: event[0]
    ):
        states = []
        for _, event_type, state in events:
            states.append(state)
            if event_type == "purchase":
                journeys.append((states, True))
                states = []
        if states:
            journeys.append((states, False))
    return journeys


def conversion_probabilities(journeys, removed_state=LOST) -> dict:
    paths = (
        [START, *states, WON if converted else LOST] for states, converted in journeys
    )
    transitions = Counter(
        transition for path in paths for transition in itertools.pairwise(path)
    )
    index = {
        state: n for n, state in enumerate({WON, LOST, *itertools.chain(*transitions)})
    }
    counts = np.zeros((len(index), len(index)))
    for (source, target), n in transitions.items():
        counts[index[source], index[LOST if target == removed_state else target]] += n
    identity = np.eye(len(index))
    probabilities = np.linalg.solve(
        identity - counts / counts.sum(axis=1, keepdims=True).clip(1),
        identity[index[WON]],
    )
    return dict(zip(index, probabilities.tolist(), strict=True))


def test_markov_removal_effects_match_brute_force(spark, data_dir):
    journeys = load_journeys(data_dir)
    baseline = conversion_probabilities(journeys)[START]
    channels = {channel for states, _ in journeys for channel in states}
    effects = {
        channel: 1 - conversion_probabilities(journeys, channel)[START] / baseline
        for channel in channels
    }
    conversions_per_effect = sum(converted for _, converted in journeys) / sum(
        effects.values()
    )
    expected = [
        (channel, effect, effect * conversions_per_effect)
        for channel, effect in effects.items()
    ]
    assert_same_rows(queries.markov_attribution(spark, data_dir), expected)


def test_campaign_conversion_probabilities_match_brute_force(spark, data_dir):
    known_campaign_expr = "if(utm_campaign_id IN (SELECT campaign_id FROM ad_spend WHERE spend >= 0), utm_campaign_id, NULL)"
    journeys = load_journeys(data_dir, known_campaign_expr)
    probabilities = conversion_probabilities(journeys)
    event_counts = Counter(state for states, _ in journeys for state in states)
    expected = [
        (campaign, n, probabilities[campaign]) for campaign, n in event_counts.items()
    ]
    assert_same_rows(queries.campaign_conversion_chain(spark, data_dir), expected)


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(
    spark, data_dir
):
    players = [*STANDARD_CHANNELS, "other"]
    player_expr = f"if(utm_channel IN {STANDARD_CHANNELS}, utm_channel, 'other')"
    journeys = [
        (set(states), converted)
        for states, converted in load_journeys(data_dir, player_expr)
    ]

    @cache
    def coalition_value(coalition: frozenset) -> float:
        outcomes = [
            converted for channels, converted in journeys if channels <= coalition
        ]
        return sum(outcomes) / max(len(outcomes), 1)

    contributions = Counter()
    permutations = list(itertools.permutations(players))
    for order in permutations:
        for i, player in enumerate(order):
            contributions[player] += coalition_value(
                frozenset(order[: i + 1])
            ) - coalition_value(frozenset(order[:i]))
    expected = [
        (
            p,
            sum(p in channels for channels, _ in journeys),
            contributions[p] / len(permutations),
        )
        for p in players
    ]
    assert_same_rows(queries.shapley_attribution(spark, data_dir), expected)


def test_logistic_weights_minimize_regularized_loss(spark, data_dir):
    journeys = load_journeys(data_dir)
    features = np.array(
        [
            [*(channel in states for channel in STANDARD_CHANNELS), 1]
            for states, _ in journeys
        ]
    )
    labels = np.array([converted for _, converted in journeys])
    names, counts, odds_ratios = zip(
        *collect_rows(queries.logistic_attribution(spark, data_dir)), strict=True
    )
    assert names == (*STANDARD_CHANNELS, "intercept")
    assert list(counts) == features.sum(axis=0).tolist()
    weights = np.log(odds_ratios)
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + [
        *weights[:-1],
        0,
    ]
    assert np.abs(gradient).max() < 1e-8


def test_attribution_is_null_without_conversions(spark):
    events_df = table(
        spark,
        "web_events",
        [event_row("a", "03-01 10:00"), event_row("b", "03-01 11:00", channel=None)],
    )
    assert_same_rows(
        markov.markov_attribution(events_df),
        [("google_ads", None, None), (None, None, None)],
    )
    assert {
        row.odds_ratio for row in coalitions.logistic_attribution(events_df).collect()
    } == {None}


@pytest.mark.parametrize("n_campaigns", [2, 3_000, 3_001])
def test_campaign_chain_solves_long_alternating_journey_for_any_campaign_count(
    spark, n_campaigns
):
    campaigns = [f"C{n}" for n in range(n_campaigns)]
    events = [
        event_row(f"a{n:05}", "03-01 10:00", -1, campaign=campaigns[n % 2])
        for n in range(10_000)
    ]
    events += [
        event_row(f"b{n}", "03-01 10:00", n, "purchase", campaign=campaigns[n])
        for n in range(1, n_campaigns)
    ]
    spend_df = table(
        spark, "ad_spend", [spend_row("03-01", campaign) for campaign in campaigns]
    )
    # Two transitions exit the C0/C1 cycle, and only one of them is a conversion.
    expected = [
        ("C0", 5_000, 0.5),
        ("C1", 5_001, 0.5),
        *((campaign, 1, 1.0) for campaign in campaigns[2:]),
    ]
    assert_same_rows(
        markov.campaign_conversion_chain(spend_df, table(spark, "web_events", events)),
        expected,
    )


def test_markov_removal_effects_for_long_alternating_journey(spark):
    events = [
        event_row(f"a{n:05}", "03-01 10:00", 1, channel="ab"[n % 2])
        for n in range(10_000)
    ]
    events += [
        event_row("b1", "03-01 11:00", 1, "purchase", "a"),
        event_row("b2", "03-01 11:00", 2, "purchase", "c"),
    ]
    effects = {"a": 0.5, "b": 0.5 * 5_000 / 5_001, "c": 0.5}
    expected = [
        (channel, effect, 2 * effect / sum(effects.values()))
        for channel, effect in effects.items()
    ]
    assert_same_rows(
        markov.markov_attribution(table(spark, "web_events", events)), expected
    )
