"""Test the quality checks by injecting a known number of defects and comparing it with the number detected."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.marts.cleaning import null_unknown_campaigns
from channelbook.operators.sampling import Sample
from channelbook.quality import defects
from channelbook.quality.checks import (
    Check,
    Completeness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
    run_checks,
)
from channelbook.schemas import AD_SPEND, CRM_SALES, FEEDS, WEB_EVENTS
from channelbook.session import run_concurrently, create_local_df, materialize

_KEYS = {feed.name: feed.key for feed in FEEDS}


@dataclass(frozen=True, eq=False)
class _DefectScenario:
    """A defect type, the check expected to detect it, its injection function, sample size and eligible rows."""

    defect: str
    check: Check
    plant: Callable[[DataFrame, Sample], DataFrame]
    rows: int = 0
    percent: int = 0
    eligible: Column = field(default_factory=lambda: F.lit(True))


def defect_detection_drill(
    spend: DataFrame, events: DataFrame, deals: DataFrame, seed: int = 42
) -> DataFrame:
    """Return the ``injected`` count and the violation counts before and after injection for each defect type.

    The input tables must have one row per key. Each defect type is injected in isolation, so a correct check
    reports exactly ``injected`` additional violations on the corrupted table.
    """
    spark = spend.sparkSession
    spend = materialize(spend)
    # Keep each event's raw tag alongside the cleaned one, which shows whether it matches a known campaign.
    tagged = events.select(
        "event_id", "utm_campaign_id", F.col("utm_campaign_id").alias("tag")
    )
    resolved = null_unknown_campaigns(tagged, spend)
    events, deals = run_concurrently(spark, materialize, [resolved, deals])
    tables = {AD_SPEND.name: spend, WEB_EVENTS.name: events, CRM_SALES.name: deals}
    # This ID sorts after every existing campaign ID, so it cannot collide with one.
    unknown_id = (
        spend.agg(F.max("campaign_id")).first()[0] or ""
    ) + defects.ORPHAN_SUFFIX

    def run_scenario(scenario: _DefectScenario) -> tuple[str, int, int, int]:
        check = scenario.check
        table = tables[scenario.check.table]
        n_eligible = table.filter(scenario.eligible).count()
        n_injected = min(
            n_eligible, scenario.rows + n_eligible * scenario.percent // 100
        )
        sample = Sample(
            count=n_injected,
            seed=seed,
            eligible=scenario.eligible,
            key=_KEYS[check.table],
        )
        corrupted = {"damaged": scenario.plant(table, sample)}
        results = run_checks(
            tables | corrupted, [check, replace(check, table="damaged")]
        )
        before, after = sorted(results.select("position", "n_violations").collect())
        return scenario.defect, n_injected, before.n_violations, after.n_violations

    return create_local_df(
        spark,
        run_concurrently(spark, run_scenario, _build_scenarios(unknown_id)),
        "defect string, injected bigint, violations_before bigint, violations_after bigint",
    )


def _build_scenarios(unknown_id: str) -> list[_DefectScenario]:
    spend = AD_SPEND.name
    events = WEB_EVENTS.name
    deals = CRM_SALES.name
    return [
        _DefectScenario(
            "spend_duplicates",
            Uniqueness(spend, AD_SPEND.key),
            defects.inject_duplicates,
            percent=2,
        ),
        _DefectScenario(
            "event_duplicates",
            Uniqueness(events, WEB_EVENTS.key),
            defects.inject_duplicates,
            percent=1,
        ),
        _DefectScenario(
            "deal_duplicates",
            Uniqueness(deals, CRM_SALES.key),
            defects.inject_duplicates,
            rows=3,
        ),
        _DefectScenario(
            "negative_spend",
            ValueRange(spend, "spend", min_value=0),
            lambda table, sample: defects.inject_negatives(table, "spend", sample),
            rows=5,
            eligible=F.col("spend") > 0,
        ),
        _DefectScenario(
            "null_clicks",
            Completeness(spend, "clicks"),
            lambda table, sample: defects.inject_nulls(table, "clicks", sample),
            rows=8,
            eligible=F.isnotnull("clicks"),
        ),
        _DefectScenario(
            "null_close_dates",
            Completeness(deals, "close_date"),
            lambda table, sample: defects.inject_nulls(table, "close_date", sample),
            rows=4,
            eligible=F.isnotnull("close_date"),
        ),
        _DefectScenario(
            "orphan_campaigns",
            ReferentialIntegrity(events, "tag", spend, "campaign_id"),
            lambda table, sample: defects.inject_values(
                table, "tag", F.lit(unknown_id), sample
            ),
            percent=5,
            eligible=F.isnotnull("utm_campaign_id"),
        ),
    ]
