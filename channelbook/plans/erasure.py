"""User data erasure: delete users' rows from every warehouse table and version, then republish the marts."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.marts import cleaning
from channelbook.operators.dedup import dedup_by_key
from channelbook.operators.joins import lookup_join, prefilter_by_keys
from channelbook.operators.stacking import union_all
from channelbook.plans.refresh import (
    ERASE_STEP,
    WITHHELD_EVENTS,
    RefreshOptions,
    Transform,
)
from channelbook.plans.steps import Step, StepRecord, run_steps
from channelbook.schemas import AD_SPEND, CRM_SALES, WEB_EVENTS, Feed
from channelbook.session import run_concurrently, materialize
from channelbook.sources.clients import write_client_scripts
from channelbook.sources.scrubbing import scrub_files
from channelbook.sources.warehouse import StoredTable, Warehouse

logger = logging.getLogger(__name__)

_USER_ID_COLUMN = "user_id"


def run_erasure(
    warehouse: Warehouse, requests: DataFrame, options: RefreshOptions | None = None
) -> list[StepRecord]:
    """Erase the rows of every ``user_id`` in ``requests`` from all tables that have that column.

    New table versions are committed atomically first. The rows are then purged from the files of earlier versions,
    and finally the marts are rebuilt. The quality gate can block the marts but not the erasure. If interrupted, rerun
    with the same requests. The warehouse must have its staging tables. Raw exports and quarantined lines are
    plain text and are not searched.
    """
    users = materialize(
        requests.select(F.col(_USER_ID_COLUMN).cast("long")).dropna().distinct()
    )
    by_day = warehouse.table(WEB_EVENTS.cleaned).layout().partition_by is not None
    transform = Transform(
        warehouse, replace(options or RefreshOptions(), by_day=by_day)
    )
    tables = [
        table
        for table in map(warehouse.table, warehouse.table_names())
        if _USER_ID_COLUMN in table.schema().names
    ]

    def scrub_earlier_versions() -> None:
        folders = [folder for table in tables for folder in table.unused_folders()]
        logger.info(
            "%d files of earlier versions rewritten",
            scrub_files(folders, users, _USER_ID_COLUMN),
        )

    erase_step = Step(
        ERASE_STEP,
        partial(_erase_current_rows, warehouse, tables, users),
        [table.name for table in tables],
    )
    steps = [
        erase_step,
        Step("scrub_earlier_versions", scrub_earlier_versions),
        *transform.publishing_steps(),
    ]
    return run_steps(warehouse, steps, transform.options)


def _erase_current_rows(
    warehouse: Warehouse, tables: list[StoredTable], users: DataFrame
) -> None:
    """Rewrite the partitions containing the users' rows. Cleaning is not rerun, so later updates are preserved."""
    spend = warehouse.read(AD_SPEND.cleaned)
    events = _find_replacement_rows(warehouse, WEB_EVENTS, users)
    replacements_by_table = {
        WEB_EVENTS.cleaned: [cleaning.null_unknown_campaigns(events, spend)],
        WITHHELD_EVENTS: [cleaning.unknown_campaign_events(events, spend)],
        CRM_SALES.cleaned: [
            cleaning.flag_open_deals(
                _find_replacement_rows(warehouse, CRM_SALES, users)
            )
        ],
    }

    def find_affected_partitions(table: StoredTable) -> list[str]:
        # A keyed table also stores superseded row versions, which reads do not return.
        if table.layout().key:
            return table.partitions()
        return table.partitions_of(
            lookup_join(table.read(), users, _USER_ID_COLUMN, "left_semi")
        )

    writes = []
    for table, partitions in zip(
        tables,
        run_concurrently(warehouse.spark, find_affected_partitions, tables),
        strict=True,
    ):
        replacements = replacements_by_table.get(table.name, [])
        if partitions or not all(df.isEmpty() for df in replacements):
            retained_df = lookup_join(
                table.read(partitions), users, _USER_ID_COLUMN, "left_anti"
            )
            writes.append(
                partial(
                    table.prepare_change,
                    union_all([retained_df, *replacements]),
                    partitions,
                )
            )
    warehouse.change_together(writes)
    write_client_scripts(warehouse)


def _find_replacement_rows(
    warehouse: Warehouse, feed: Feed, users: DataFrame
) -> DataFrame:
    """For each key whose cleaned row is being erased, return the lowest-sorting staged row of another user, if any."""
    (key,) = feed.key
    erased_keys = materialize(
        lookup_join(
            warehouse.read(feed.cleaned), users, _USER_ID_COLUMN, "left_semi"
        ).select(key)
    )
    candidates = lookup_join(
        prefilter_by_keys(warehouse.read(feed.staged), erased_keys, key),
        users,
        _USER_ID_COLUMN,
        "left_anti",
    )
    return materialize(
        dedup_by_key(
            lookup_join(candidates, erased_keys, key, "left_semi").select(feed.columns),
            feed.key,
        )
    )
