"""Load raw feeds into typed staging tables. No cleaning is applied, so quality checks see every defect."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.schemas import FEEDS, Feed
from channelbook.session import cached, run_concurrently
from channelbook.sources.exports import read_feed, write_feed
from channelbook.sources.lines import accepted_rows, parse_lines, rejected_lines
from channelbook.sources.warehouse import PendingWrite, Warehouse

logger = logging.getLogger(__name__)


class UnreadableLinesError(ValueError):
    """Raised when a strict load finds malformed lines. The lines are saved in the feed's quarantine table."""


def land_raw_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], raw_dir: str
) -> None:
    """Export the three feeds, keyed by name, to ``raw_dir`` as gzipped files in their source system formats."""
    run_concurrently(
        spark,
        lambda feed: write_feed(tables[feed.name], feed, raw_dir, gzip=True),
        FEEDS,
    )


def fingerprint_raw_files(spark: SparkSession, raw_dir: str) -> str:
    """Return a fingerprint that changes when a raw file is added, removed or rewritten. Reads only file metadata."""
    files = spark.read.load(
        [f"{raw_dir}/{feed.file_name}" for feed in FEEDS], format="binaryFile"
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def stage_raw_files(warehouse: Warehouse, raw_dir: str) -> None:
    """Atomically overwrite the staging tables from the raw files.

    A missing column or failed cast raises an error and leaves all tables unchanged.
    """

    def prepare_staging_write(feed: Feed) -> PendingWrite:
        return warehouse.table(feed.staged).prepare_replacement(
            read_feed(warehouse.spark, feed, raw_dir)
        )

    warehouse.change_together(partial(prepare_staging_write, feed) for feed in FEEDS)
    for feed in FEEDS:
        logger.info("%s: %d rows", feed.staged, warehouse.table(feed.staged).count())


def stage_lines(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, strict: bool = False
) -> None:
    """Overwrite a feed's staging table with its parsed lines and its quarantine table with the malformed ones.

    Every line goes to exactly one of the two tables. Staged rows keep their ``line_id``. In ``strict`` mode, a
    malformed line raises an error after the quarantine table is written, leaving the staging table unchanged.
    """
    staging = warehouse.table(feed.staged)
    quarantine = warehouse.table(feed.quarantine)
    with cached(parse_lines(lines, feed)) as parsed:
        quarantine.replace(rejected_lines(parsed))
        n_lines = parsed.count()
        n_rejected = quarantine.count()
        if strict and n_rejected:
            raise UnreadableLinesError(
                f"{n_rejected} of {n_lines} lines are unreadable; see {feed.quarantine}"
            )
        staging.replace(accepted_rows(parsed).drop("file_name"))
    n_staged = staging.count()
    logger.info(
        "%s: %d lines read, %d staged, %d quarantined",
        feed.name,
        n_lines,
        n_staged,
        n_rejected,
    )
    if n_staged + n_rejected != n_lines:
        raise RuntimeError(
            f"the stored rows of {feed.name} do not add up to its lines; did its files change?"
        )
