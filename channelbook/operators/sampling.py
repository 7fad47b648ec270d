"""Deterministic, hash-based row sampling.

Each row gets a 64-bit hash of its identity columns and the seed (see `ticket`), and the rows with the smallest
hashes are selected. The sample is independent of row order and partitioning, and is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.operators.copies import COPY_NUMBER, number_duplicates
from channelbook.session import cached

_MIN_HASH = -(2**63)
_HISTOGRAM_BITS = 12
_TOP_K_LIMIT = 10_000


def ticket(identity: Sequence[str], seed: int = 0) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of the ``identity`` columns."""
    columns = [to_column(name) for name in identity]
    # xxhash64 skips nulls, so add null flags to keep (null, x) and (x, null) from colliding.
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def within_share(row_hash: Column, fraction: float) -> Column:
    """Check whether ``row_hash`` falls in the lowest ``fraction`` of the 64-bit hash range."""
    return (
        F.lit(True) if fraction == 1 else row_hash < _MIN_HASH + int(fraction * 2**64)
    )


@dataclass(frozen=True, eq=False, kw_only=True)
class Sample:
    """A sample without replacement from the ``eligible`` rows of a table (all rows by default).

    Set ``share`` to select each row with that probability, or ``count`` to select exactly that many rows (all, if
    there are fewer). Duplicate rows are sampled independently. If the table has a unique ``key``, pass it to
    avoid the shuffle needed to number duplicates.
    """

    share: float | None = None
    count: int | None = None
    seed: int = 42
    eligible: Column | None = None
    key: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if (self.share is None) == (self.count is None):
            raise ValueError("give exactly one of share and count")
        if self.share is not None and not 0 <= self.share <= 1:
            raise ValueError(f"share must lie between 0 and 1, not {self.share}")
        if self.count is not None and self.count < 0:
            raise ValueError(f"count must not be negative, not {self.count}")

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for sampled rows and false for all others."""
        unique_rows = df if self.key else number_duplicates(df)
        row_hash = ticket(self.key or unique_rows.columns, self.seed)
        is_eligible = F.lit(True) if self.eligible is None else self.eligible
        if self.share is not None:
            is_sampled = within_share(row_hash, self.share)
        else:
            is_sampled = row_hash <= F.lit(
                _find_nth_smallest(
                    unique_rows.filter(is_eligible).select(row_hash.alias("ticket")),
                    self.count,
                )
            )
        return unique_rows.withColumn(
            flag_column, F.coalesce(is_eligible & is_sampled, F.lit(False))
        ).drop(COPY_NUMBER)


def _find_nth_smallest(hashes: DataFrame, rank: int) -> int | None:
    """Return the ``rank``-th smallest hash, the largest if there are fewer, or None for no hashes or rank 0.

    For large ranks, histograms of the leading bits narrow the search to avoid a full sort.
    """
    if rank <= _TOP_K_LIMIT:
        return hashes.orderBy("ticket").limit(rank).agg(F.max("ticket")).first()[0]
    with cached(hashes) as remaining:
        for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
            bucket = F.shiftright("ticket", shift)
            histogram = sorted(
                remaining.groupBy(bucket).count().collect(), reverse=True
            )
            if not histogram:
                return None
            while len(histogram) > 1 and rank > histogram[-1]["count"]:
                rank -= histogram.pop()["count"]
            remaining, rank = remaining.filter(bucket == histogram[-1][0]), min(
                rank, histogram[-1]["count"]
            )
            if rank <= _TOP_K_LIMIT:
                return _find_nth_smallest(remaining, rank)
    raise ValueError("the key given for sampling is not unique")
