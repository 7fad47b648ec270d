"""Fixed-size, mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from channelbook.functions.columns import ColumnOrName
from channelbook.session import get_shuffle_partitions

# 2^14 registers give a standard error of 0.8%. Small sets are stored sparsely and counted almost exactly.
SKETCH_BITS = 14
_MERGE_GROUPS = 1000


def distinct_sketch(values: ColumnOrName) -> Column:
    """Aggregate the non-null 64-bit ``values`` into a HyperLogLog sketch. Duplicates have no effect."""
    return F.hll_sketch_agg(values, SKETCH_BITS)


def merge_group(spark: SparkSession) -> Column:
    """Return a salt column for two-stage sketch aggregation over low-cardinality grouping keys.

    Every scan task emits a sketch, so without a salt one task would have to merge hundreds of thousands of them.
    Grouping by the salt before the final merge distributes that work. The error bounds hold for any grouping.
    """
    return (
        F.spark_partition_id() % min(_MERGE_GROUPS, get_shuffle_partitions(spark))
    ).alias("merge_group")
