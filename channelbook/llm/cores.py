"""Find the *core* of a large near-duplicate bucket: the members guaranteed to match without pairwise comparison.

Jaccard distance (1 - similarity) satisfies the triangle inequality, so two sets match if their distances from any third
set sum to at most 1 - threshold. The third set used here is the bucket's *centroid*: the shingles found in a majority
of sampled members. Computing each member's distance to it takes one pass instead of an all-pairs comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.llm.frames import join_by_size
from channelbook.llm.shingles import shingles_column
from channelbook.session import materialize

# Members sampled per centroid. A poor centroid shrinks the core but does not affect correctness.
_CENTROID_SAMPLE_SIZE = 15
_ROUNDING_MARGIN = 1e-9


def find_cores(
    members: DataFrame, shingle_words: int, threshold: Fraction, *, all_pairs: bool
) -> DataFrame:
    """Return each ``node`` in its bucket's core, with ``core``, the id of the member nearest to the centroid.

    ``members`` has ``home`` (the bucket), ``node`` and ``text``, and is read twice. With ``all_pairs``, any two nodes
    of a core match. Otherwise they need only match the ``core`` node, which allows up to twice the centroid distance.
    """
    shingled = members.select(
        "home", "node", shingles_column(F.col("text"), shingle_words).alias("shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "centre"))
    distance = 1 - overlap / (
        F.size("shingles").cast("long") + F.size("centre") - overlap
    )
    distances = join_by_size(
        shingled, _compute_centroids(members, shingle_words), "home"
    )
    distances = materialize(
        distances.select("home", "node", distance.alias("distance"))
    )

    nearest = distances.groupBy("home").agg(
        F.min(F.struct("distance", "node")).alias("nearest")
    )
    nearest = nearest.select("home", "nearest.*").toDF("home", "least_distance", "core")
    distance_bound = F.col("distance") + F.col(
        "distance" if all_pairs else "least_distance"
    )
    is_guaranteed_match = distance_bound <= float(1 - threshold) - _ROUNDING_MARGIN
    return (
        join_by_size(distances, nearest, "home")
        .filter(is_guaranteed_match)
        .select("node", "core")
    )


def _compute_centroids(members: DataFrame, shingle_words: int) -> DataFrame:
    bucket_window = Window.partitionBy("home")
    sample = (
        members.withColumn(
            "turn", F.row_number().over(bucket_window.orderBy(F.xxhash64("node")))
        )
        .filter(F.col("turn") <= _CENTROID_SAMPLE_SIZE)
        .withColumn("voters", F.count("*").over(bucket_window))
        .withColumn("shingles", shingles_column(F.col("text"), shingle_words))
    )
    by_shingle = sample.select(
        "home", "voters", F.explode("shingles").alias("shingle")
    ).groupBy("home", "voters", "shingle")
    majority_shingles = by_shingle.count().filter(2 * F.col("count") > F.col("voters"))
    return majority_shingles.groupBy("home").agg(
        F.collect_list("shingle").alias("centre")
    )
