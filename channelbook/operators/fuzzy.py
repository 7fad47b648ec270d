"""Fuzzy-match mistyped IDs against a vocabulary without a cross join.

Two different strings have edit distance 1 if and only if deleting a character from one gives the other, or deleting
the same position from both makes them equal. These deletion variants serve as join keys. The vocabulary is
aggregated per key before the join, so even the matching pairs are never enumerated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel values for a join key's ``gap``, which otherwise holds the position of a substituted character.
_WHOLE_WORD = 0
_SHORTENED_WORD = -1

# Longer variants are joined on their SHA-256 digest to keep shuffle size linear in the string length.
_MAX_UNHASHED_KEY_LENGTH = 63


def nearest_within_one_edit(
    queries: DataFrame,
    vocabulary: DataFrame,
    column: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Count the words within edit distance 1 of each query and find the nearest, omitting unmatched queries.

    Both tables must hold distinct strings in ``column``, which are compared after ``normalize``. An edit inserts,
    deletes or substitutes one code point. Ties go to the lexicographically smallest word. The result has
    ``column``, ``candidates``, ``nearest`` and ``distance``.
    """
    text = normalize(F.col(column))
    words = vocabulary.select(
        F.col(column).alias("word"), text.alias("text"), F.length(text).alias("length")
    )
    candidate_lengths = words.select(
        F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias("length")
    )
    query_texts = queries.select(
        column, text.alias("text"), F.length(text).alias("length")
    )
    # Safe to broadcast: n distinct lengths require a vocabulary of at least n * n / 2 characters.
    query_texts = query_texts.join(
        F.broadcast(candidate_lengths.distinct()), "length", "left_semi"
    )

    index = (
        _build_join_keys(words, whole_gaps=[_WHOLE_WORD], shortened_gap=_SHORTENED_WORD)
        .groupBy("gap", "variant")
        .agg(F.count("*").alias("words"), F.min("word").alias("word"))
    )
    probes = _build_join_keys(
        query_texts,
        whole_gaps=[_WHOLE_WORD, _SHORTENED_WORD],
        shortened_gap=_WHOLE_WORD,
    )
    is_exact_match = (F.col("left_out") == 0) & (F.col("gap") == _WHOLE_WORD)
    # An exact match also joins at every character position; offset those matches so it counts only once.
    weight = F.when(is_exact_match, 1 - F.col("length")).otherwise(1)
    candidate = F.struct(
        F.when(is_exact_match, 0).otherwise(1).alias("distance"),
        F.col("word").alias("nearest"),
    )
    matches = (
        probes.join(index, ["gap", "variant"])
        .groupBy(column)
        .agg(
            F.sum(F.col("words") * weight).alias("candidates"),
            F.min(candidate).alias("best"),
        )
    )
    return matches.select(column, "candidates", "best.nearest", "best.distance")


def _build_join_keys(
    texts: DataFrame, whole_gaps: list[int], shortened_gap: int
) -> DataFrame:
    """Generate join keys for each string and its single-character deletion variants.

    The full string is keyed by each of ``whole_gaps``. A variant is keyed by its deletion position, to find
    substitutions, and once by ``shortened_gap``.
    """
    text, position = F.col("text"), F.col("left_out")
    variant = F.concat(
        F.substring(text, 1, position - 1),
        F.substring(text, position + 1, F.col("length")),
    )
    # Deleting either of two identical adjacent characters gives the same variant.
    is_duplicate = (position > 1) & (
        F.substring(text, position, 1) == F.substring(text, position - 1, 1)
    )
    gaps = (
        F.when(position == 0, F.lit(whole_gaps))
        .when(is_duplicate, F.array(position))
        .otherwise(F.array(position, F.lit(shortened_gap)))
    )
    return (
        texts.withColumn("left_out", F.explode(F.sequence(F.lit(0), "length")))
        .withColumn(
            "variant",
            F.when(
                F.length(variant) > _MAX_UNHASHED_KEY_LENGTH, F.sha2(variant, 256)
            ).otherwise(variant),
        )
        .withColumn("gap", F.explode(gaps))
    )
