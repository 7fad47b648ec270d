"""Exact substring deduplication: remove every long string that occurs more than once in a corpus, using suffix sorting.

The corpus's suffix array does not fit on one machine, so suffixes are partitioned into independently sorted blocks.

1. The first ``min_bytes`` of a suffix form its *window*. Each window selects an *anchor* (a minimizer): the substring
   whose leading bytes have the smallest hash. Equal windows select equal anchors. Adjacent suffixes usually share an
   anchor and are grouped into one *segment* of text.
2. A segment with a unique anchor contains no repeats, so its text is never shuffled. Identical segments are
   deduplicated and counted. If every segment of an anchor has duplicates, all their windows are known to repeat.
3. The remaining segments are partitioned into blocks by anchor, and `suffix_sort` finds equal windows in each block.
4. If a skewed anchor has too many distinct segments for one block, they are split again with longer anchors. An anchor
   eventually spans the whole window, so the recursion always terminates and no suffix is skipped.

Repeated passages of a given word count are found the same way, after replacing each word with a fixed-width hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from channelbook.functions.columns import to_column
from channelbook.llm import ragged
from channelbook.llm.frames import (
    ROW,
    join_by_size,
    combine_key_counts,
    fingerprint,
    map_texts,
    pack_rows,
    unpack_rows,
    filter_duplicate_keys,
)
from channelbook.llm.suffix_sort import PERIOD, repeated_suffixes
from channelbook.operators.joins import salted_join
from channelbook.session import materialize

_MAX_SEGMENT_SUFFIXES = 1024
_SUFFIX_BATCH_SIZE = 1 << 16
_RESPLIT_FACTOR = 8
_WORD_HASH_BYTES = 5
_SEGMENTS_SCHEMA = "struct<key:array<long>, piece:array<long>, start:array<int>, stop:array<int>, votes:array<byte>>"


def remove_repeated_strings(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    passage_words: int | None = None,
    text: str = "text",
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in ``docs``.

    Adds ``removed``, the maximal [start, end) ranges of those bytes, and ``kept``, the remaining bytes. ``kept`` is
    binary because a range may end mid-character. All occurrences are removed, including the first. Occurrences may
    overlap or be in the same document, but never span documents.

    A duplicated passage of many short words may have too few bytes to be removed. Setting ``passage_words`` adds
    ``passages``: the maximal [start, end) word ranges covered by a repeated sequence of that many words. Passages are
    reported but not removed. Words are split on ASCII whitespace and compared by 40-bit hash.

    - Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long ones are searched in full.
    - Duplicate rows count as repeats of each other and are all returned. No key column is required.
    - Other columns are preserved unless their names collide with an output column. Empty input gives empty output.
    """
    if min_bytes < PERIOD:
        raise ValueError(f"min_bytes must be at least {PERIOD}, not {min_bytes}")
    if passage_words is not None and passage_words * _WORD_HASH_BYTES < PERIOD:
        raise ValueError(
            f"passage_words must be at least {math.ceil(PERIOD / _WORD_HASH_BYTES)}, not {passage_words}"
        )

    def as_bytes(value: Column) -> Column:
        return F.coalesce(value.cast("binary"), F.lit(b""))

    body = as_bytes(to_column(text))
    texts = docs.select(
        fingerprint(body).alias("owner"),
        body.alias("body"),
        F.lit(1).cast("long").alias("copies"),
    )
    starts = _find_repeat_starts(texts, min_bytes, 2 * min_bytes // 3, block_bytes)
    repeats = _covered_ranges(starts, min_bytes, "removed")
    output_cols = {
        "removed": F.col("removed"),
        "kept": _remove_ranges(F.col("body"), F.col("removed")),
    }
    if passage_words is not None:
        passages = _covered_ranges(
            _find_passage_starts(texts, passage_words, block_bytes),
            passage_words,
            "passages",
        )
        repeats, output_cols["passages"] = repeats.join(
            passages, "owner", "full"
        ), F.col("passages")

    joined = join_by_size(
        pack_rows(docs, owner=fingerprint(body)), repeats, "owner", "left"
    )
    range_cols = [
        F.coalesce(name, F.array()).alias(name)
        for name in repeats.drop("owner").columns
    ]
    return unpack_rows(
        joined.select(ROW, as_bytes(F.col(ROW)[text]).alias("body"), *range_cols),
        output_cols,
    )


def _covered_ranges(starts: DataFrame, window_size: int, output_col: str) -> DataFrame:
    """Expand ranges of window starts into the merged ranges that the windows cover, per ``owner``."""
    covered = F.struct("start", (F.col("stop") - 1 + window_size).alias("end"))
    ranges_by_text = starts.groupBy("owner").agg(
        F.sort_array(F.collect_set(covered)).alias("runs")
    )
    return ranges_by_text.select("owner", _merge_runs(F.col("runs")).alias(output_col))


def _find_passage_starts(texts: DataFrame, n_words: int, block_bytes: int) -> DataFrame:
    """Run `_find_repeat_starts` with window size and positions measured in words."""
    hashed = texts.withColumn("body", map_texts(_hash_words, "binary", F.col("body")))
    window_size = n_words * _WORD_HASH_BYTES
    starts = _find_repeat_starts(hashed, window_size, 2 * window_size // 3, block_bytes)
    # Ignore windows that start in the middle of a word's hash.
    word_offsets = [
        F.ceil(F.col(name) / _WORD_HASH_BYTES).cast("int").alias(name)
        for name in ("start", "stop")
    ]
    return starts.select("owner", *word_offsets).filter(F.col("start") < F.col("stop"))


def _hash_words(bodies: pa.Array) -> pa.Array:
    data, offsets = ragged.text_bytes(bodies)
    starts, lengths = ragged.true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    hashes = (
        ragged.hash_byte_ranges(data, starts, lengths)
        .view(np.uint8)
        .reshape(-1, 8)[:, :_WORD_HASH_BYTES]
    )
    return ragged.binary_array(
        hashes.ravel(), np.searchsorted(starts, offsets) * _WORD_HASH_BYTES
    )


def _find_repeat_starts(
    texts: DataFrame, window_size: int, n_candidates: int, block_bytes: int
) -> DataFrame:
    """Return the [``start``, ``stop``) ranges of positions where a repeated window starts, per ``owner``.

    ``texts`` has the columns ``owner`` (text ID), ``body`` and ``copies`` (occurrence count). Each window has
    ``n_candidates`` candidate anchor positions.
    """
    segmented = materialize(
        texts.select(
            "owner", "copies", _segment_texts(window_size, n_candidates).alias("cut")
        )
    )
    fields = [
        F.col("cut")[name].alias(name)
        for name in segmented.schema["cut"].dataType.names
    ]
    segments = materialize(
        filter_duplicate_keys(
            segmented.select("owner", "copies", F.inline(F.arrays_zip(*fields)))
        )
    )

    segment_bytes = F.col("stop") - F.col("start") + window_size - 1
    deduped = segments.groupBy("key", "piece").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("owner", "start", "stop")).alias("example"),
    )
    deduped = materialize(deduped.select("key", "piece", "copies", "example.*"))
    anchors = deduped.groupBy("key").agg(
        F.sum(segment_bytes).alias("load"), F.min("copies").alias("fewest_copies")
    )
    anchor_loads = materialize(
        anchors.filter(F.col("fewest_copies") == 1).select("key", "load")
    )
    is_skewed = (F.col("load") > 2 * block_bytes) & F.lit(n_candidates > 1)
    total_bytes, has_skew = anchor_loads.agg(
        F.sum("load"), F.bool_or(is_skewed)
    ).first()

    with_load = join_by_size(deduped, anchor_loads, "key", "left")
    is_known_repeat = F.col("load").isNull()
    known_repeats = with_load.filter(is_known_repeat).select(
        _segment_id(), F.lit(0), F.col("stop") - F.col("start")
    )
    segment_struct = F.struct("key", "piece", "copies", "start", "stop")
    pending = (
        with_load.filter(~is_known_repeat)
        .groupBy("owner")
        .agg(F.collect_list(segment_struct).alias("wanted"))
    )
    # Every duplicate of a text matches the same segments, so deduplicate before shuffling into blocks.
    source_texts = join_by_size(
        texts.select("owner", "body"), pending.select("owner"), "owner", "left_semi"
    ).distinct()
    bodies = (
        source_texts.join(pending.hint("merge"), "owner")
        .select("body", F.inline("wanted"))
        .select(
            "key",
            "piece",
            "copies",
            F.col("body").substr(F.col("start") + 1, segment_bytes).alias("body"),
        )
    )
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    if has_skew:
        bodies = join_by_size(bodies, anchor_loads.filter(is_skewed), "key", "left")
        skewed = bodies.filter(F.col("load").isNotNull()).select(
            _segment_id().alias("owner"), "body", "copies"
        )
        skewed_repeats = _find_repeat_starts(
            materialize(skewed),
            window_size,
            max(1, n_candidates // _RESPLIT_FACTOR),
            block_bytes,
        )
        repeats = _find_repeated_suffix_runs(
            bodies.filter(F.col("load").isNull()), window_size, n_blocks
        ).union(skewed_repeats)
    else:
        repeats = _find_repeated_suffix_runs(bodies, window_size, n_blocks)

    locations = segments.select("owner", "start", _segment_id().alias("piece_id"))
    return salted_join(
        locations,
        repeats.union(known_repeats).toDF("piece_id", "first", "last"),
        "piece_id",
    ).select(
        "owner",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("stop"),
    )


def _segment_id() -> Column:
    return F.unhex(
        F.concat(F.lpad(F.hex("key"), 16, "0"), F.lpad(F.hex("piece"), 16, "0"))
    )


def _segment_texts(window_size: int, n_candidates: int) -> Column:
    """Split each text into segments, each with an anchor hash (``key``), content hash (``piece``) and suffix range."""

    def segment_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for bodies, copies in batches:
            for chunk in ragged.chunk_slices(bodies):
                by_text = [
                    _split_into_segments(body, window_size, n_candidates)
                    for body in bodies[chunk].to_pylist()
                ]
                offsets = ragged.lengths_to_offsets(
                    [len(segments) for segments in by_text]
                )
                flat = np.array(
                    [segment for segments in by_text for segment in segments], np.uint64
                ).reshape(-1, 5)
                key, segment_hash, start, stop, n_anchors = np.ascontiguousarray(
                    flat.T
                ).view(np.int64)
                key_counts = combine_key_counts(
                    key,
                    n_anchors * np.repeat(copies[chunk].to_numpy(), np.diff(offsets)),
                )
                start = start.astype(np.int32)
                stop = stop.astype(np.int32)
                fields = {
                    "key": key,
                    "piece": segment_hash,
                    "start": start,
                    "stop": stop,
                    "votes": key_counts,
                }
                yield ragged.struct_array(
                    **{
                        name: ragged.list_array(field, offsets)
                        for name, field in fields.items()
                    }
                )

    return F.arrow_udf(segment_batches, _SEGMENTS_SCHEMA)("body", "copies")


def _split_into_segments(
    body: bytes, window_size: int, n_candidates: int
) -> list[tuple[int, int, int, int, int]]:
    """Return (anchor hash, content hash, first suffix, exclusive stop, anchor count) for each segment of a text."""
    anchor_bytes = window_size - n_candidates + 1
    runs = []
    for start, stop, anchor in _anchored_runs(body, window_size, n_candidates):
        key = xxh3_64_intdigest(body[anchor : anchor + anchor_bytes])
        # Periodic text repeats the same anchor every period, so merge those runs into one segment.
        if runs and runs[-1][0] == key and stop - runs[-1][1] <= _MAX_SEGMENT_SUFFIXES:
            runs[-1][2:] = stop, runs[-1][3] + 1
        else:
            runs.append([key, start, stop, 1])
    return [
        (key, xxh3_64_intdigest(body[start : stop + window_size - 1]), start, stop, n)
        for key, start, stop, n in runs
    ]


def _anchored_runs(
    body: bytes, window_size: int, n_candidates: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, anchor position) for each run of windows that share an anchor."""
    n_windows = len(body) - window_size + 1
    for batch_start in range(0, n_windows, _SUFFIX_BATCH_SIZE):
        batch_stop = min(batch_start + _SUFFIX_BATCH_SIZE, n_windows)
        positions = np.arange(
            batch_start, batch_stop + n_candidates - 1, dtype=np.uint64
        )
        hashes = np.ndarray(
            len(positions), "<u8", body, batch_start, strides=1
        ) * np.uint64(0x9E3779B97F4A7C15)
        minimizers = hashes >> 32 << 32 | positions
        n_compared = 1
        while n_compared < n_candidates:
            step = min(n_compared, n_candidates - n_compared)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_compared = n_compared + step
        run_offsets = np.flatnonzero(ragged.run_starts(minimizers))
        starts = (run_offsets + batch_start).tolist()
        yield from zip(
            starts,
            [*starts[1:], batch_stop],
            (minimizers[run_offsets] & (2**32 - 1)).tolist(),
            strict=True,
        )


def _find_repeated_suffix_runs(
    bodies: DataFrame, window_size: int, n_blocks: int
) -> DataFrame:
    """Find the runs of repeated suffixes in each segment. All suffixes of a duplicated segment count as repeated."""

    def find_block_repeats(block: pa.Table) -> pa.Table:
        data, offsets = ragged.text_bytes(block["body"].combine_chunks())
        n_suffixes = np.diff(offsets) - window_size + 1
        suffixes = ragged.concat_ranges(offsets[:-1], n_suffixes)
        is_repeated = repeated_suffixes(data, suffixes, window_size)
        is_repeated[suffixes[np.repeat(block["copies"].to_numpy() > 1, n_suffixes)]] = (
            True
        )
        starts, lengths = ragged.true_runs(is_repeated, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        local_starts = (starts - offsets[rows]).astype(np.int32)
        local_stops = local_starts + lengths.astype(np.int32)
        return pa.table(
            {
                "piece_id": block["piece_id"].take(rows),
                "start": local_starts,
                "stop": local_stops,
            }
        )

    block_id = F.pmod("key", F.lit(n_blocks)).alias("block")
    blocks = bodies.select(block_id, _segment_id().alias("piece_id"), "copies", "body")
    return blocks.groupBy("block").applyInArrow(
        find_block_repeats, "piece_id binary, start int, stop int"
    )


def _merge_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["start"] > F.get(runs, i - 1)["end"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_ranges(body: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(body))
    # array_join only accepts strings. Casting between binary and string preserves the bytes.
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: body.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
