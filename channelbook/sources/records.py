"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

Spark splits a file into blocks of whole lines. Each block assembles its lines into records, speculating that it starts
on a record boundary. If the previous block ends in a partial record, the block is reprocessed with those lines
prepended, until the carryover converges. That usually takes at most one extra pass, and no lines are shuffled.

Lines are joined only if they form a correctly quoted record, so an unmatched quote corrupts only its own line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelbook.operators.joins import lookup_join
from channelbook.session import materialize

_BYTE_ORDER_MARK = "\ufeff"

# Per-line RFC 4180 patterns: quoted content, a complete field, and lines that open, continue or close a multiline record.
_QUOTED_CONTENT = r'(?:[^"]|"")*'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*)'
_OPENS_QUOTE = rf'^(?:{_FIELD},)*"{_QUOTED_CONTENT}$'
_CONTINUES_QUOTE = rf'^{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*"{_QUOTED_CONTENT})?$'
_CLOSES_QUOTE = rf'^{_QUOTED_CONTENT}"(?:,{_FIELD})*\r?$'
_QUOTE_PATTERNS = (_OPENS_QUOTE, _CONTINUES_QUOTE, _CLOSES_QUOTE)

_JOINED_LINES_SCHEMA = "file_name string, block long, first_id long, ends_block boolean, line_id long, line binary"


class CsvFiles(NamedTuple):
    """CSV headers (``file_name``, ``header``) and data records (``line_id``, ``file_name``, ``line``)."""

    headers: DataFrame
    records: DataFrame


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = 4 << 20
) -> CsvFiles:
    """Read LF- or CRLF-terminated records from the files under ``path``, preserving line breaks inside quotes.

    A quote that is not closed within ``max_record_bytes`` is treated as unmatched.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").cast("binary").alias("line"),
        F.lit(None).cast("binary").alias("carried"),
        F.lit(None).cast("long").alias("carried_id"),
    )
    joined = first_pass = materialize(_join_lines(lines, max_record_bytes))
    if not first_pass.filter(F.col("ends_block") & F.isnotnull("line")).isEmpty():
        prev_checksum = None
        while (
            checksum := _carryover_checksum(
                carryover := materialize(_get_carryover_records(joined))
            )
        ) != prev_checksum:
            block_lines = first_pass.filter(F.isnotnull("line"))
            with_carryover = lookup_join(
                block_lines, carryover, "line_id", "left", identity=["line_id"]
            )
            joined = _join_lines(with_carryover, max_record_bytes)
            prev_checksum = checksum
        # A partial record at the end of a file can never be completed, so split it back into lines.
        carryover_keys = carryover.select(
            F.col("carried_id").alias("line_id"), F.col("from_block")
        )
        unterminated = joined.filter("ends_block").withColumnRenamed(
            "block", "from_block"
        )
        unterminated = materialize(
            unterminated.join(carryover_keys, ["line_id", "from_block"], "left_anti")
        )
        tail_lines = split_records(
            unterminated.withColumn("line", F.col("line").cast("string"))
        )
        tail_lines = tail_lines.withColumnRenamed("from_block", "block").withColumn(
            "line", F.col("line").cast("binary")
        )
        joined = joined.unionByName(tail_lines.withColumn("ends_block", F.lit(False)))

    line = F.col("line").cast("string")
    records = joined.filter(~F.col("ends_block")).withColumn(
        "line", _strip_carriage_return(line)
    )
    is_header = (F.col("block") == 0) & (F.col("line_id") == F.col("first_id"))
    return CsvFiles(
        records.filter(is_header).select(
            "file_name", F.ltrim("line", F.lit(_BYTE_ORDER_MARK)).alias("header")
        ),
        records.filter(~is_header).select("line_id", "file_name", "line"),
    )


def split_records(records: DataFrame, where: Column | None = None) -> DataFrame:
    """Split all records, or only those matching ``where``, back into individual lines."""
    lines = F.split("line", "\r?\n")
    parts = lines if where is None else F.when(where, lines).otherwise(F.array("line"))
    exploded = records.select("*", F.posexplode(parts).alias("offset", "part"))
    line_columns = {
        "line_id": F.col("line_id") + F.col("offset"),
        "line": F.col("part"),
    }
    return exploded.withColumns(line_columns).drop("offset", "part")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _get_carryover_records(joined: DataFrame) -> DataFrame:
    """Return each block's trailing partial record, keyed by the first line ID of the file's next block."""
    next_first_id = F.lead("first_id").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_ends = joined.filter("ends_block").select(
        next_first_id, "line", "line_id", "block"
    )
    return block_ends.toDF("line_id", "carried", "carried_id", "from_block").dropna()


def _carryover_checksum(carryover: DataFrame) -> tuple:
    return tuple(
        carryover.agg(
            F.count("*"), F.bit_xor(F.xxhash64("line_id", "carried_id"))
        ).first()
    )


def _join_lines(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble each block's records, followed by one ``ends_block`` row holding its trailing partial record, if any.

    The input may already contain joined records. The helpers are nested so that executors need not import this library.
    """

    def find_record_starts(lines: pa.Array) -> np.ndarray:
        """Return each record's first line index. The last entry is the partial record's start, or ``len(lines)``."""
        opens, continues, closes = (
            np.array(pc.match_substring_regex(lines, pattern))
            for pattern in _QUOTE_PATTERNS
        )
        candidate_ends = np.append(np.flatnonzero(~continues), len(lines))
        byte_offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
        is_start = np.ones(len(lines) + 1, bool)
        for first in np.flatnonzero(opens):
            last = candidate_ends[np.searchsorted(candidate_ends, first, "right")]
            is_valid = last == len(lines) or closes[last]
            if (
                is_start[first]
                and is_valid
                and byte_offsets[last] - byte_offsets[first] <= max_record_bytes
            ):
                is_start[first + 1 : last + 1] = False
        return np.flatnonzero(is_start)

    def assemble_records(
        ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the record IDs and texts. The last text is the trailing partial record, or null if there is none."""
        split = pc.split_pattern(texts, b"\n")
        lines = split.flatten()
        parent_indices = pc.list_parent_indices(split).to_numpy()
        line_ids = (
            ids[parent_indices]
            + np.arange(len(parent_indices))
            - np.searchsorted(parent_indices, parent_indices)
        )
        starts = find_record_starts(lines)
        groups = pa.ListArray.from_arrays(
            np.append(starts, len(lines)), lines, mask=pa.array(starts == len(lines))
        )
        return np.append(line_ids, 0)[starts], pc.binary_join(groups, b"\n")

    def process_block(
        file_name: str, block: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def build_batch(
            ids: np.ndarray, records: pa.Array, ends_block: bool
        ) -> pa.RecordBatch:
            metadata = {
                "file_name": file_name,
                "block": block,
                "first_id": first["line_id"][0],
                "ends_block": ends_block,
            }
            metadata_columns = {
                name: pa.repeat(value, len(ids)) for name, value in metadata.items()
            }
            return pa.record_batch(metadata_columns | {"line_id": ids, "line": records})

        first = next(batches)
        pending_id = first["carried_id"][:1].fill_null(0)
        pending = first["carried"][:1]
        for batch in chain([first], batches):
            ids, records = assemble_records(
                np.append(pending_id, batch["line_id"]),
                pa.concat_arrays([pending, batch["line"]]),
            )
            pending_id, pending = ids[-1:], records[-1:]
            yield build_batch(ids[:-1], records[:-1], ends_block=False)
        yield build_batch(pending_id, pending, ends_block=True)

    def split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("file_name", "block")
                )
            )
            yield from (batch[start:stop] for start, stop in pairwise([0, *boundaries]))

    def get_block_key(batch: pa.RecordBatch) -> tuple[str, int]:
        return batch["file_name"][0].as_py(), batch["block"][0].as_py()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file_name, block), block_batches in groupby(
            split_by_block(batches), get_block_key
        ):
            yield from process_block(file_name, block, block_batches)

    return lines.mapInArrow(process_partition, _JOINED_LINES_SCHEMA)
