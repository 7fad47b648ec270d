"""Readers that load raw text files into the line DataFrames parsed by `channelbook.sources.lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.operators.joins import lookup_join
from channelbook.schemas import Feed
from channelbook.sources.lines import extract_csv_fields
from channelbook.sources.records import read_records, split_records


def read_archive(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read every line of the files under ``path``, with its ``file_name`` and a ``line_id`` unique within this read.

    For a CSV feed, each file's first line becomes the ``header`` of its other lines, so files may differ in layout.
    A multiline record stays one row if its field count matches the header's. Large files are split across tasks.
    """
    if feed.file_format != "csv":
        return spark.read.text(path, recursiveFileLookup=True).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line"),
        )
    headers, records = read_records(spark, path)
    records_with_header = lookup_join(
        records, headers, "file_name", "inner", identity=["line_id"]
    )
    needs_split = F.col("line").contains("\n") & (
        F.size(extract_csv_fields("line")) != F.size(extract_csv_fields("header"))
    )
    return split_records(records_with_header, where=needs_split).select(
        "line_id", "file_name", "header", "line"
    )


def stream_json_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of the files that land in ``input_dir``, as input for `channelbook.streaming.ingest`.

    Streams do not support row numbering, so ``line_id`` is a hash; identical lines in a file get the same id.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir, recursiveFileLookup=True
    )
    file_name = F.col("_metadata.file_path")
    line = F.col("value")
    return lines.select(
        F.xxhash64(file_name, line).alias("line_id"),
        file_name.alias("file_name"),
        line.alias("line"),
    )
