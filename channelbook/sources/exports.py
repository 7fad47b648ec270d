"""Readers and writers for CSV (with headers) and JSON Lines files that round-trip losslessly.

The readers are strict: a missing column or a type mismatch fails the job. To recover the valid lines of
malformed files, use `channelbook.sources.lines`. Files may be written with ``gzip``, which the readers
detect from the file extension.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from channelbook.functions.columns import to_column
from channelbook.operators.conform import MissingColumnError, conform_schema
from channelbook.schemas import Feed
from channelbook.sources.files import list_names
from channelbook.sources.lines import extract_csv_fields, unquoted, with_json_object
from channelbook.sources.records import read_records

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}


def write_csv(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Export as UTF-8 CSV files, each with a header, overwriting any previous export in ``folder``.

    Nulls and empty strings are both written as empty fields. Timestamps keep microsecond precision.
    """
    _overwrite_export_writer(df, folder, "csv", gzip).options(**_CSV_DIALECT).options(
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, directory or glob, matching columns by header name and dropping extra ones.

    Large files are split across tasks. All files must have the same header; a mismatch fails the job instead of
    being misread. Empty lines are skipped.
    """
    headers, records = read_records(spark, path)
    header, other_header = headers.agg(F.min("header"), F.max("header")).first()
    if header != other_header:
        raise ValueError(
            f"the files in {path} have different headers: {header!r} and {other_header!r}"
        )
    header_columns = next(csv.reader([header or ""], strict=True))
    if duplicate_columns := [
        name for name in schema.names if header_columns.count(name) > 1
    ]:
        raise ValueError(
            f"the header of {path} names {duplicate_columns[0]} more than once"
        )

    parsed = records.filter(F.col("line") != "").withColumn(
        "fields", extract_csv_fields("line")
    )
    is_valid = (F.size("fields") == len(header_columns)) & (
        F.array_join("fields", ",") == F.col("line")
    )
    validated = parsed.withColumn(
        "fields",
        F.when(is_valid, F.col("fields")).otherwise(
            _raise_line_error("malformed record")
        ),
    )
    indices = {name: i for i, name in enumerate(header_columns) if name in schema.names}
    string_columns = [
        F.nullif(unquoted(F.col("fields")[i]), F.lit("")).alias(name)
        for name, i in indices.items()
    ]
    return conform_schema(validated.select(string_columns), schema)


def write_jsonl(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Export as strict JSON Lines, overwriting any previous export in ``folder``.

    Null fields are included, and timestamps are ISO 8601 strings with microseconds. NaN and infinite values,
    which JSON cannot represent, are written as null.
    """
    float_columns = {
        name: to_column(name)
        for name, data_type in df.dtypes
        if data_type in ("double", "float")
    }
    finite_df = df.withColumns(
        {
            name: F.when(F.abs(col) < float("inf"), col)
            for name, col in float_columns.items()
        }
    )
    _overwrite_export_writer(finite_df, folder, "json", gzip).options(
        ignoreNullFields=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).json(folder)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines file, directory or glob, matching keys by name and dropping extra ones.

    Each line must be blank or exactly one JSON object. A key omitted from a record is read as null, but a key
    absent from every record raises `MissingColumnError`.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    _require_keys(lines, schema.names)
    # Read dates and timestamps as strings and cast later: the JSON parser treats bare numbers as epoch seconds.
    time_types = (DateType, TimestampType, TimestampNTZType)
    read_schema = StructType(
        [
            StructField(
                f.name,
                StringType() if isinstance(f.dataType, time_types) else f.dataType,
            )
            for f in schema
        ]
    )
    record = F.col("_object")
    is_valid = record.isNotNull()
    for field in schema:
        if isinstance(field.dataType, FractionalType):
            is_valid &= ~F.abs(record[field.name]).eqNullSafe(float("inf"))
    parsed = with_json_object(lines.filter(F.trim("line") != ""), read_schema)
    validated = parsed.select(
        F.when(is_valid, record)
        .otherwise(_raise_line_error("malformed record"))
        .alias("record")
    )
    return conform_schema(validated.select("record.*"), schema)


def write_feed(df: DataFrame, feed: Feed, raw_dir: str, gzip: bool = False) -> None:
    """Write a feed to ``raw_dir`` using its configured file name and format."""
    write = write_csv if feed.file_format == "csv" else write_jsonl
    write(df, f"{raw_dir}/{feed.file_name}", gzip)


def read_feed(spark: SparkSession, feed: Feed, raw_dir: str) -> DataFrame:
    """Read a feed from ``raw_dir``, where it may be a single file or a directory of files."""
    read = read_csv if feed.file_format == "csv" else read_jsonl
    return read(spark, f"{raw_dir}/{feed.file_name}", feed.schema)


def _raise_line_error(reason: str) -> Column:
    return F.raise_error(
        F.format_string(f"{reason} in %s: %s", "file_name", F.substring("line", 1, 200))
    )


def _overwrite_export_writer(
    df: DataFrame, folder: str, extension: str, gzip: bool
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``folder`` contains anything other than a previous export."""
    export_pattern = re.compile(
        rf"\.?(part-.*\.{extension}(\.gz)?|_SUCCESS)(\.crc)?|_temporary"
    )
    unexpected_names = [
        name
        for name in list_names(df.sparkSession, folder)
        if not export_pattern.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]!r}, which is not part of an earlier export"
        )
    return df.write.mode("overwrite").options(**(_GZIP_OPTIONS if gzip else {}))


def _require_keys(lines: DataFrame, required_keys: list[str]) -> None:
    """Raise unless each required key appears in at least one record. Stops scanning once all are found."""
    keys_df = lines.select(F.json_object_keys("line").alias("keys"))
    first_record = keys_df.filter(F.isnotnull("keys")).first()
    missing_keys = [
        key for key in required_keys if first_record and key not in first_record["keys"]
    ]
    while missing_keys:
        record = keys_df.filter(F.arrays_overlap("keys", F.lit(missing_keys))).first()
        if record is None:
            raise MissingColumnError(missing_keys)
        missing_keys = [key for key in missing_keys if key not in record["keys"]]
