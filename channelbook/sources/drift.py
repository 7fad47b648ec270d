"""Schema drift detection: compare the headers of CSV exports with the staging schemas before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.schemas import Feed


def detect_schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report missing and extra columns for each file and header, and whether the rest were reordered.

    Headers are split on every comma and compared verbatim. A file is ``loadable`` if its header contains each of
    the feed's columns exactly once, in any order.
    """
    header_columns = F.split("header", ",")
    expected_columns = F.lit(feed.columns)
    known_columns = F.filter(header_columns, lambda name: name.isin(feed.columns))
    extra_columns = F.filter(header_columns, lambda name: ~name.isin(feed.columns))
    file_headers = lines.groupBy("file_name", "header").agg(
        F.count("*").alias("n_lines")
    )
    return file_headers.select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "header",
        "n_lines",
        F.array_join(F.array_except(expected_columns, header_columns), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (
            F.array_distinct(known_columns)
            != F.array_intersect(expected_columns, header_columns)
        ).alias("reordered"),
        (F.sort_array(known_columns) == F.sort_array(expected_columns)).alias(
            "loadable"
        ),
    )
