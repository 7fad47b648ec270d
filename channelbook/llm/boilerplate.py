"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and legal notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm.frames import (
    ROW,
    join_by_size,
    fingerprint,
    null_safe_key,
    pack_rows,
    unpack_rows,
)
from channelbook.operators.joins import salted_join
from channelbook.session import materialize


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if the URL is malformed."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    *,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    text: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text. Lines are
    split on ``\\n`` and matched exactly. Every page is returned with its cleaned text, ``n_lines`` and
    ``n_dropped_lines``.

    - A line is counted once per page, but all occurrences of a boilerplate line are removed. Blank lines are kept.
    - A line at exactly ``max_ratio`` is kept. Duplicate rows count as separate pages.
    - Null text stays null and has zero lines, but counts as a page. Pages with a null host are treated as one site.
    - A page containing only boilerplate is returned with empty text.
    - Other columns pass through unchanged, unless their names collide with an output column.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"max_ratio must lie between 0 and 1, not {max_ratio}")
    packed = pack_rows(pages, host=F.xxhash64(null_safe_key(to_column(host))))
    page_text = F.col(ROW)[text]
    page_key = fingerprint(
        F.concat_ws(":", F.col("host").cast("string"), page_text)
    ).alias("page")
    lines = F.split(page_text, "\n")
    line_keys = F.transform(
        lines, lambda line: F.when(line.rlike(r"\S"), _line_key(line))
    )

    host_counts = packed.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_lines = materialize(
        packed.select(
            "host",
            F.explode(F.array_distinct(F.array_compact(line_keys))).alias("line"),
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    line_stats = salted_join(frequent_lines, host_counts, "host", identity=["line"])
    boilerplate = line_stats.filter(
        F.col("line_pages") / F.col("host_pages") > max_ratio
    ).select("line")

    keyed_pages = packed.select(page_key, line_keys.alias("keys"))
    exploded_lines = keyed_pages.select(
        "page", F.posexplode_outer("keys").alias("at", "line")
    )
    matched_lines = join_by_size(exploded_lines, boilerplate, "line", "left_semi")
    drop_positions = matched_lines.groupBy("page").agg(
        F.collect_set("at").alias("dropped")
    )
    annotated = join_by_size(
        packed.select(ROW, page_key), drop_positions, "page", "left"
    ).withColumn("lines", lines)

    n_lines = F.array_size("lines")
    clean_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped"),
        lambda i: F.col("lines")[i],
    )
    return unpack_rows(
        annotated,
        {
            text: F.when(F.col("dropped").isNull(), page_text).otherwise(
                F.array_join(clean_lines, "\n")
            ),
            "n_lines": F.coalesce(n_lines, F.lit(0)).cast("long"),
            "n_dropped_lines": F.coalesce(F.array_size("dropped"), F.lit(0)).cast(
                "long"
            ),
        },
    )


def _line_key(line: Column) -> Column:
    """Return a 96-bit hash of the host and line, wide enough to make collisions unlikely across trillions of lines."""
    high = F.hash("host", line).cast("decimal(10,0)")
    low = F.xxhash64("host", line)
    return high * F.lit(str(2**64)).cast("decimal(20,0)") + low
