from __future__ import annotations

import re

from pyspark.sql import functions as F

from channelbook.llm import plain_sql, queries
from channelbook.llm.boilerplate import drop_boilerplate_lines, extract_host
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    run_corpus_sql,
    passthrough_columns_preserved,
    with_passthrough_columns,
)

PAGES_SCHEMA = "url string, text string"


def test_line_frequency_threshold_applies_per_host(spark):
    rows = [
        ("https://a.example/1", "menu\nfirst\n\nmenu", "first\n", 4, 2),
        ("https://WWW.A.example/2", "half\nmenu\n", "half\n", 3, 1),
        ("http://a.example:8080/3", "menu", "", 1, 1),
        (
            "https://a.example/4",
            "half\nhalf\nhalf\nMenu\n",
            "half\nhalf\nhalf\nMenu\n",
            5,
            0,
        ),
        ("https://b.example/1", "menu\nalone", "menu\nalone", 2, 0),
        (None, "menu\nx", "x", 2, 1),
        ("not a url", "y\nmenu", "y", 2, 1),
        (None, None, None, 0, 0),
        ("https://c.example/", "", "", 1, 0),
        ("https://d.example/", "twice", "", 1, 1),
        ("https://d.example/", "twice", "", 1, 1),
    ]
    pages = create_local_df(spark, [row[:2] for row in rows], PAGES_SCHEMA)
    result = drop_boilerplate_lines(
        pages, extract_host(F.col("url")), max_ratio=0.5, min_pages=2
    )
    assert_same_rows(result, [(url, *expected) for url, _, *expected in rows])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_handles_skewed_host_and_long_pages_without_broadcast(spark, as_if_huge):
    long_text = "\n".join(map(str, range(20_000)))
    rows = [("hot", f"menu\npage {n}") for n in range(300)] + [("hot", "menu")] * 100
    rows += [("long", f"{long_text}\nown {n}") for n in range(3)]
    pages = with_passthrough_columns(
        create_local_df(spark, rows, PAGES_SCHEMA),
        "host",
        "page",
        "lines",
        "dropped",
        "N_LINES",
    )
    result = drop_boilerplate_lines(pages, "url")
    expected = (
        [(f"page {n}", 2) for n in range(300)]
        + [("", 1)] * 100
        + [(f"own {n}", 20_001) for n in range(3)]
    )
    assert_same_rows(result.select("text", "n_lines"), expected)
    assert passthrough_columns_preserved(result, "host", "page", "lines", "dropped")


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate_lines(
            create_local_df(spark, [], PAGES_SCHEMA), "url"
        ).collect()
        == []
    )


def test_query_matches_plain_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, plain_sql.BOILERPLATE_FREE_DOCUMENTS)
    assert_same_rows(queries.boilerplate_free_documents(spark, sample_dir), expected)
