"""Tests for reading a single CSV file in parallel. The records, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from channelbook.dataset import Dataset
from channelbook.schemas import AD_SPEND, CRM_SALES
from channelbook.session import configured
from channelbook.sources.archives import read_archive
from channelbook.sources.exports import read_csv, write_csv
from channelbook.sources.lines import accepted_rows, parse_lines
from channelbook.sources.records import read_records
from tests.helpers import assert_same_rows
from tests.test_exports import TEXTS


@pytest.fixture
def small_blocks(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        yield


def read_accepted_rows(spark, feed, path):
    return accepted_rows(
        parse_lines(read_archive(spark, feed, str(path)), feed)
    ).select(feed.columns)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_input_splits(
    spark, tmp_path, small_blocks, ending
):
    texts = [text for text in TEXTS if "\n" in text] + [
        "many lines\n" * 500,
        "long line" * 500 + "\n",
        '",\n"\n' * 600,
    ]
    rows = [(text, n, None, 1.5, texts[n - 1], "\n") for n, text in enumerate(texts)]
    with (tmp_path / "deals.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([CRM_SALES.columns, *rows])
    loaded = read_csv(spark, str(tmp_path / "deals.csv"), CRM_SALES.schema)
    assert_same_rows(loaded, rows)
    assert loaded.select(F.spark_partition_id()).distinct().count() > 5
    assert_same_rows(read_accepted_rows(spark, CRM_SALES, tmp_path), rows)


def test_unmatched_quote_does_not_consume_following_lines(
    spark, tmp_path, small_blocks, as_if_huge
):
    unquoted_lines = [f"d{n},1,,2.5,rep,web" for n in range(400)]
    records = [
        'cut,1,,2.5,"re',
        *unquoted_lines,
        'good,1,,2.5,"two\nlines",web',
        'cut,"1',
        *unquoted_lines[:3],
        'end",web',
        'inch,5"',
    ]
    records += ['last,"cut', *unquoted_lines]
    (tmp_path / "deals.csv").write_text(
        "\n".join([",".join(CRM_SALES.columns), *records])
    )
    archive = read_archive(spark, CRM_SALES, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line for row in archive] == records
    assert len({row.line_id for row in archive}) == len(records)


def test_quote_open_past_max_record_bytes_is_treated_as_unmatched(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('note\n"a\nb"\n"a\nrather\nlong\none"\n')
    _, records = read_records(spark, str(tmp_path), max_record_bytes=10)
    assert_same_rows(
        records.select("line"), zip(['"a\nb"', '"a', "rather", "long", 'one"'])
    )


def test_csv_and_archive_readers_load_all_exported_rows(spark, sample_dir, tmp_path):
    spend = Dataset(spark, sample_dir).raw("ad_spend")
    write_csv(spend, str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert_same_rows(read_csv(spark, str(tmp_path), AD_SPEND.schema), spend)
        assert_same_rows(read_accepted_rows(spark, AD_SPEND, tmp_path), spend)
