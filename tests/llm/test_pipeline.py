from __future__ import annotations

import pytest

import corpus_pipeline
from channelbook.llm import bpe
from channelbook.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    passthrough_columns_preserved,
    apply_random_edits,
    generate_text,
    with_passthrough_columns,
)

PASSTHROUGH_COLUMNS = (
    "score",
    "lang_pred",
    "n_dropped_lines",
    "site",
    "copy",
    "digest",
    "decoded",
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    clean_texts = {
        n: generate_text(n, 30_000 if n == 9 else 120, ("en", "de")[n % 2])
        for n in range(60)
    }
    rows = [
        (n, f"home about\n{text}", ("en", "de")[n % 2], "a" if n < 50 else None, None)
        for n, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (60, apply_random_edits(clean_texts[2], 0, 1), None, "b", 0),
        (61, "home about", "en", "a", 0),
    ]
    rows += [(62, None, "en", "a", 0), (63, "", None, None, None)]
    rows += [(None, "1 2 3", "en", "a", 0), (65, "東京", None, "a", 0)]
    docs = with_passthrough_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), *PASSTHROUGH_COLUMNS
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    language_filtered, stripped, deduplicated, mixed, encoded = stage_outputs

    assert sorted(row.doc_id for row in language_filtered) == [0, *range(62)]
    assert {row.lang for row in language_filtered if row.doc_id == 60} == {"en"}
    clean_texts[61] = "home about"
    assert {row.doc_id: row.text for row in stripped} == clean_texts | {
        60: apply_random_edits(clean_texts[2], 0, 1)
    }
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 61]
    assert len({row.doc_id for row in mixed}) < len(mixed)
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    token_by_id = {
        rank: token
        for token, rank in bpe.read_ranks(
            f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
        ).items()
    }
    assert all(
        b"".join(map(token_by_id.get, row.ids)).decode() == clean_texts[row.doc_id]
        for row in encoded
    )
    assert all(row.round_trip_ok for row in encoded) and passthrough_columns_preserved(
        docs, *PASSTHROUGH_COLUMNS
    )


def test_keeps_one_copy_of_heavily_duplicated_text(spark):
    duplicated_text = f"{generate_text(0, 60)}\n\n{generate_text(1, 60)}"
    unique_text = generate_text(2, 60)
    rows = [
        (n, text, "en", "a", len(text))
        for n, text in enumerate([*[duplicated_text] * 6, unique_text])
    ]
    stripped = corpus_pipeline.strip_boilerplate(
        spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), ""
    ).collect()
    deduplicated = corpus_pipeline.keep_one_of_each_group(
        spark, create_local_df(spark, stripped, DOCUMENTS_SCHEMA), ""
    )
    assert sorted(map(tuple, deduplicated.collect())) == [rows[0], rows[6]]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, tokenizer_dir, rows):
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
