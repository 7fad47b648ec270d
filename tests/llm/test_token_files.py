from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from channelbook.llm import queries
from channelbook.llm.addressable_codes import CodedSequence, encode
from channelbook.llm.token_files import TokenShard, read_token_files, write_token_files
from channelbook.session import configured, create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
)


def expected_documents(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text in sorted_docs
    ]
    return zip(
        (doc_id for doc_id, _ in sorted_docs),
        accumulate(map(len, token_ids), initial=0),
        token_ids,
        strict=False,
    )


@pytest.mark.parametrize(
    "widths", [None, [32], [8, 8, 16], [1, 1, 2, 4, 8, 16], [4] * 8]
)
@pytest.mark.parametrize("count", [0, 1, 512, 1025, 100_000])
def test_random_access_decodes_values_with_bounded_reads(widths, count):
    rng = np.random.default_rng(count)
    values = np.minimum(rng.zipf(1.2, count) - 1, 2**32 - 1)
    encoded, read_sizes = encode(values, widths), []

    def read_at(size, offset):
        read_sizes.append(size)
        return encoded[offset : offset + size]

    sequence = CodedSequence(read_at)
    assert sequence.read(0, count).tolist() == values.tolist() and sequence.end == len(
        encoded
    )
    for i in rng.permutation(count)[:100].tolist():
        assert (
            sequence.read(i, min(count, i + 700)).tolist()
            == values[i : i + 700].tolist()
        )
        read_sizes.clear()
        assert sequence[i] == values[i] and sum(read_sizes) < 1000


def test_encode_auto_widths_minimize_size_and_overflow_is_rejected():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000)
    assert len(encode(values)) <= min(
        len(encode(values, widths)) for widths in ([16], [8, 8], [4] * 4, [2] * 8)
    )
    with pytest.raises(ValueError, match="too large"):
        encode(values, [8])


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_dir, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000, "de"),
        *(generate_text(n, 100) for n in range(80)),
    ]
    rows = [((n * 37) % 101 - 20, text) for n, text in enumerate(texts)]
    rows += [(None, "no id"), (5, "b"), (5, "a"), (5, "a")]
    docs_df = with_passthrough_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "start", "ids", "file"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            docs_df,
            str(tmp_path / "out"),
            f"{tokenizer_dir}/{vocabulary}",
            end_id=2,
            shard_tokens=1000,
        )
    # Simulate a truncated shard left behind by a failed task.
    (tmp_path / "out" / "shard-left-by-a-lost-task.dac").write_bytes(b"TOKDAC01")
    expected = expected_documents(rows, f"{tokenizer_dir}/{vocabulary}")
    assert_same_rows(read_token_files(spark, (tmp_path / "out").as_uri()), expected)


def test_shard_supports_access_to_individual_tokens(spark, tmp_path, tokenizer_dir):
    text = generate_text(0, 2000)
    tokenizer_file = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(
        create_docs_df(spark, [text]), str(tmp_path), tokenizer_file, end_id=2
    )
    ((_, _, token_ids),), (path,) = expected_documents(
        [(0, text)], tokenizer_file
    ), tmp_path.glob("*.dac")
    with pa.OSFile(str(path)) as file:
        assert list(TokenShard(file.read_at)) == token_ids
    assert path.stat().st_size < 2 * len(token_ids)


def test_empty_export_round_trips_and_rejects_overwrite(spark, tmp_path, tokenizer_dir):
    args = (
        create_docs_df(spark, []),
        str(tmp_path),
        f"{tokenizer_dir}/byte_bpe_50k.json",
    )
    write_token_files(*args, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args, end_id=2)


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    ]
    documents = expected_documents(rows, f"{tokenizer_dir}/byte_bpe_50k.json")
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in documents
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir), expected)
