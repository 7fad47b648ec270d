"""Predefined corpus queries over the ``documents`` and ``embeddings`` tables in a dataset directory.

The queries return counts and digests instead of full texts and token IDs, so runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.llm import bpe
from channelbook.llm.boilerplate import drop_boilerplate_lines
from channelbook.llm.jaccard import jaccard_join
from channelbook.llm.language import fit_language_model, identify_languages
from channelbook.llm.mixing import mix_sources, tempered_weights
from channelbook.llm.pii import find_personal_data
from channelbook.llm.pii_rules import RULE_KINDS
from channelbook.llm.quality_rules import apply_quality_rules
from channelbook.llm.repeats import remove_repeated_strings
from channelbook.llm.token_files import read_token_files, write_token_files
from channelbook.llm.top_k import quantize, top_k_inner_product
from channelbook.session import new_scratch_path

# Weight sources by the square root of their size to upsample small ones without making the mix uniform.
MIX_EXPONENT = 0.5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in over 1% of the documents from the same site (``source``)."""
    return drop_boilerplate_lines(read_documents(spark, data_dir), "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector by inner product, after quantizing to steps of 1/1024."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_product(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = bpe.encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return jaccard_join(read_documents(spark, data_dir), shingle_words=3, threshold=0.9)


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files to the shared scratch directory, then read them back to build an index."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file, end_id=2
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its document count."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, tempered_weights(docs, MIX_EXPONENT))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("pii_spans", lambda span: span["by_rule"])
    return find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are marked ``held_out`` and not used to train."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 400-byte repeats and words in 50-word repeats, and hash the remaining bytes."""

    def sum_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_strings(docs, min_bytes=400, passage_words=50).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        sum_lengths("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_lengths("passages").alias("n_repeated_words"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules. ``base_failed`` flags documents that are too short or too repetitive."""
    evaluated = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )
