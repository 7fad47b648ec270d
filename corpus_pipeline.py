"""From raw documents to a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See each operator's docstring for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm import bpe
from channelbook.llm.boilerplate import drop_boilerplate_lines
from channelbook.llm.frames import ROW, pack_rows, unpack_rows
from channelbook.llm.jaccard import drop_near_duplicates
from channelbook.llm.language import fit_language_model, identify_languages
from channelbook.llm.mixing import mix_sources, tempered_weights
from channelbook.llm.queries import MIX_EXPONENT, read_documents, vocabulary_file
from channelbook.session import build_session, new_scratch_path

# Low enough to keep documents that mix two or three known languages.
MIN_LANGUAGE_SCORE = 0.3


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 8 MB, since the JVM and Python retain their largest buffers across stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and set ``lang`` to the predicted language.

    Drop documents whose text is null, has no letters or is mostly in an unknown language. If there are no labelled
    documents to train on, return every document that contains a letter, unchanged.
    """
    _use_small_batches(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(pack_rows(docs, text=F.col("text")), model)
    return unpack_rows(
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE),
        {"lang": F.col("lang_pred")},
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that recur within each source and update ``n_chars``.

    Documents that would become blank keep their original text. Every line of a heavily duplicated document looks like
    boilerplate, and the next stage is responsible for keeping one copy.
    """
    stripped = drop_boilerplate_lines(
        pack_rows(docs, text=F.col("text"), site=F.col("source")), "site"
    )
    text = F.when(F.col("text").rlike(r"\S"), F.col("text")).otherwise(
        F.col(ROW)["text"]
    )
    return unpack_rows(stripped, {"text": text, "n_chars": F.length(text).cast("long")})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch at the target source weights. Upsampled documents yield multiple rows with one id."""
    packed = pack_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_rows(mix_sources(packed, tempered_weights(docs, MIX_EXPONENT)), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. ``round_trip_ok`` is true if the ids decode to the text."""
    _use_small_batches(spark)
    ranks = bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    metadata = F.struct(*map(to_column, docs.drop("text").columns))
    packed = docs.select(
        metadata.alias(ROW),
        "text",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    )
    decoded = bpe.decode_ids(bpe.encode_texts(packed, ranks), ranks)
    return unpack_rows(
        decoded,
        {
            "ids": F.col("ids"),
            "n_tokens": F.size("ids").cast("long"),
            "round_trip_ok": F.sha2("decoded", 256) == F.col("digest"),
        },
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, writing each result under ``output_dir`` or a shared scratch path."""
    docs = read_documents(spark, sf_dir)
    base_path = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder that gets a Parquet table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
