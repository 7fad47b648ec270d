"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at ing tion ly wh sh".split(),
    "de": "sch ein ung ch keit ü ö ß ver ge tz pf".split(),
    "fi": "aa kk ii lä ssa yy uu nen ko va ää tt".split(),
    "ru": "ст но на ен ов ни ра во ко ть ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "it's we'll  they've 'tis ''s\n\n\n  x y  z\x1c\x85",
    "naïve 東京 🙂 ǅ İ ٣ ½ \x00 end ",
    "a <|endoftext|> b",
    "letters new to Unicode: \u088f's \U00011de0's \u1c89's",
    "12345 ... ###",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_passthrough_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and other edge-case names, each set to its own name, plus a map Spark cannot hash."""
    passthrough_columns = {
        name: F.lit(name) for name in ("row", "result", "key", "_salt", "a.b c", *names)
    }
    return docs.withColumns(
        passthrough_columns
        | {"tags": F.create_map(F.lit("k"), F.lit(None).cast("int"))}
    )


def passthrough_columns_preserved(result: DataFrame, *names: str) -> bool:
    rows = result.toArrow().to_pylist()
    expected = {
        name: name for name in ("row", "result", "key", "_salt", "a.b c", *names)
    } | {"tags": [("k", None)]}
    return (
        bool(rows)
        and len(set(result.columns)) == len(result.columns)
        and all(row | expected == row for row in rows)
    )


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
