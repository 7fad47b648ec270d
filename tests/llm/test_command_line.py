from __future__ import annotations

from channelbook.llm.__main__ import main
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_docs_df


def test_runs_query_by_name(spark, tmp_path):
    create_docs_df(spark, ["too short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "document_quality",
            "--data-dir",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("n_words", "kept"),
        [(2, False)],
    )
