"""Delete selected rows from Parquet files in place, preserving each file's name and remaining rows.

Spark writes the remaining rows to staging files, which are then copied over the originals. A file is unreadable during
the copy and is left truncated if the job fails at that point, so use this only on files of earlier table versions.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.operators.joins import fits_broadcast, lookup_join
from channelbook.session import run_concurrently, configured
from channelbook.sources.files import (
    overwrite_file,
    draft_folder,
    ends_with,
    list_files,
)
from channelbook.sources.warehouse import COMPRESSION

logger = logging.getLogger(__name__)

_FILE_COLUMN = "_scrubbed_file"
_PARQUET_MAGIC = b"PAR1"

# Read each file unsplit in its own task, which writes its rows to the staging file without sorting them.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.maxConcurrentOutputFileWriters": 4,
}


def scrub_files(folders: Sequence[str], unwanted: DataFrame, column: str) -> int:
    """Delete the rows whose integer ``column`` matches a value in ``unwanted``, and return the number of files rewritten.

    Each folder holds the files of one write. Hidden subfolders left by failed writes are also scanned. Truncated files
    are skipped and counted in a warning; any other corruption fails the job.
    """
    spark = unwanted.sparkSession
    folder_by_file = {
        file: folder
        for folder in folders
        for file in _list_parquet_files(spark, folder)
    }
    if truncated := {
        file for file in folder_by_file if not ends_with(spark, file, _PARQUET_MAGIC)
    }:
        logger.warning(
            "%d unused files, such as %s, are cut short and could not be searched",
            len(truncated),
            min(truncated),
        )
    if not (complete_files := folder_by_file.keys() - truncated):
        return 0
    matches = lookup_join(
        _read(spark.read.schema(f"`{column}` long"), complete_files),
        unwanted,
        column,
        "left_semi",
    )
    uris_by_folder = defaultdict(list)
    for (uri,) in matches.select(_FILE_COLUMN).distinct().collect():
        uris_by_folder[folder_by_file[unquote(uri)]].append(uri)
    with configured(spark, _TASK_PER_FILE_CONF):
        run_concurrently(
            spark, partial(_rewrite_files, unwanted, column), uris_by_folder.values()
        )
    return sum(map(len, uris_by_folder.values()))


def _rewrite_files(unwanted: DataFrame, column: str, uris: Sequence[str]) -> None:
    spark = unwanted.sparkSession
    stored = _read(
        spark.read.option("mergeSchema", True), map(unquote, uris)
    ).withColumn(_FILE_COLUMN, F.sha2(_FILE_COLUMN, 256))
    retained = lookup_join(stored, unwanted, column, "left_anti").select(
        *map(to_column, stored.columns)
    )
    if not fits_broadcast(unwanted):
        # The shuffle join spread each file's rows across partitions, so regroup them by file.
        retained = retained.repartition(_FILE_COLUMN)
    with draft_folder(spark) as folder:
        retained.write.options(maxRecordsPerFile=0, compression=COMPRESSION).parquet(
            f"{folder}/kept", partitionBy=_FILE_COLUMN
        )
        staged_per_uri = [
            _list_parquet_files(
                spark,
                f"{folder}/kept/{_FILE_COLUMN}={sha256(uri.encode()).hexdigest()}",
            )
            for uri in uris
        ]
        if not all(staged_per_uri):
            stored.drop(_FILE_COLUMN).limit(0).write.parquet(f"{folder}/empty")
        for uri, staged_files in zip(uris, staged_per_uri, strict=True):
            (staged_file,) = staged_files or _list_parquet_files(
                spark, f"{folder}/empty"
            )
            overwrite_file(spark, staged_file, unquote(uri))


def _read(reader: DataFrameReader, files: Iterable[str]) -> DataFrame:
    """Read exactly these files, without partition discovery or glob expansion, and tag each row with its file URI."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    return reader.parquet(*escaped_paths, recursiveFileLookup=True).withColumn(
        _FILE_COLUMN, F.col("_metadata.file_path")
    )


def _list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    return [file for file in list_files(spark, folder) if file.endswith(".parquet")]
