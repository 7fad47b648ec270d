"""Init scripts for querying warehouse tables by name from a SQL client, without this library or a server.

One script of view definitions per SQL dialect is written to the warehouse directory. Pass it at client startup::

    duckdb -init warehouse/duckdb.sql
    spark-sql -i warehouse/spark.sql

Each view reads the Parquet directories of its table's current version, so no data is copied and older versions
are not visible.
"""

from __future__ import annotations

import os.path
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from channelbook.sources.files import qualify_paths, read_text, write_text
from channelbook.sources.warehouse import (
    TOMBSTONE_COLUMN,
    WRITE_ID_COLUMN,
    StoredTable,
    Warehouse,
)

SPARK_SCRIPT = "spark.sql"
DUCKDB_SCRIPT = "duckdb.sql"

# Spark types that have a different name in DuckDB.
_DUCKDB_TYPES = {"timestamp_ntz": "timestamp", "timestamp": "timestamptz"}


def write_client_scripts(warehouse: Warehouse) -> None:
    """Regenerate both init scripts for the current version of every table. Batch jobs call this when they publish."""
    views = [_View(warehouse.table(name)) for name in warehouse.table_names()]
    for script, render_ddl in (
        (SPARK_SCRIPT, _View.for_spark),
        (DUCKDB_SCRIPT, _View.for_duckdb),
    ):
        write_text(
            warehouse.spark,
            f"{warehouse.location}/{script}",
            "".join(map(render_ddl, views)),
        )


def open_as_client(spark: SparkSession, location: str) -> SparkSession:
    """Return a new session initialized only with the warehouse's Spark script, like ``spark-sql -i``."""
    client_session = spark.newSession()
    for statement in read_text(spark, f"{location}/{SPARK_SCRIPT}").splitlines():
        client_session.sql(statement)
    return client_session


class _View:
    def __init__(self, table: StoredTable):
        self.name = table.name
        self.schema = table.schema()
        self.key = table.layout().key
        self.folders = qualify_paths(table.spark, table.folders())

    def for_spark(self) -> str:
        create_view = "CREATE OR REPLACE TEMPORARY VIEW"
        if not self.folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
            return f"{create_view} {self.name} AS SELECT {null_columns} LIMIT 0;\n"
        column_defs = [f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema]
        path_glob = _glob_for(self.folders).replace("\\", "\\\\").replace("'", "\\'")
        using_clause = (
            f"USING parquet OPTIONS (path '{path_glob}', recursiveFileLookup 'true')"
        )
        if not self.key:
            return f"{create_view} {self.name} ({', '.join(column_defs)}) {using_clause};\n"
        versions_view = f"{self.name}__versions"
        view_query = self._latest_rows(versions_view, "input_file_name()", "`")
        return (
            f"{create_view} {versions_view} ({', '.join(column_defs)}, {TOMBSTONE_COLUMN} boolean) {using_clause};\n"
            f"{create_view} {self.name} AS {view_query};\n"
        )

    def for_duckdb(self) -> str:
        # The leading zero-row SELECT defines the view's schema even if the table has no files.
        null_columns = [f'NULL::{_duckdb_type(f)} AS "{f.name}"' for f in self.schema]
        if self.key:
            null_columns.append(f"false AS {TOMBSTONE_COLUMN}")
        query = f"SELECT {', '.join(null_columns)} WHERE false"
        if self.folders:
            paths = (
                folder.removeprefix("file:").replace("'", "''")
                for folder in self.folders
            )
            globs = ", ".join(f"'{path}/*.parquet'" for path in paths)
            query += f" UNION ALL BY NAME FROM read_parquet([{globs}], union_by_name = true, hive_partitioning = false"
            query += ", filename = true)" if self.key else ")"
        view_query = (
            self._latest_rows(f"({query})", "filename" if self.folders else "''", '"')
            if self.key
            else query
        )
        return f"CREATE OR REPLACE VIEW {self.name} AS {view_query};\n"

    def _latest_rows(self, source: str, file_name_expr: str, quote: str) -> str:
        columns, key = (
            ", ".join(quote + name + quote for name in names)
            for names in (self.schema.names, self.key)
        )
        row_number = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY {WRITE_ID_COLUMN} DESC)"
        )
        ranked = f"SELECT *, {row_number} AS _age FROM (SELECT *, {file_name_expr} AS {WRITE_ID_COLUMN} FROM {source})"
        return f"SELECT {columns} FROM ({ranked}) WHERE _age = 1 AND {TOMBSTONE_COLUMN} IS NOT TRUE"


def _glob_for(paths: list[str]) -> str:
    """Build a single Hadoop glob that matches exactly these directories."""
    escaped_paths = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", path) for path in paths]
    parent = os.path.commonprefix(escaped_paths).rpartition("/")[0]
    return (
        parent
        + "/{"
        + ",".join(path[len(parent) + 1 :] for path in escaped_paths)
        + "}"
    )


def _duckdb_type(field: StructField) -> str:
    spark_type = field.dataType.simpleString()
    return _DUCKDB_TYPES.get(spark_type, spark_type)
