"""Helpers for arguments that accept either a column name or a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Return ``column`` as a Column, quoting names so that dots and spaces are treated literally."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")
