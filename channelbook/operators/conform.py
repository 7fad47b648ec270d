"""Conform a loosely typed DataFrame to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from channelbook.functions.columns import to_column

# Accepted string formats. Spark's casts alone would also accept "12d", "Infinity", "2026" or "2026-03-01 junk", and
# would silently drop the UTC offset when casting to a timestamp without a time zone.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_PATTERNS_BY_TYPE = {
    DateType: DATE_PATTERN,
    TimestampNTZType: f"{DATE_PATTERN}[ T]{TIME_PATTERN}",
    TimestampType: f"{DATE_PATTERN}[ T]{TIME_PATTERN}{_TIMEZONE_PATTERN}?",
    # DataFrame libraries write integers as "10.0" when the column contains nulls.
    IntegralType: r"-?\d+(?:\.0+)?",
    FractionalType: r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?",
    BooleanType: "(?i:true|false)",
}


class MissingColumnError(ValueError):
    """Raised when the input is missing columns declared in the schema."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"missing column(s): {', '.join(self.columns)}")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by exact name, cast them and drop all others.

    A missing column raises immediately. A value that cannot be cast fails the action that evaluates it, with
    or without ANSI mode, instead of becoming a null that looks like missing data. Strings must match the
    expected format exactly: a complete date, a complete timestamp or a finite number.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise MissingColumnError(missing)
    return df.select(
        *[
            _cast_or_fail(field, source_types[field.name]).alias(field.name)
            for field in schema
        ]
    )


def _cast_or_fail(field: StructField, source_type: DataType) -> Column:
    value = to_column(field.name)
    if source_type == field.dataType:
        return value
    cast = (
        _parse_string(value, field.dataType)
        if isinstance(source_type, StringType)
        else value.try_cast(field.dataType)
    )
    message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(cast, F.raise_error(message)))


def _parse_string(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    regex = next(
        (
            pattern
            for type_class, pattern in _PATTERNS_BY_TYPE.items()
            if isinstance(data_type, type_class)
        ),
        "(?s).*",
    )
    value = (
        F.substring_index(text, ".", 1) if isinstance(data_type, IntegralType) else text
    ).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(text.rlike(rf"\A{regex}\z"), value)
