"""Parse exports line by line, separating valid records from malformed ones.

The input has one row per line: ``line_id``, ``file_name``, ``line`` and, for CSV, the file's ``header``. Parsing
adds the feed's typed columns and a rejection ``reason``, which is null for valid lines. It uses only built-in Spark
expressions and needs no shuffle, so it works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from channelbook.functions.columns import ColumnOrName
from channelbook.operators.conform import TIME_PATTERN, DATE_PATTERN
from channelbook.schemas import Feed

# Required value format per type. Spark's casts alone would also accept "12 ", "1e3" or "2026-1".
_CSV_VALUE_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN} {TIME_PATTERN}",
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?",
}
_JSON_VALUE_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN}T{TIME_PATTERN}",
}

# JSON value types that a numeric column accepts, as reported by `schema_of_variant`.
_JSON_NUMERIC_TYPE_PATTERNS = {
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}

# Spark's JSON parser accepts NaN and single quotes by default.
_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# One RFC 4180 field and its trailing comma. Possessive quantifiers keep matching linear on long fields.
_CSV_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into the feed's typed columns, adding a rejection ``reason`` if it is malformed."""
    parse = _parse_csv if feed.file_format == "csv" else _parse_json
    parsed = parse(lines, feed)
    rejected_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    return parsed.select("line_id", "file_name", *feed.columns, "reason", rejected_line)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with their source file and line ID. They may still have data quality issues."""
    return parsed.filter(F.isnull("reason")).drop("reason", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name, line ID and rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(
        "file_name", "line_id", "reason", "line"
    )


def summarize_rejections(parsed: DataFrame) -> DataFrame:
    """Count the rejected ``lines`` per file and reason, with their share of the file and the first line ID."""
    reason_counts = parsed.groupBy("file_name", "reason").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_line_id")
    )
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("file_name"))
    return reason_counts.withColumn("share_of_file", share).filter(
        F.isnotnull("reason")
    )


def _parse_csv(lines: DataFrame, feed: Feed) -> DataFrame:
    tokenized = lines.withColumns(
        {"_header": extract_csv_fields("header"), "_fields": extract_csv_fields("line")}
    )
    with_names = tokenized.withColumn("_names", F.transform("_header", unquoted))
    extracted = with_names.withColumns(
        {
            f"_raw_{name}": F.get(
                "_fields", F.array_position("_names", name).cast("int") - 1
            )
            for name in feed.columns
        }
    )
    normalized = extracted.withColumns(
        {
            f"_raw_{name}": F.nullif(unquoted(F.col(f"_raw_{name}")), F.lit(""))
            for name in feed.columns
        }
    )
    typed = normalized.withColumns(
        {
            field.name: _cast_if_valid(
                F.col(f"_raw_{field.name}"), field, _CSV_VALUE_PATTERNS
            )
            for field in feed.schema
        }
    )
    n_columns = F.size("_names")
    rejection_rules = [
        (F.array_join("_header", ",") != F.col("header"), "broken quoting in header"),
        *[
            (
                n_columns - F.size(F.array_remove("_names", name)) != 1,
                f"header does not name {name} exactly once",
            )
            for name in feed.columns
        ],
        (F.trim("line") == "", "blank line"),
        (F.array_join("_fields", ",") != F.col("line"), "broken quoting"),
        (F.size("_fields") != n_columns, "field count differs from header"),
        (F.col("line") == F.col("header"), "repeated header"),
        *[
            (F.isnotnull(f"_raw_{name}") & F.isnull(name), f"malformed {name}")
            for name in feed.columns
        ],
    ]
    return typed.withColumn("reason", _first_rejection_reason(rejection_rules, feed))


def extract_csv_fields(record: ColumnOrName) -> Column:
    """Extract the still-quoted fields up to the first malformed one. A valid record equals its rejoined fields."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CSV_FIELD), 1)


def unquoted(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def with_json_object(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into ``_object``, which is null unless the line is one strict JSON object matching ``schema``."""
    # Spark stops reading after the first JSON value and would accept `{...} garbage`. Wrap the line in an array
    # between two sentinels derived from its hash: both are parsed back only if the line is exactly one value.
    line_hash = F.xxhash64("line").cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), line_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "line",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    items_type = ArrayType(StructType([*schema, StructField("_seal", StringType())]))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    decoded = F.from_json(
        wrapped, StructType().add("items", items_type).add("error", "string"), options
    )

    first, record, last = (F.get("_json.items", index) for index in range(3))
    has_sentinels = (first["_seal"] == line_hash) & (last["_seal"] == line_hash)
    is_valid = F.isnull("_json.error") & (F.size("_json.items") == 3) & has_sentinels
    return (
        lines.withColumn("_json", decoded)
        .withColumn("_object", F.when(is_valid, record))
        .drop("_json")
    )


def _parse_json(lines: DataFrame, feed: Feed) -> DataFrame:
    # Variants preserve the JSON type, which distinguishes the number 7 from the string "7".
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in feed.columns]
    )
    record = F.col("_object")
    extracted = with_json_object(lines, variant_schema).withColumns(
        {
            f"_raw_{name}": F.when(~F.is_variant_null(record[name]), record[name])
            for name in feed.columns
        }
    )
    typed = extracted.withColumns(
        {
            field.name: _cast_json_value(F.col(f"_raw_{field.name}"), field)
            for field in feed.schema
        }
    )
    rejection_rules = [
        (F.trim("line") == "", "blank line"),
        (F.isnull("_object"), "not one strict JSON object"),
        *[
            (F.isnotnull(f"_raw_{name}") & F.isnull(name), f"malformed {name}")
            for name in feed.columns
        ],
    ]
    return typed.withColumn("reason", _first_rejection_reason(rejection_rules, feed))


def _cast_json_value(value: Column, field: StructField) -> Column:
    """Cast a JSON value to the field's type, returning null on a type mismatch."""
    json_type = F.schema_of_variant(value)
    type_name = field.dataType.simpleString()
    if type_name in _JSON_NUMERIC_TYPE_PATTERNS:
        return F.when(
            json_type.rlike(_JSON_NUMERIC_TYPE_PATTERNS[type_name]),
            value.try_cast(type_name),
        )
    return F.when(
        json_type == "STRING",
        _cast_if_valid(value.try_cast("string"), field, _JSON_VALUE_PATTERNS),
    )


def _cast_if_valid(
    text: Column, field: StructField, patterns: dict[str, str]
) -> Column:
    """Cast text to the field's type, returning null for an invalid format or value, such as the 32nd of a month."""
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return text
    return F.when(text.rlike(rf"\A{patterns[type_name]}\z"), text.try_cast(type_name))


def _first_rejection_reason(rules: list[tuple[Column, str]], feed: Feed) -> Column:
    required_field_rules = [
        (F.isnull(name), f"missing {name}") for name in feed.required
    ]
    return F.coalesce(
        *[
            F.when(condition, reason)
            for condition, reason in rules + required_field_rules
        ]
    )
