"""Parsing raw JSON and CSV lines into typed log fields, with a validation outcome for every line.

Lines are parsed from text instead of through Spark's JSON and CSV file readers. Those readers
only parse the columns that a query selects, so the same line could be corrupt in one query
and valid in the next.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from edgetally.functions.evaluation import evaluate_once
from edgetally.schemas import (
    FLAG,
    LOG_FIELDS,
    LOG_SCHEMA,
    NUMERIC_FIELDS,
    TEXT,
    struct_of,
)

# The values of the ``outcome`` column.
KEPT = "kept"
NO_REGION = "no_region"
CORRUPT = "corrupt"

_STRICT_JSON = {
    "columnNameOfCorruptRecord": "rejected",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The key is random so that no log line can contain it and forge the end of its JSON envelope.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"

# A CSV field may begin with a quoted part, which can contain commas. An unclosed quote runs to the end of the line.
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?+'
_CSV_FIELD = rf"\G,((?:{_QUOTED_PART})?+[^,]*+)"
_CSV_INTEGER = r"^[+-]?[0-9]+\z"


def parse_json_lines(
    lines: DataFrame, fields: Sequence[str] = LOG_FIELDS, keep_blank: bool = False
) -> DataFrame:
    """Add ``outcome`` and the log ``fields`` to every row whose ``line`` is not blank.

    A line is corrupt unless it is exactly one JSON object whose numeric fields are null or
    integers in range. Selecting fewer fields is faster and never changes an outcome. With
    ``keep_blank``, blank lines are kept with a null outcome.
    """
    required_fields = {*fields, *NUMERIC_FIELDS, "edge_region"}
    schema = StructType(
        [field for field in LOG_SCHEMA if field.name in required_fields]
    )
    if keep_blank:
        return _with_outcome(lines, _parse_json_object(schema), fields).withColumn(
            "outcome", F.when(_has_text(), F.col("outcome"))
        )
    return _with_outcome(lines.filter(_has_text()), _parse_json_object(schema), fields)


def parse_csv_lines(lines: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Add ``outcome`` and the log ``fields`` to every row whose ``line`` is not blank.

    Fields are mapped by position. A line is corrupt unless it has all ten and its numeric fields
    are empty or integers in range, which also rejects header lines within the data.
    """
    return _with_outcome(
        lines.filter(_has_text()),
        evaluate_once(_csv_fields(), _parse_csv_record),
        fields,
    )


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Add each log field as a string, by position and without validation. A missing field is null."""
    values = [_csv_value(F.col("_parsed"), name).alias(name) for name in LOG_FIELDS]
    return lines.withColumn("_parsed", evaluate_once(_csv_fields())).select(
        *lines.columns, *values
    )


def with_json_keys(lines: DataFrame, keep_others: bool = False) -> DataFrame:
    """Keep the rows whose ``line`` is one JSON object, mistyped or not, and add its sorted top-level ``keys``.

    With ``keep_others``, all other non-blank lines are also kept, with null keys.
    """
    parsed = lines.filter(_has_text()).withColumn(
        "_parsed", _parse_json_object(struct_of(edge_region=TEXT))
    )
    keys = F.when(F.isnotnull("_parsed"), F.sort_array(F.json_object_keys("line")))
    return parsed.filter(F.isnotnull("_parsed") | keep_others).select(
        *lines.columns, keys.alias("keys")
    )


def classify_outcome(edge_region: Column) -> Column:
    """Return the outcome of a successfully parsed request."""
    return F.when(edge_region.isNull(), NO_REGION).otherwise(KEPT)


def drop_corrupt(parsed: DataFrame) -> DataFrame:
    """Filter out corrupt lines and drop the ``outcome`` column."""
    return parsed.filter(F.col("outcome") != CORRUPT).drop("outcome")


def count_corrupt(parsed: DataFrame) -> DataFrame:
    """Return one row with the number of lines that could not be parsed."""
    return parsed.agg(F.count_if(F.col("outcome") == CORRUPT).alias("corrupt_rows"))


def recover_mistyped_records(lines: DataFrame) -> DataFrame:
    """Recover the JSON objects that are corrupt only because a numeric field has the wrong type.

    Decimals are truncated toward zero and quoted digits are parsed as integers. ``lost_fields``
    counts the values that could not be converted and became null.
    """
    variant_schema = struct_of(
        **{
            name: VariantType() if name in NUMERIC_FIELDS else TEXT
            for name in LOG_FIELDS
        }
    )
    record = F.col("_parsed")
    coerced = {name: _as_integer(record[name], name) for name in NUMERIC_FIELDS}
    cast_failures = [
        (
            record[name].isNotNull() & ~F.is_variant_null(record[name]) & value.isNull()
        ).cast("int")
        for name, value in coerced.items()
    ]
    return (
        parse_json_lines(lines, fields=())
        .filter(F.col("outcome") == CORRUPT)
        .withColumn("_parsed", _parse_json_object(variant_schema))
        .filter(record.isNotNull())
        .select(
            *lines.columns,
            *[coerced.get(name, record[name]).alias(name) for name in LOG_FIELDS],
            sum(cast_failures).alias("lost_fields"),
        )
    )


def _has_text() -> Column:
    return F.trim("line") != ""


def _csv_fields() -> Column:
    """Split the line into its fields, quotes included. Spark's own parser fails the job on too many fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_CSV_FIELD))


def _csv_value(fields: Column, name: str) -> Column:
    field = F.get(fields, LOG_FIELDS.index(name))
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_PART}", "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_csv_record(fields: Column) -> Column:
    values = {name: _csv_value(fields, name) for name in LOG_FIELDS}
    is_valid = F.size(fields) == len(LOG_FIELDS)
    for name in NUMERIC_FIELDS:
        raw_value, values[name] = values[name], values[name].try_cast(
            LOG_SCHEMA[name].dataType
        )
        is_valid &= raw_value.isNull() | (
            raw_value.rlike(_CSV_INTEGER) & values[name].isNotNull()
        )
    return F.when(
        is_valid, F.struct(*[value.alias(name) for name, value in values.items()])
    )


def _parse_json_object(schema: StructType) -> Column:
    """Parse the line, returning null unless it is exactly one object that matches ``schema``.

    On its own, ``from_json`` stops at the first closing brace and ignores whatever follows, so
    two requests concatenated by a missing newline would silently count as one. The line is
    therefore parsed as the first of two elements of an array, and the second must be the sentinel.
    """
    envelope_schema = struct_of(
        rejected=TEXT,
        **{_SENTINEL_KEY: ArrayType(struct_of(schema, **{_SENTINEL_KEY: FLAG}))},
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        "line",
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    return evaluate_once(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON), _unwrap_single_object
    )


def _unwrap_single_object(envelope: Column) -> Column:
    objects = envelope[_SENTINEL_KEY]
    return F.when(
        envelope["rejected"].isNull() & F.get(objects, 1)[_SENTINEL_KEY], objects[0]
    )


def _with_outcome(lines: DataFrame, record: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``outcome`` and the ``fields`` of each line's ``record``, which is null for a corrupt line."""
    parsed = F.col("_parsed")
    outcome = F.when(parsed.isNull(), CORRUPT).otherwise(
        classify_outcome(parsed["edge_region"])
    )
    values = [parsed[name].alias(name) for name in fields]
    return lines.withColumn("_parsed", record).select(
        *lines.columns, outcome.alias("outcome"), *values
    )


def _as_integer(value: Column, field: str) -> Column:
    integer_type = LOG_SCHEMA[field].dataType.simpleString()
    variant_type = F.schema_of_variant(value)
    # A cast would clamp the double 2 ** 63 to the maximum long instead of rejecting it.
    is_safe_double = (variant_type == "DOUBLE") & (
        F.try_variant_get(value, "$", "double") < 2.0**63
    )
    is_number = (
        (variant_type == "BIGINT") | variant_type.startswith("DECIMAL") | is_safe_double
    )
    is_integer_string = F.try_variant_get(value, "$", "string").rlike(
        r"^ *[+-]?\d+ *\z"
    )
    return F.when(
        is_number | is_integer_string, F.try_variant_get(value, "$", integer_type)
    )
