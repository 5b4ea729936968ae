"""Strict parsing of JSON lines whose fields may have any type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind
from gistmill.functions.json_outline import parse_outline

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _deduplicate_fields(entries: Column) -> Column:
    keys, n = entries["key"], F.size(entries)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, n), entry.key)

    return F.when(F.size(F.array_distinct(keys)) == n, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _parse_fields(line: Column | str) -> Column:
    """Parse a line into ``(key, value variant)`` entries; null unless exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    line is parsed as the middle element of an array, between two sentinel objects. The sentinels
    are keyed by the line's own hash, so the line cannot spoof them.
    """
    sentinel_key = F.xxhash64(line).cast("string")
    sentinel = F.concat(F.lit('{"'), sentinel_key, F.lit('":0}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
    )
    parsed = F.from_json(
        wrapped, "items array<map<string, variant>>, error string", _STRICT_JSON_OPTIONS
    )

    def extract_entries(result: Column) -> Column:
        items = result["items"]
        has_start, has_end = (
            F.map_contains_key(F.get(items, i), sentinel_key) for i in (0, 2)
        )
        is_valid = result["error"].isNull() & (F.size(items) == 3) & has_start & has_end
        return F.when(is_valid, bind(F.map_entries(items[1]), _deduplicate_fields))

    return bind(parsed, extract_entries)


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into a ``_fields`` array of ``(key, value variant)`` entries.

    ``_fields`` is null unless the line is exactly one JSON object. For duplicate keys, the last
    value is kept. Spark's parser rejects some valid JSON, so the few rejected lines that look like
    an object go through a fallback parser, whose result is added as ``_outline``.
    """

    def to_variant_entry(entry: Column) -> Column:
        placeholder_number = F.parse_json(F.lit("0.5"))
        value = F.coalesce(F.try_parse_json(entry.value), placeholder_number)
        return F.struct(entry.key.alias("key"), value.alias("value"))

    needs_fallback = F.col("_fields").isNull() & F.col("line").rlike(
        r"(?s)\A\s*+\{.*\}\s*+\z"
    )
    return (
        lines.withColumn("_fields", _parse_fields("line"))
        .withColumn("_outline", parse_outline(F.when(needs_fallback, F.col("line"))))
        .withColumn(
            "_fields", F.coalesce("_fields", F.transform("_outline", to_variant_entry))
        )
    )


def field(fields: Column | str, name: str) -> Column:
    """Return a field's value from the ``with_json_fields`` entries, or null if it is missing."""
    return F.get(F.filter(fields, lambda entry: entry.key == name), 0).value


def variant_type(value: Column | str) -> Column:
    """Return the SQL type of a variant. Both a missing value and a JSON null are ``VOID``."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, or ``nested_array`` for an array containing an array."""

    def is_array(element: Column) -> Column:
        return variant_type(element).startswith("ARRAY")

    return bind(
        variant_type(value),
        lambda sql_type: F.when(sql_type == "VOID", "null")
        .when(sql_type.isin("BOOLEAN", "STRING"), F.lower(sql_type))
        .when(sql_type.startswith("OBJECT"), "object")
        .when(~sql_type.startswith("ARRAY"), "number")
        .when(F.exists(value.cast("array<variant>"), is_array), "nested_array")
        .otherwise("array"),
    )
