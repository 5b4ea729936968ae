"""Parse raw JSON lines and validate them against the two article schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind
from gistmill.functions.json_lines import (
    field,
    json_type,
    variant_type,
    with_json_fields,
)

ACCEPTED_STATUSES = ("text", "sentences")
REJECTED_STATUSES = ("malformed", "bad_type", "no_id", "no_content")

# Allowed types for each field. All fields and array elements are nullable.
FIELD_TYPES = {
    "id": ("VOID", "STRING", "BIGINT"),
    "title": ("VOID", "STRING"),
    "words": ("VOID", "ARRAY<VOID>", "ARRAY<STRING>"),
    "content": (
        "VOID",
        "STRING",
        "ARRAY<VOID>",
        "ARRAY<ARRAY<VOID>>",
        "ARRAY<ARRAY<STRING>>",
    ),
}


def is_blank() -> Column:
    """Return whether ``line`` is null or contains only spaces and tabs."""
    return F.col("line").isNull() | F.col("line").rlike(r"\A[ \t]*\z")


def _long_integer_id() -> Column:
    """Return an integer id as a string, or null. A variant would round ids beyond 64 bits."""
    raw_id = F.coalesce(field("_outline", "id"), F.from_json("line", "id string")["id"])
    return F.nullif(F.regexp_extract(raw_id, r"\A-?[0-9]+\z", 0), F.lit(""))


def _classify_record(fields: Column) -> Column:
    def classify(types: Column) -> Column:
        valid = {
            name: types[name].isin(*allowed) for name, allowed in FIELD_TYPES.items()
        }
        valid_id = valid["id"] | _long_integer_id().isNotNull()
        return (
            F.when(is_blank(), "blank")
            .when(fields.isNull(), "malformed")
            .when(
                ~(valid_id & valid["title"] & valid["words"] & valid["content"]),
                "bad_type",
            )
            .when(types["id"] == "VOID", "no_id")
            .when(types["content"] == "VOID", "no_content")
            .when(types["content"] == "STRING", "text")
            .otherwise("sentences")
        )

    types = [variant_type(field(fields, name)).alias(name) for name in FIELD_TYPES]
    return bind(F.struct(*types), classify)


def _decode_record(fields: Column, status: Column) -> Column:
    def cast_field(name: str, data_type: str, *statuses: str) -> Column:
        return F.when(status.isin(*statuses), field(fields, name).cast(data_type))

    id_overflows = status.isin(*ACCEPTED_STATUSES) & ~variant_type(
        field(fields, "id")
    ).isin(*FIELD_TYPES["id"])
    return F.struct(
        status.alias("status"),
        F.when(id_overflows, _long_integer_id())
        .otherwise(cast_field("id", "string", *ACCEPTED_STATUSES))
        .alias("id"),
        cast_field("title", "string", *ACCEPTED_STATUSES).alias("title"),
        cast_field("content", "string", "text").alias("content"),
        cast_field("words", "array<string>", *ACCEPTED_STATUSES).alias("words"),
        cast_field("content", "array<array<string>>", "sentences").alias(
            "sentence_list"
        ),
    )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Add ``status, id, title, content, words, sentence_list`` to each raw ``line``.

    The status is ``blank``, the first of ``REJECTED_STATUSES`` that applies, or the article's
    format. The other columns are null unless the line is accepted. Invalid lines never raise.
    """
    fields = F.col("_fields")
    record = bind(
        _classify_record(fields), lambda status: _decode_record(fields, status)
    )
    return with_json_fields(lines).select(*lines.columns, F.inline(F.array(record)))


def field_types(lines: DataFrame) -> DataFrame:
    """Count top-level JSON fields by shard and type: ``(shard, field, json_type, n_lines)``."""
    return (
        with_json_fields(lines)
        .select("shard", F.inline_outer("_fields").alias("field", "value"))
        .filter(F.col("field").isNotNull())
        .groupBy("shard", "field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_lines"))
    )
