"""Fallback parser for JSON objects with duplicate nested keys, deep nesting or huge numbers."""

import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Three levels: the top-level object, its sentence array, and each sentence's token array.
MAX_OUTLINE_DEPTH = 3

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)
_ENTRIES_TYPE = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))


@dataclass
class _NumberLiteral:
    literal: str


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is no JSON")


def _loads(text: str):
    return json.loads(
        text,
        parse_int=_NumberLiteral,
        parse_float=_NumberLiteral,
        parse_constant=_reject_constant,
    )


def _prune_nested(line: str) -> str:
    """Replace nested objects and overly deep arrays with empty ones after validating them."""
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > (MAX_OUTLINE_DEPTH if token == "]" else 1):
                _loads(container)
                container = container[0] + token
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("a bracket stays open")
    return "".join(stack[0])


def _parse_entries(line: bytes | None) -> list[tuple] | None:
    def serialize(value) -> str:
        is_number = isinstance(value, _NumberLiteral)
        return value.literal if is_number else json.dumps(value, default=lambda _: 0)

    try:
        record = line and _loads(_prune_nested(line.decode(errors="replace")))
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    return [
        (key.encode(errors="replace"), serialize(value))
        for key, value in record.items()
    ]


def _parse_outline_batch(lines: pa.Array) -> pa.Array:
    return pa.array(map(_parse_entries, lines.to_pylist()), _ENTRIES_TYPE)


def parse_outline(line: Column) -> Column:
    """Parse a line into ``(key, value)`` entries; null unless it is exactly one JSON object.

    Values are serialized as JSON and keep their type. Details that articles don't need are dropped:
    the contents of objects and of arrays deeper than ``MAX_OUTLINE_DEPTH``, and the values of
    numbers in arrays, which become 0.
    """
    return F.arrow_udf(
        _parse_outline_batch, "array<struct<key: string, value: string>>"
    )(line.cast("binary"))
