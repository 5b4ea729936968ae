"""Tokenizers and other expressions over plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}]+"
SENTENCE_BREAK = r"(?<![.!?])[.!?]++\s+|\n+"
# ASCII control characters 0x00-0x1F and the space character.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters and numbers. Null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0), F.array())


def split_sentences(text: Column | str) -> Column:
    """Split on sentence endings and newlines, returning the raw segments that contain a token."""
    sentences = F.filter(
        F.split(text, SENTENCE_BREAK), lambda segment: segment.rlike(TOKEN)
    )
    return F.coalesce(sentences, F.array())


def first_line(text: Column | str, max_length: int) -> Column:
    """Return the text before the first line feed, truncated to ``max_length`` code points."""
    return F.substring(F.substring_index(text, "\n", 1), 1, max_length)


def strip_padding(text: Column | str) -> Column:
    """Trim spaces, tabs, line breaks and other control characters; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def join_tokens(tokens: Column) -> Column:
    """Join ``tokenize`` output into a space-delimited string, far more compact than the array."""
    return F.array_join(tokens, " ")


def split_tokens(joined: Column) -> Column:
    """Invert ``join_tokens``. Assumes tokens are non-empty and contain no spaces."""
    return F.array_remove(F.split(joined, " "), "")
