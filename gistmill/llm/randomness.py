"""A suite of randomness tests for short strings, implemented with Spark's built-in functions.

Each test gives a chi-squared statistic against the hypothesis that the string's symbols are drawn
independently and uniformly from the alphabet of its encoding.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


class Encoding(NamedTuple):
    """An encoding's alphabet and the regex used to detect it."""

    name: str
    pattern: str
    alphabet: str


# Most specific first. Single-case strings with no digits are treated as words, not base 32 or 36.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", string.digits + "abcdef"),
    Encoding("hex", "[0-9A-F]+", string.digits + "ABCDEF"),
    Encoding("base32", "[A-Z]*[2-7][A-Z2-7]*", string.ascii_uppercase + "234567"),
    Encoding("base36", "[A-Z]*[0-9][A-Z0-9]*", string.digits + string.ascii_uppercase),
    Encoding("base36", "[a-z]*[0-9][a-z0-9]*", string.digits + string.ascii_lowercase),
    Encoding("base62", "[A-Za-z0-9]+", _BASE62),
    Encoding("base64", "[A-Za-z0-9+/]+", _BASE62 + "+/"),
    Encoding("base64url", "[A-Za-z0-9_-]+", _BASE62 + "-_"),
)
# Per-symbol counts are too sparse in a short string, so character classes are tested as well.
CHAR_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "+/-_",
)


def infer_encoding(token: Column) -> Column:
    """Return ``(name, alphabet, shares)`` for the first matching encoding, or null if none matches.

    ``shares`` holds the fraction of the alphabet in each of the ``CHAR_CLASSES``.
    """

    def to_struct(encoding: Encoding) -> Column:
        symbols = set(encoding.alphabet)
        shares = [
            len(symbols.intersection(chars)) / len(symbols) for chars in CHAR_CLASSES
        ]
        fields = {
            "name": encoding.name,
            "alphabet": encoding.alphabet,
            "shares": shares,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    return F.coalesce(
        *(F.when(token.rlike(f"^{enc.pattern}$"), to_struct(enc)) for enc in ENCODINGS)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared(counts: Column, expected: Column) -> Column:
    terms = F.zip_with(
        counts, expected, lambda n, mean: F.try_divide((n - mean) ** 2, mean)
    )
    return _array_sum(F.array_compact(terms))


def char_class_uniformity(token: Column, encoding: Column) -> Column:
    """Compute chi-squared over the alphabet's k character classes (k - 1 degrees of freedom)."""
    length = F.length(token)
    counts = F.array(
        *(length - F.length(F.translate(token, chars, "")) for chars in CHAR_CLASSES)
    )
    return _chi_squared(
        counts, F.transform(encoding["shares"], lambda share: share * length)
    )


def symbol_uniformity(token: Column, encoding: Column) -> Column:
    """Compute chi-squared over individual symbols, as a z-score (Wilson-Hilferty transform)."""
    length = F.octet_length(token)
    size = F.length(encoding["alphabet"])
    symbols = F.split(encoding["alphabet"], "")
    counts = F.transform(
        symbols, lambda symbol: length - F.octet_length(F.replace(token, symbol))
    )
    statistic = _chi_squared(counts, F.array_repeat(length / size, size))
    variance = 2 / (9 * (size - 1))
    return (F.cbrt(statistic / (size - 1)) - 1 + variance) / F.sqrt(variance)


def centred_values(token: Column, encoding: Column) -> Column:
    """Return each symbol's alphabet index, scaled to mean 0 and variance 1 for random symbols."""
    alphabet = encoding["alphabet"]
    size = F.length(alphabet)
    return F.transform(
        F.split(token, ""),
        lambda symbol: (F.position(symbol, alphabet) - (size + 1) / 2)
        / F.sqrt((size**2 - 1) / 12),
    )


def _neighbour_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )


def runs_score(values: Column) -> Column:
    """Return the runs test z-score, counting runs within either half of the alphabet."""
    changes = F.transform(
        _neighbour_products(values), lambda product: -F.signum(product)
    )
    return _array_sum(changes) / F.sqrt(F.size(values) - 1)


def serial_score(values: Column) -> Column:
    """Return the serial correlation of adjacent symbols as a z-score."""
    return _array_sum(_neighbour_products(values)) / F.sqrt(F.size(values) - 1)


def normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.3% (Börjesson and Sundberg)."""

    def approximate_cdf(z: Column) -> Column:
        density = F.exp(-(z**2) / 2) / math.sqrt(2 * math.pi)
        tail = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z**2 + 5.51))
        return F.when(z < 0, tail).otherwise(1 - tail)

    return bind(score, approximate_cdf)


def ordinary_p_value(token: Column, encoding: Column, min_effect: float) -> Column:
    """Return the probability that ordinary text of the token's length looks at least as random.

    The tests have low power on short strings, so the null hypothesis is reversed: the token is
    assumed to be ordinary text. The sum of the statistics grows by at least ``min_effect`` per
    symbol for words, names and paths, and does not grow for random symbols. The square root of that
    noncentral chi-squared sum is approximately normal. The token must have at least two symbols.
    """

    def compute_independence_statistic(values: Column) -> Column:
        return runs_score(values) ** 2 + serial_score(values) ** 2

    statistic = (
        char_class_uniformity(token, encoding)
        + symbol_uniformity(token, encoding) ** 2
        + bind(centred_values(token, encoding), compute_independence_statistic)
    )
    dof = F.size(F.array_remove(encoding["shares"], 0.0)) - 1 + 3
    return normal_cdf(
        F.sqrt(statistic) - F.sqrt(min_effect * F.length(token) + dof - 1)
    )


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg, or null if there is none."""

    def find_cutoff(sorted_p: Column) -> Column:
        return F.array_max(
            F.filter(sorted_p, lambda p, i: p * F.size(sorted_p) <= fdr * (i + 1))
        )

    return bind(F.array_sort(p_values), find_cutoff)
