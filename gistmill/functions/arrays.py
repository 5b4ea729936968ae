"""Column expressions over an article's token arrays."""

import itertools
import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a column into the lambdas that use it, which would re-evaluate it for every
    array element and make the cost quadratic in article length.
    """
    return F.transform(F.array(value), func)[0]


def compact(items: Column | str) -> Column:
    """Remove null elements from an array. A null array becomes empty."""
    return F.coalesce(F.array_compact(items), F.array())


def compact_sentences(sentences: Column | str) -> Column:
    """Remove null tokens from sentences. Null sentences become empty and keep their position."""
    return F.coalesce(F.transform(sentences, compact), F.array())


def array_indices(items: Column | str) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(items, lambda _, index: index)


def elements_at(items: str, indices: Column | str) -> Column:
    """Return the elements of the array column ``items`` at the given ``indices``."""
    return F.transform(indices, lambda index: F.col(items)[index])


def token_count(sentences: Column | str) -> Column:
    """Count the tokens in an array of compacted sentences."""
    return F.aggregate(
        sentences, F.lit(0), lambda total, tokens: total + F.size(tokens)
    )


def tally(items: Column | str) -> Column:
    """Count occurrences of each non-null element, returning sorted ``(item, n)`` structs.

    Run-length encoding the sorted array avoids the shuffle needed to group exploded tokens.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        def to_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    sorted_items[end].alias("item"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)))
                    .cast("long")
                    .alias("n"),
                ),
            )

        run_ends = F.filter(
            array_indices(sorted_items),
            lambda i: ~sorted_items[i].eqNullSafe(F.get(sorted_items, i + 1)),
        )
        return bind(run_ends, to_counts)

    return bind(F.sort_array(compact(items)), run_length_encode)


def ordered_pairs(items: Column) -> Column:
    """Pair each element of a small array with every later one, as ``(first, second)`` structs."""

    def pair_with_rest(first: Column, index: Column) -> Column:
        rest = F.slice(items, index + 2, F.size(items))
        return F.transform(
            rest, lambda item: F.struct(first.alias("first"), item.alias("second"))
        )

    return F.flatten(F.transform(items, pair_with_rest))


def subsets(items: Column, min_size: int) -> Column:
    """Return all subsets of a small array that have at least ``min_size`` elements."""
    masks = F.sequence(F.lit(0), F.pow(2, F.size(items)).cast("int") - 1)
    masks = F.filter(masks, lambda mask: F.bit_count(mask) >= min_size)
    return F.transform(
        masks, lambda mask: F.filter(items, lambda _, i: F.getbit(mask, i) == 1)
    )


def subsets_of_size(items: Column, size: int, max_items: int) -> Column:
    """Return all combinations of ``size`` elements from an array.

    ``size`` must be at least 1, and the array must have at most ``max_items`` elements.
    """
    combinations = json.dumps(list(itertools.combinations(range(max_items), size)))
    combinations = F.from_json(F.lit(combinations), "array<array<int>>")
    in_bounds = F.filter(
        combinations, lambda indices: indices[size - 1] < F.size(items)
    )
    return F.transform(
        in_bounds, lambda indices: F.transform(indices, lambda index: items[index])
    )
