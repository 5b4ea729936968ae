import itertools
import re
from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from gistmill.functions.arrays import (
    compact_sentences,
    ordered_pairs,
    subsets,
    subsets_of_size,
    tally,
)
from gistmill.functions.dates import utc_day
from gistmill.functions.text import first_line, split_sentences, strip_padding, tokenize
from tests.frames import make_df


def apply(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_tally_counts_each_non_null_element(spark):
    arrays = [
        None,
        [],
        [None],
        ["b", "", "a", None, "b", "B"],
        [str(i % 7) for i in range(50_000)],
    ]
    expected = [
        sorted(Counter(w for w in words or [] if w is not None).items())
        for words in arrays
    ]
    assert apply(spark, tally, "array<string>", arrays) == expected


def test_null_sentences_keep_their_position(spark):
    bodies = [None, [None, ["a", None], []]]
    assert apply(spark, compact_sentences, "array<array<string>>", bodies) == [
        [],
        [[], ["a"], []],
    ]


def test_pairs_and_subsets(spark):
    arrays = [[], [1], [4, 3, 2, 1]]
    expected_pairs = [list(itertools.combinations(items, 2)) for items in arrays]
    assert apply(spark, ordered_pairs, "array<int>", arrays) == expected_pairs
    actual = apply(
        spark, lambda items: subsets_of_size(items, 2, 5), "array<int>", arrays
    )
    assert [sorted(map(tuple, row)) for row in actual] == [
        sorted(row) for row in expected_pairs
    ]
    actual = apply(spark, lambda items: subsets(items, 3), "array<int>", arrays)
    assert [sorted(map(len, row)) for row in actual] == [[], [], [3, 3, 3, 3, 4]]


def test_tokenize_extracts_alphanumeric_tokens(spark):
    texts = [None, "?!", "Don't re-USE météo_2 ½"]
    expected = [[], [], ["don", "t", "re", "use", "météo", "2", "½"]]
    assert apply(spark, tokenize, "string", texts) == expected


def test_split_sentences_preserves_sentence_text(spark):
    texts = ["".join(chars) for chars in itertools.product("A.! \n", repeat=5)]
    expected = [
        [p for p in re.split(r"[.!?]+\s+|\n+", text) if "A" in p] for text in texts
    ]
    assert apply(spark, split_sentences, "string", texts) == expected


def test_split_sentences_handles_repeated_periods_in_linear_time(spark):
    text = "a" + "." * 500_000 + "b"
    assert apply(spark, split_sentences, "string", [text]) == [[text]]


def test_first_line_counts_code_points(spark):
    texts = [None, "\nb", "🌿🌿🌿", "a\r\nb"]
    assert apply(spark, lambda t: first_line(t, 2), "string", texts) == [
        None,
        "",
        "🌿🌿",
        "a\r",
    ]


def test_strip_padding_trims_control_characters_but_not_non_breaking_spaces(spark):
    texts = ["\x00\t a b\r\n", "\xa0a", " "]
    assert apply(spark, strip_padding, "string", texts) == ["a b", "\xa0a", ""]


def test_utc_day_returns_utc_date(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert apply(spark, utc_day, "timestamp", timestamps) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
