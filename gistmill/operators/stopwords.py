"""Load stop lists and match stop words in token arrays and raw text."""

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.arrays import compact
from gistmill.functions.text import strip_padding
from gistmill.operators.joins import Lookup
from gistmill.operators.vocabulary import article_count, term_statistics
from gistmill.sources.scratch import materialize_with_aggregates

# A stop list within both limits is inlined in the query plan; otherwise it is joined as a table.
MAX_INLINE_WORDS = 5_000
MAX_INLINE_LENGTH = 200
# A word that occurs in at least this fraction of articles is too common to be discriminative.
MIN_SHARE = 0.25

# Word boundaries for matching stop words in text. Java lookbehind uses whole code points only if
# the pattern contains one above U+FFFF, hence the Deseret letter.
_WORD_START = "(?<![\\p{L}\\p{Nd}_\U00010400])"
_WORD_END = r"(?![a-z0-9_-])"
# An entry's first token. It appears verbatim wherever the entry matches, so it works as a join key.
_LEADING_TOKEN = r"(?s)(?:[a-z0-9_]+|[^\x00-\x20])"
_REGEX_METACHAR = r"[\\.^$|?*+()\[\]{}]"
_NO_MATCH = "(?!)"


def normalize_stopwords(lines: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate the ``word`` column, dropping blanks and comments."""
    words = lines.select(F.lower(strip_padding("word")).alias("word"))
    return words.filter(
        (F.col("word") != "") & ~F.col("word").startswith("#")
    ).distinct()


def _escape_regex(text: str) -> str:
    return re.sub(_REGEX_METACHAR, r"\\\g<0>", text)


def _build_alternation(words: Sequence[str]) -> str:
    """Build a longest-first regex alternation that tests each first character only once."""
    sorted_words = sorted(words, key=lambda word: (word[0], -len(word), word))
    branches = [
        f"{_escape_regex(first_char)}(?:{'|'.join(_escape_regex(word[1:]) for word in group)})"
        for first_char, group in itertools.groupby(
            sorted_words, key=lambda word: word[0]
        )
    ]
    return "|".join(branches) or _NO_MATCH


def _with_matched_stopwords(
    articles: DataFrame, join_keys: Column, entries: DataFrame
) -> DataFrame:
    """Add ``_listed``: the ``word`` of each entry whose ``probe`` is in the row's ``join_keys``."""
    article_keys = articles.select(
        "line_id", F.explode(F.array_distinct(join_keys)).alias("probe")
    )
    matches = Lookup.compute(entries, "probe").attach(article_keys)
    article_stopwords = matches.groupBy("line_id").agg(
        F.collect_list("word").alias("_listed")
    )
    joined = articles.join(article_stopwords.hint("merge"), "line_id", "left")
    return joined.withColumn("_listed", F.coalesce("_listed", F.array()))


@dataclass(frozen=True)
class StopList:
    """A normalized stop list. ``words`` is a local copy of ``table`` if small enough to inline."""

    table: DataFrame
    words: tuple[str, ...] | None

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "StopList":
        """Load the ``word`` column of a manually maintained list, one entry per row."""
        table = normalize_stopwords(lines)
        inlinable_word = F.when(F.length("word") <= MAX_INLINE_LENGTH, F.col("word"))
        words = [
            word for (word,) in table.select(inlinable_word).take(MAX_INLINE_WORDS + 1)
        ]
        can_inline = len(words) <= MAX_INLINE_WORDS and None not in words
        return cls(table, tuple(sorted(words)) if can_inline else None)

    @classmethod
    def from_words(cls, spark: SparkSession, words: Sequence[str]) -> "StopList":
        """Create a stop list from the given words."""
        entries = F.lit(list(words)).cast("array<string>")
        return cls.from_lines(spark.range(1).select(F.explode(entries).alias("word")))

    @classmethod
    def read(cls, spark: SparkSession, path: str | None) -> "StopList":
        """Load a text file with one entry per line, or Spark's English list for ``None``."""
        if path is None:
            from pyspark.ml.feature import StopWordsRemover

            return cls.from_words(
                spark, StopWordsRemover.loadDefaultStopWords("english")
            )
        return cls.from_lines(spark.read.text(path).toDF("word"))

    def unlisted(
        self, rows: DataFrame, column: str, spread_by: str | None = None
    ) -> DataFrame:
        """Return the rows whose ``column`` is not a stop word, ignoring case.

        If ``column`` may be skewed, set ``spread_by`` to a column that varies within a hot key.
        """
        lowercased = F.lower(column)
        if self.words is not None:
            return rows.filter(lowercased.isNull() | ~lowercased.isin(*self.words))
        lookup = Lookup.compute(self.table.toDF("_listed"), "_listed")
        filtered = lookup.attach(
            rows.withColumn("_listed", lowercased), "left_anti", spread_by
        )
        return filtered.drop("_listed")

    def among_tokens(
        self, articles: DataFrame, tokens: Column
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Return the articles and a predicate that tests whether a lowercase token is a stop word.

        The predicate must be evaluated against the returned DataFrame.
        """
        if self.words is not None:
            return articles, lambda token: token.isin(*self.words)
        entries = self.table.withColumn("probe", F.col("word"))
        prepared = _with_matched_stopwords(
            articles, F.transform(tokens, F.lower), entries
        )
        return prepared, lambda token: F.array_contains("_listed", token)

    def in_text(
        self, articles: DataFrame, text: Column, cut: str
    ) -> tuple[DataFrame, Column]:
        """Return the articles and a regex column that matches stop words in lowercase ``text``.

        The regex must be evaluated against the returned DataFrame. Entries that contain the
        delimiter character ``cut`` never match.
        """
        if self.words is not None:
            alternation = F.lit(
                _build_alternation([word for word in self.words if cut not in word])
            )
        else:
            entries = self.table.filter(~F.col("word").contains(cut))
            entries = entries.withColumn(
                "probe", F.regexp_extract("word", _LEADING_TOKEN, 0)
            )
            leading_tokens = F.regexp_extract_all(
                text, F.lit(_WORD_START + _LEADING_TOKEN), 0
            )
            articles = _with_matched_stopwords(articles, leading_tokens, entries)
            # Descending order puts each entry before its prefixes, so the longest match wins.
            literals = F.transform(
                F.sort_array("_listed", asc=False),
                lambda word: F.regexp_replace(word, _REGEX_METACHAR, r"\\$0"),
            )
            alternation = F.concat_ws("|", literals, F.lit(_NO_MATCH))
        return articles, F.concat(
            F.lit(f"{_WORD_START}(?:"), alternation, F.lit(f"){_WORD_END}")
        )


def remove_stopwords(articles: DataFrame, stop_list: StopList) -> DataFrame:
    """Remove nulls and stop words (case-insensitive) from ``words``.

    Order, case and duplicates are preserved.
    """
    prepared, is_stopword = stop_list.among_tokens(articles, compact("words"))
    filtered_words = F.filter(
        compact("words"), lambda word: ~is_stopword(F.lower(word))
    )
    return prepared.withColumn("words", filtered_words).select(*articles.columns)


def _word_document_frequencies(articles: DataFrame) -> DataFrame:
    """Return materialized statistics per lowercased word: ``(word, df, total, article_share)``."""
    lowercased = articles.select(F.transform("words", F.lower).alias("words"))
    term_stats, (n_articles,) = materialize_with_aggregates(
        term_statistics(lowercased), article_count()
    )
    article_share = F.try_divide("df", F.lit(n_articles)).alias("article_share")
    words = term_stats.filter(F.col("term").isNotNull())
    return words.select(F.col("term").alias("word"), "df", "total", article_share)


def find_stopword_candidates(
    articles: DataFrame, stop_list: StopList, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find lowercased words not in the stop list that occur in at least ``min_share`` of articles."""
    frequent_words = _word_document_frequencies(articles).filter(
        F.col("article_share") >= min_share
    )
    return stop_list.unlisted(frequent_words, "word")


def extended_list(
    articles: DataFrame, stop_list: StopList, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extend a stop list with the ``find_stopword_candidates`` results that are valid file entries.

    Returns ``(word, source, df)``, where ``source`` is ``given`` or ``corpus`` and ``df`` is the
    number of articles that contain the word.
    """
    word = F.col("word")
    frequencies = _word_document_frequencies(articles)
    frequent_words = frequencies.filter(F.col("article_share") >= min_share)
    candidates = normalize_stopwords(
        frequent_words.filter((word == strip_padding(word)) & ~word.rlike(r"[\r\n]"))
    )
    new_words = stop_list.unlisted(candidates, "word").withColumn(
        "source", F.lit("corpus")
    )
    lookup = Lookup.compute(
        stop_list.table.withColumn("source", F.lit("given")).union(new_words), "word"
    )
    matched_frequencies = lookup.attach(
        frequencies.select("word", "df"), "left_semi", spread_by=None
    )
    return lookup.rows.join(matched_frequencies, "word", "left").fillna(0, ["df"])
