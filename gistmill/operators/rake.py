"""Extract key phrases with Rapid Automatic Keyword Extraction (RAKE; Rose et al., 2010).

Text is split into phrases at punctuation and stop words. A word's score is the mean length of the
phrases containing it, and a phrase's score is the sum of its word scores. All statistics are per
article, so the text is shuffled once by article and later aggregations and windows need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.text import strip_padding
from gistmill.operators.articles import repartition_by_article
from gistmill.operators.ranking import top_k_per_group, rounded
from gistmill.operators.stopwords import StopList

N_PHRASES = 10
# Bytes of text per task, sized so that its phrases and words can be grouped and sorted in memory.
TASK_TEXT_BYTES = 2**23

# Patterns for phrase-ending punctuation and for the characters allowed in a word.
PHRASE_DELIMITER = r"""[.!?,;:\t\\"()'’–]|\s-\s"""
WORD_CHARACTERS = "[a-z0-9_+/-]"

# Replaces every delimiter. It is a delimiter itself, so it can't collide with other text.
_SPLIT_MARKER = "\t"


def candidate_phrases(
    articles: DataFrame, stop_list: StopList, keep: Sequence[str] = ()
) -> DataFrame:
    """Split ``content`` into phrases in reading order: ``(line_id, *keep, phrase_pos, phrase)``."""
    text = F.lower(F.regexp_replace("content", PHRASE_DELIMITER, _SPLIT_MARKER))
    prepared, stopword_pattern = stop_list.in_text(articles, text, _SPLIT_MARKER)
    segments = F.transform(
        F.split(text, F.concat(F.lit(f"{_SPLIT_MARKER}|"), stopword_pattern)),
        strip_padding,
    )
    phrases = F.posexplode(F.array_remove(segments, "")).alias("phrase_pos", "phrase")
    return prepared.select("line_id", *keep, phrases)


def _words(word_characters: str) -> Column:
    """Tokenize ``phrase`` into runs of word characters, skipping digit-only tokens."""
    word_pattern = (
        f"(?<!{word_characters})(?![0-9]++(?!{word_characters})){word_characters}+"
    )
    return F.regexp_extract_all("phrase", F.lit(word_pattern), 0)


def phrase_words(
    candidates: DataFrame, word_characters: str = WORD_CHARACTERS
) -> DataFrame:
    """Explode candidates into words: ``(line_id, phrase_pos, word_pos, word, phrase_len)``."""
    tokenized = candidates.withColumn("words", _words(word_characters))
    return tokenized.withColumn("phrase_len", F.size("words")).select(
        "line_id",
        "phrase_pos",
        F.posexplode("words").alias("word_pos", "word"),
        "phrase_len",
    )


def word_scores(
    articles: DataFrame, stop_list: StopList, word_characters: str = WORD_CHARACTERS
) -> DataFrame:
    """Score each article's distinct words: ``(line_id, word, freq, degree, score)``."""
    words = phrase_words(
        candidate_phrases(repartition_by_article(articles), stop_list), word_characters
    )
    return (
        words.groupBy("line_id", "word")
        .agg(F.count("*").alias("freq"), F.sum("phrase_len").alias("degree"))
        .withColumn("score", F.col("degree") / F.col("freq"))
    )


def phrase_scores(
    articles: DataFrame,
    stop_list: StopList,
    keep: Sequence[str] = (),
    word_characters: str = WORD_CHARACTERS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Score each article's distinct phrases: ``(line_id, *keep, phrase, score)``.

    A phrase with no words scores 0.
    """
    distinct_phrases = (
        candidate_phrases(repartition_by_article(articles, n_tasks), stop_list, keep)
        .groupBy("line_id", *keep, "phrase")
        .agg(F.min("phrase_pos").alias("phrase_pos"), F.count("*").alias("repeats"))
        .withColumn("words", _words(word_characters))
        .withColumn("phrase_len", F.size("words"))
    )
    # Keep the phrase text only on its first word's row, so data size stays linear in phrase length.
    words = (
        distinct_phrases.select(
            "*", F.posexplode_outer("words").alias("word_pos", "word")
        )
        .withColumn(
            "phrase", F.when(F.coalesce("word_pos", F.lit(0)) == 0, F.col("phrase"))
        )
        .drop("words")
    )
    word_window = Window.partitionBy("line_id", "word")
    degree = F.sum(F.col("repeats") * F.col("phrase_len")).over(word_window)
    return (
        words.withColumn("score", degree / F.sum("repeats").over(word_window))
        .groupBy("line_id", "phrase_pos", *keep)
        .agg(F.max("phrase").alias("phrase"), F.sum("score").alias("score"))
        .drop("phrase_pos")
    )


def key_phrases(
    articles: DataFrame,
    stop_list: StopList,
    k: int | None = N_PHRASES,
    keep: Sequence[str] = (),
    word_characters: str = WORD_CHARACTERS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return each article's top ``k`` phrases (all for ``None``) with their ``rank``.

    Ties are broken by phrase. Articles are distributed over ``n_tasks`` partitions, which defaults
    to the session's shuffle partition count.
    """
    scores = phrase_scores(articles, stop_list, keep, word_characters, n_tasks)
    ranked = top_k_per_group(
        scores, ["line_id"], [rounded("score").desc(), "phrase"], k
    )
    return ranked.select("line_id", *keep, "rank", "phrase", "score")


def phrase_glossary(
    articles: DataFrame, stop_list: StopList, k: int = N_PHRASES, min_articles: int = 2
) -> DataFrame:
    """Compute statistics for phrases in the top ``k`` of at least ``min_articles`` articles.

    ``key_share`` is the fraction of the articles containing a phrase that rank it in the top ``k``.
    """
    return (
        key_phrases(articles, stop_list, k=None)
        .groupBy("phrase")
        .agg(
            F.count_if(F.col("rank") <= k).alias("n_key"),
            F.count("*").alias("n_articles"),
            F.avg((F.col("rank") <= k).cast("int")).alias("key_share"),
            F.avg("score").alias("mean_score"),
        )
        .filter(F.col("n_key") >= min_articles)
    )
