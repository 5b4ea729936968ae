"""Keywords, key phrases and the summary of each article's latest version, in one record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.articles import (
    latest_versions,
    nonempty_articles,
    with_sentence_list,
)
from gistmill.operators.rake import TASK_TEXT_BYTES, key_phrases
from gistmill.operators.stopwords import StopList
from gistmill.operators.summaries import summarize
from gistmill.operators.textrank import score_sentences
from gistmill.operators.tfidf import top_keywords, with_ranked_list
from gistmill.operators.vocabulary import fit_vocabulary
from gistmill.session import partitions_for_load
from gistmill.sources.scratch import materialize_with_aggregates


def article_digest(
    text_articles: DataFrame, sentence_articles: DataFrame, stop_list: StopList
) -> DataFrame:
    """Return ``(id, title, keywords, phrases, sentence_list)`` for each id in ``text_articles``.

    Term weights are fitted on all versions, but only the latest are analysed. The summary is null
    for ids missing from ``sentence_articles``.
    """
    vocabulary = fit_vocabulary(nonempty_articles(text_articles))
    content_size = F.coalesce(F.sum(F.octet_length("content")), F.lit(0))
    texts, (n_bytes,) = materialize_with_aggregates(
        latest_versions(text_articles), content_size
    )
    nonempty_texts = nonempty_articles(texts)
    n_tasks = partitions_for_load(texts.sparkSession, n_bytes, TASK_TEXT_BYTES)
    phrases = key_phrases(nonempty_texts, stop_list, n_tasks=n_tasks)
    digest = texts.select("line_id", "id", "title")
    digest = with_ranked_list(
        digest, top_keywords(nonempty_texts, vocabulary), "term", "keywords"
    )
    digest = with_ranked_list(digest, phrases, "phrase", "phrases")

    latest = latest_versions(sentence_articles).select("line_id", "id", "content")
    summaries = summarize(score_sentences(with_sentence_list(latest)))
    return digest.drop("line_id").join(
        summaries.drop("line_id").hint("merge"), "id", "left"
    )
