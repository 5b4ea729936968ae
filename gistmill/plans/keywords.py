"""Queries for vocabularies, TF-IDF keywords and downstream keyword analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.jobs import incremental
from gistmill.jobs import keywords as job
from gistmill.operators import keyword_graph, related, similar
from gistmill.operators import tfidf as weighting
from gistmill.operators import vocabulary as terms
from gistmill.operators.articles import articles_from_documents, nonempty_articles
from gistmill.operators.joins import Lookup
from gistmill.operators.title_keywords import predict_title_terms
from gistmill.plans import inputs
from gistmill.sources.scratch import materialize, scratch_folder
from gistmill.sources.tables import read_table, scan_table

FIRST_SHARD = 0
FIRST_UNSEEN_SHARD = 7


def corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top ten keywords, with IDF fitted on the whole corpus."""
    articles = inputs.read_text_articles(spark, data_dir)
    return weighting.top_keywords(articles, terms.fit_vocabulary(articles))


def first_shard_vocabulary(spark: SparkSession, data_dir: str) -> Lookup:
    """Fit a vocabulary on the first shard only."""
    articles = inputs.read_text_articles(spark, data_dir)
    return terms.fit_vocabulary(articles.filter(F.col("shard") == FIRST_SHARD))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms found in at least four articles, indexed by descending frequency."""
    vocab = terms.fit_vocabulary(inputs.read_text_articles(spark, data_dir))
    return terms.assign_term_ids(vocab).rows.select("term_id", "term", "total", "df")


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    vocab = terms.fit_vocabulary(inputs.read_text_articles(spark, data_dir))
    return vocab.rows.select("term", "df", "idf")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse document-term count matrix."""
    articles = inputs.read_text_articles(spark, data_dir)
    indexed_vocab = terms.assign_term_ids(terms.fit_vocabulary(articles))
    term_frequencies = terms.known_term_frequencies(articles, indexed_vocab)
    return term_frequencies.select("line_id", "term_id", "term", "tf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse TF-IDF matrix."""
    articles = inputs.read_text_articles(spark, data_dir)
    weights = weighting.compute_tfidf(articles, terms.fit_vocabulary(articles))
    return weights.select("line_id", "term", "tfidf")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of the keyword and topic matrices; the latter excludes stop words."""
    term_stats = materialize(
        terms.term_statistics(inputs.read_text_articles(spark, data_dir))
    )
    filtered_stats = inputs.stop_list(spark, data_dir).unlisted(term_stats, "term")
    keyword_size, topic_size = (
        terms.matrix_size(stats).select(F.lit(corpus_name).alias("corpus"), "*")
        for corpus_name, stats in (("keywords", term_stats), ("topics", filtered_stats))
    )
    return keyword_size.union(topic_size)


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword job on the text articles exported as JSON Lines shards."""
    return job.find_keywords(
        spark, inputs.export_json_shards(spark, data_dir, "keyword_articles")
    )


def keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's title and top ten keywords."""
    articles = inputs.read_text_articles(spark, data_dir)
    return weighting.keyword_report(articles, terms.fit_vocabulary(articles))


def shard_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords, treating each shard as a separate corpus."""
    articles = inputs.read_text_articles(spark, data_dir)
    keywords = weighting.top_keywords(
        articles, terms.fit_vocabulary(articles, by=["shard"])
    )
    return keywords.select("shard", "line_id", "rank", "term", "tfidf")


def document_keywords_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from plain-text documents, treating each language as a separate corpus."""
    articles = nonempty_articles(
        articles_from_documents(read_table(spark, data_dir, "documents"))
    )
    keywords = weighting.top_keywords(
        articles, terms.fit_vocabulary(articles, by=["lang"])
    )
    return keywords.select(
        F.col("line_id").alias("doc_id"), "lang", "rank", "term", "tfidf"
    )


def score_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the first shard's vocabulary and reload it to extract keywords from the other shards."""
    vocab_dir = scratch_folder(spark, "vocabulary")
    terms.save_vocabulary(first_shard_vocabulary(spark, data_dir), vocab_dir)
    new_articles = inputs.read_text_articles(spark, data_dir).filter(
        F.col("shard") != FIRST_SHARD
    )
    keywords = weighting.top_keywords(
        new_articles, terms.load_vocabulary(spark, vocab_dir)
    )
    return keywords.select("line_id", "rank", "term", "tfidf")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each shard's tokens covered by the first shard's vocabulary."""
    vocab = first_shard_vocabulary(spark, data_dir)
    return terms.vocabulary_coverage(inputs.read_text_articles(spark, data_dir), vocab)


def update_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vocabulary over three incremental batches, using each article's latest version."""
    state_dir = scratch_folder(spark, "term_counts")
    for batch in inputs.split_into_batches(spark, data_dir, "keyword_articles"):
        incremental.update_term_counts(batch, state_dir)
    return incremental.read_current_vocabulary(spark, state_dir).rows


def approx_tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords using a fixed number of hashed counters instead of an exact term table."""
    return weighting.hashed_keywords(inputs.read_text_articles(spark, data_dir))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each keyword to its top ten articles by TF-IDF."""
    titles = scan_table(spark, data_dir, "keyword_articles")
    return keyword_graph.keyword_index(corpus_keywords(spark, data_dir), titles)


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword pairs that co-occur in at least four articles."""
    return keyword_graph.keyword_pairs(corpus_keywords(spark, data_dir))


def corpus_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's centrality in the keyword co-occurrence graph."""
    return keyword_graph.rank_keywords(corpus_keywords(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's top five matches by keyword overlap, with at least four in common."""
    articles = inputs.read_text_articles(spark, data_dir)
    return related.related_by_keywords(articles, terms.fit_vocabulary(articles))


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five matches per article with a TF-IDF cosine similarity of at least 0.5."""
    articles = inputs.read_text_articles(spark, data_dir)
    return similar.related_by_cosine(articles, terms.fit_vocabulary(articles))


def learn_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a keyword model on the titles in shards below 7 and score the remaining articles."""
    articles = inputs.read_text_articles(spark, data_dir)
    term_stats = inputs.stop_list(spark, data_dir).unlisted(
        terms.term_statistics(articles), "term"
    )
    is_training = F.col("shard") < FIRST_UNSEEN_SHARD
    return predict_title_terms(
        articles, terms.vocabulary_from_statistics(term_stats), is_training
    )
