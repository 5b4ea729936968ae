"""Every query expressible in SQL returns the same columns and rows as its DuckDB reference."""

import pytest

from gistmill.plans import (
    combined,
    combined_sql,
    corpus,
    corpus_sql,
    graphs,
    graphs_sql,
    keywords,
    keywords_sql,
    phrases,
    phrases_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    word_counts,
    word_counts_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_PLAN = {
    corpus.read_shards: corpus_sql.READ_SHARDS,
    corpus.write_jsonl: corpus_sql.WRITE_JSONL,
    corpus.validate_shards: corpus_sql.VALIDATE_SHARDS,
    corpus.reconcile_article_shapes: corpus_sql.RECONCILE_ARTICLE_SHAPES,
    corpus.approx_length_quantiles: corpus_sql.LENGTH_QUANTILES,
    corpus.prepare_documents: corpus_sql.PREPARE_DOCUMENTS,
    corpus.nonempty_articles: corpus_sql.NONEMPTY_ARTICLES,
    corpus.document_index: corpus_sql.DOCUMENT_INDEX,
    corpus.read_stopwords: corpus_sql.READ_STOPWORDS,
    corpus.remove_stopwords: corpus_sql.REMOVE_STOPWORDS,
    corpus.stopword_candidates: corpus_sql.STOPWORD_CANDIDATES,
    corpus.extend_stop_list: corpus_sql.EXTENDED_STOP_LIST,
    word_counts.read_lines: word_counts_sql.READ_LINES,
    word_counts.split_words: word_counts_sql.SPLIT_WORDS,
    word_counts.shard_word_counts: word_counts_sql.SHARD_WORD_COUNTS,
    word_counts.write_word_counts: word_counts_sql.WRITE_WORD_COUNTS,
    word_counts.word_count: word_counts_sql.WORD_COUNT,
    word_counts.merge_word_counts: word_counts_sql.MERGE_WORD_COUNTS,
    keywords.vocabulary: keywords_sql.VOCABULARY,
    keywords.idf: keywords_sql.IDF,
    keywords.term_counts: keywords_sql.TERM_COUNTS,
    keywords.tfidf: keywords_sql.TFIDF,
    keywords.corpus_stats: keywords_sql.CORPUS_STATS,
    keywords.tfidf_keywords: keywords_sql.TFIDF_KEYWORDS,
    keywords.keyword_report: keywords_sql.KEYWORD_REPORT,
    keywords.shard_keywords: keywords_sql.SHARD_KEYWORDS,
    keywords.document_keywords_by_language: keywords_sql.DOCUMENT_KEYWORDS_BY_LANGUAGE,
    keywords.score_new_articles: keywords_sql.SCORE_NEW_ARTICLES,
    keywords.vocabulary_coverage: keywords_sql.VOCABULARY_COVERAGE,
    keywords.update_vocabulary: keywords_sql.UPDATE_VOCABULARY,
    keywords.keyword_index: keywords_sql.KEYWORD_INDEX,
    keywords.keyword_pairs: keywords_sql.KEYWORD_PAIRS,
    keywords.corpus_keyword_rank: keywords_sql.CORPUS_KEYWORD_RANK,
    keywords.related_articles: keywords_sql.RELATED_ARTICLES,
    phrases.rake_candidates: phrases_sql.RAKE_CANDIDATES,
    phrases.rake_phrase_words: phrases_sql.RAKE_PHRASE_WORDS,
    phrases.rake_word_scores: phrases_sql.RAKE_WORD_SCORES,
    phrases.rake_phrase_scores: phrases_sql.RAKE_PHRASE_SCORES,
    phrases.rake_keywords: phrases_sql.RAKE_KEYWORDS,
    phrases.corpus_key_phrases: phrases_sql.CORPUS_KEY_PHRASES,
    graphs.article_sentences: graphs_sql.ARTICLE_SENTENCES,
    graphs.sentence_similarity: graphs_sql.SENTENCE_SIMILARITY,
    graphs.sentence_graph: graphs_sql.SENTENCE_GRAPH,
    graphs.sentence_relations: graphs_sql.SENTENCE_RELATIONS,
    graphs.sentence_transitions: graphs_sql.SENTENCE_TRANSITIONS,
    graphs.edge_threshold_sweep: graphs_sql.EDGE_THRESHOLD_SWEEP,
    graphs.sentence_components: graphs_sql.SENTENCE_COMPONENTS,
    graphs.textrank_keywords: graphs_sql.TEXTRANK_KEYWORDS,
    summaries.textrank_scores: summaries_sql.TEXTRANK_SCORES,
    summaries.top_sentences: summaries_sql.TOP_SENTENCES,
    summaries.attach_titles: summaries_sql.ATTACH_TITLES,
    summaries.kth_distinct_score: summaries_sql.KTH_DISTINCT_SCORE,
    summaries.sentences_above_kth: summaries_sql.SENTENCES_ABOVE_KTH,
    summaries.summarize_articles: summaries_sql.SUMMARIZE_ARTICLES,
    summaries.upsert_summaries: summaries_sql.UPSERT_SUMMARIES,
    summaries.summarize_documents: summaries_sql.SUMMARIZE_DOCUMENTS,
    summaries.summary_within_budget: summaries_sql.SUMMARY_WITHIN_BUDGET,
    summaries.summary_title_recall: summaries_sql.SUMMARY_TITLE_RECALL,
    summaries.title_sentence_match: summaries_sql.TITLE_SENTENCE_MATCH,
    summaries.summary_run_report: summaries_sql.SUMMARY_RUN_REPORT,
    combined.extract_keywords: combined_sql.EXTRACT_KEYWORDS,
    combined.keyword_title_hits: combined_sql.KEYWORD_TITLE_HITS,
    combined.article_digest: combined_sql.ARTICLE_DIGEST,
    combined.summarize_stories: combined_sql.STORY_SUMMARIES,
    streams.stream_word_count: word_counts_sql.WORD_TOTALS,
    streams.stream_vocabulary: streams_sql.UNCUT_VOCABULARY,
    streams.stream_daily_terms: streams_sql.DAILY_TERMS,
    streams.stream_summaries: summaries_sql.SUMMARIZE_ARTICLES,
    streams.stream_key_phrases: streams_sql.TAGGED_WITH_PHRASES,
    streams.stream_keywords: streams_sql.TAGGED_WITH_KEYWORDS,
}

# Together these plans cover every operator, so they also run on the larger sample tables.
END_TO_END_PLANS = [
    word_counts.word_count,
    keywords.tfidf_keywords,
    keywords.related_articles,
    keywords.keyword_pairs,
    phrases.rake_keywords,
    graphs.sentence_components,
    graphs.textrank_keywords,
    summaries.textrank_scores,
    summaries.summarize_articles,
    combined.summarize_stories,
]

# These plans return rows even for empty input, or read back output that may contain no files.
EMPTY_INPUT_PLANS = [
    corpus.document_index,
    word_counts.word_count,
    word_counts.merge_word_counts,
    keywords.corpus_stats,
    keywords.tfidf_keywords,
    keywords.corpus_keyword_rank,
    phrases.rake_keywords,
    graphs.edge_threshold_sweep,
    summaries.summarize_articles,
    combined.summarize_stories,
    streams.stream_vocabulary,
    corpus.extend_stop_list,
    combined.summarize_stories,
]


@pytest.mark.parametrize("query", list(SQL_BY_PLAN))
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_PLAN[query], odd_dir)


@pytest.mark.parametrize("query", END_TO_END_PLANS)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_PLAN[query], sample_dir)


@pytest.mark.parametrize("query", EMPTY_INPUT_PLANS)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_PLAN[query], empty_dir)
