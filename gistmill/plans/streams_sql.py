"""SQL equivalents of the streaming jobs' final output.

The streaming word count and summary jobs produce the same final rows as their batch queries.
"""

from gistmill.plans.inputs_sql import STOP_LIST, TEXT_ARTICLES, build_query
from gistmill.plans.keywords_sql import FIRST_SHARD_TFIDF_CTES, build_tfidf_ctes
from gistmill.plans.phrases_sql import PHRASE_RANKING

UNCUT_VOCABULARY = build_query(
    "SELECT term, total, df, idf FROM vocabulary", build_tfidf_ctes(cut=False)
)

DAILY_TERMS = build_query(
    """
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n_ids DESC, term)::INT AS rank, term, n_ids
FROM (
    SELECT day, term, count(DISTINCT id) AS n_ids FROM (
        SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, id, lower(unnest(words)) AS term
        FROM text_articles WHERE id IS NOT NULL AND fetched_at IS NOT NULL
    ) WHERE term IS NOT NULL AND term NOT IN (FROM stop_list) GROUP BY ALL
) QUALIFY rank <= 20""",
    TEXT_ARTICLES,
    STOP_LIST,
)

TAGGED_WITH_PHRASES = build_query(
    """
SELECT line_id, id, rank, phrase, score FROM ranked_phrases JOIN keyword_articles USING (line_id)
WHERE rank <= 10""",
    PHRASE_RANKING,
)

TAGGED_WITH_KEYWORDS = build_query(
    """
SELECT line_id, id, coalesce(list(term ORDER BY rank) FILTER (term IS NOT NULL), []) AS keywords
FROM articles LEFT JOIN keywords USING (line_id) GROUP BY ALL""",
    FIRST_SHARD_TFIDF_CTES,
)
