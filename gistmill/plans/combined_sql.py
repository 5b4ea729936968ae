"""SQL equivalents of the combined queries."""

from gistmill.plans.inputs_sql import latest_per_id, build_query, tokenize
from gistmill.plans.keywords_sql import TFIDF_CTES
from gistmill.plans.phrases_sql import PHRASE_RANKING
from gistmill.plans.summaries_sql import SUMMARIES

_BOTH_METHODS = f"""{TFIDF_CTES}, {PHRASE_RANKING},
both_methods AS (
    SELECT 'tfidf' AS method, line_id, rank, term AS keyword, tfidf AS score FROM keywords
    UNION ALL SELECT 'rake', * FROM ranked_phrases WHERE rank <= 10
)"""

EXTRACT_KEYWORDS = build_query("FROM both_methods", _BOTH_METHODS)

KEYWORD_TITLE_HITS = build_query(
    f"""
SELECT shard, method, count(DISTINCT line_id) AS n_articles, count(*) AS n_keywords,
       count(*) FILTER (hit) AS n_hits, count(DISTINCT line_id) FILTER (hit) AS n_hit_articles,
       n_hits / n_keywords AS hit_rate
FROM (
    SELECT shard, method, line_id, {tokenize("title")} AS wanted, {tokenize("keyword")} AS offered,
           len(offered) > 0 AND list_has_all(wanted, offered) AS hit
    FROM both_methods JOIN keyword_articles USING (line_id)
) WHERE len(wanted) > 0 GROUP BY shard, method""",
    _BOTH_METHODS,
)

ARTICLE_DIGEST = build_query(
    f"""
SELECT id, k.title,
       (SELECT coalesce(list(term ORDER BY rank), []) FROM keywords WHERE line_id = k.line_id)
           AS keywords,
       (SELECT coalesce(list(phrase ORDER BY rank), []) FROM ranked_phrases
        WHERE line_id = k.line_id AND rank <= 10) AS phrases,
       sentence_list
FROM {latest_per_id("keyword_articles")} k LEFT JOIN {latest_per_id("summaries")} USING (id)""",
    TFIDF_CTES,
    PHRASE_RANKING,
    SUMMARIES,
)

STORY_SUMMARIES = build_query(
    """
SELECT story_id, (SELECT count(*) FROM members WHERE story_id = s.story_id) AS n_ids,
       story_terms AS keywords,
       (SELECT coalesce(list(sentence ORDER BY n_hits DESC, id, place)[:10], []) FROM told
        WHERE story_id = s.story_id) AS sentence_list
FROM stories s""",
    TFIDF_CTES,
    SUMMARIES,
    f"""
tags AS (SELECT id, term FROM {latest_per_id("keyword_articles")} JOIN keywords USING (line_id)),
ties AS (
    SELECT a.id, b.id AS other FROM tags a JOIN tags b ON a.term = b.term AND a.id <> b.id
    GROUP BY ALL HAVING count(*) >= 5
),
reached AS (
    SELECT id, id AS other FROM ties
    UNION SELECT r.id, t.other FROM reached r JOIN ties t ON r.other = t.id
),
members AS (SELECT id, min(other) AS story_id FROM reached GROUP BY id),
stories AS (
    SELECT story_id, list(term ORDER BY n DESC, term)[:10] AS story_terms
    FROM (SELECT story_id, term, count(*) AS n FROM members JOIN tags USING (id) GROUP BY ALL)
    GROUP BY story_id
),
told AS (
    SELECT story_id, id, place, sentence, len(list_intersect(sentence, story_terms)) AS n_hits
    FROM (
        SELECT id, unnest(sentence_list) AS sentence, unnest(range(len(sentence_list))) AS place
        FROM {latest_per_id("summaries")}
    ) JOIN members USING (id) JOIN stories USING (story_id)
    WHERE len(sentence) > 0
    QUALIFY row_number() OVER (PARTITION BY story_id, sentence ORDER BY id, place) = 1
)""",
)
