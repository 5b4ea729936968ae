"""SQL equivalents of the summary query plans."""

from gistmill.plans.graphs_sql import SENTENCE_LINKS, build_walk_ctes
from gistmill.plans.inputs_sql import (
    SENTENCE_LISTS,
    latest_per_id,
    sentences,
    build_query,
    tokenize,
)

_RANKING = f"""{SENTENCE_LINKS},
{build_walk_ctes("SELECT line_id, pos FROM sentences", base="0.15 * previous")},
ranked AS MATERIALIZED (
    SELECT s.*, score, rounds, rank() OVER falling::INT AS rank, dense_rank() OVER falling AS level
    FROM sentences s JOIN scores ON s.line_id = scores.line_id AND pos = node
    WINDOW falling AS (PARTITION BY s.line_id ORDER BY score::FLOAT DESC)
)"""

SUMMARIES = f"""{SENTENCE_LISTS}, {_RANKING},
summaries AS (
    SELECT a.* EXCLUDE sentence_list, coalesce(kept, []) AS sentence_list
    FROM sentence_lists a LEFT JOIN (
        SELECT line_id, list(tokens ORDER BY pos) AS kept FROM ranked WHERE rank <= 10 GROUP BY ALL
    ) USING (line_id)
)"""

TEXTRANK_SCORES = build_query(
    "SELECT line_id, pos, score, rounds FROM ranked", SUMMARIES
)

TOP_SENTENCES = build_query(
    "SELECT line_id, pos, rank, tokens, score FROM ranked WHERE rank <= 10", SUMMARIES
)

ATTACH_TITLES = build_query(
    """
SELECT line_id, id, title, pos, tokens FROM ranked JOIN sentence_lists USING (line_id)
WHERE rank = 1 AND id IS NOT NULL""",
    SUMMARIES,
)

KTH_DISTINCT_SCORE = build_query(
    """
SELECT line_id, max(score)::FLOAT AS max_score,
       (max(score) FILTER (level = 10))::FLOAT AS kth_score, max(level) AS n_distinct
FROM ranked GROUP BY line_id HAVING n_distinct >= 10""",
    SUMMARIES,
)

SENTENCES_ABOVE_KTH = build_query(
    """
SELECT line_id, pos, title, tokens, score FROM ranked JOIN sentence_lists USING (line_id)
QUALIFY level < 10 AND max(level) OVER (PARTITION BY line_id) >= 10""",
    SUMMARIES,
)

SUMMARIZE_ARTICLES = build_query(
    "SELECT line_id, shard, id, title, sentence_list FROM summaries WHERE id IS NOT NULL",
    SUMMARIES,
)

UPSERT_SUMMARIES = build_query(
    f"SELECT id, line_id, fetched_at, title, sentence_list FROM {latest_per_id('summaries')}",
    SUMMARIES,
)

SUMMARIZE_DOCUMENTS = build_query(
    """
SELECT line_id AS doc_id, pos, wording[pos + 1] AS sentence, score
FROM ranked JOIN sentence_lists USING (line_id) WHERE rank <= 10""",
    f"""
sentence_lists AS (
    SELECT *, list_transform(wording, lambda s: {tokenize("s")}) AS sentence_list
    FROM (SELECT doc_id AS line_id, {sentences("text")} AS wording FROM documents)
)""",
    _RANKING,
)

SUMMARY_WITHIN_BUDGET = build_query(
    """
SELECT line_id, title, coalesce(kept, []) AS sentence_list,
       coalesce(len(flatten(kept)), 0)::INT AS n_tokens
FROM sentence_lists LEFT JOIN (
    SELECT line_id, list(tokens ORDER BY pos) AS kept FROM (
        FROM ranked WHERE len(tokens) > 0
        QUALIFY sum(len(tokens)) OVER (PARTITION BY line_id ORDER BY rank, pos) <= 100
    ) GROUP BY line_id
) USING (line_id)""",
    SUMMARIES,
)

SUMMARY_TITLE_RECALL = build_query(
    f"""
SELECT shard, method, count(*) AS n_articles,
       avg(len(list_intersect(wanted, list_transform(selection, lambda t: lower(t)))) / len(wanted))
           AS mean_recall,
       avg(len(selection)) AS mean_tokens
FROM (
    SELECT a.shard, list_distinct({tokenize("a.title")}) AS wanted,
           unnest(['summary', 'lead', 'full']) AS method,
           flatten(unnest([
               s.sentence_list, a.sentence_list[:len(s.sentence_list)], a.sentence_list
           ])) AS selection
    FROM sentence_lists a JOIN summaries s USING (line_id) WHERE len(a.sentence_list) > 0
) WHERE len(wanted) > 0 GROUP BY shard, method""",
    SUMMARIES,
)

TITLE_SENTENCE_MATCH = build_query(
    """
SELECT line_id, pos, overlap, rank, rank <= 10 AS in_summary FROM (
    SELECT line_id, pos, rank, sum(least(t.n, s.n))::BIGINT AS overlap
    FROM title_tokens t JOIN sentence_tokens s USING (line_id, token) GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY overlap DESC, pos) = 1""",
    SUMMARIES,
    f"""
title_tokens AS (
    SELECT *, count(*) AS n
    FROM (SELECT line_id, unnest({tokenize("title")}) AS token FROM sentence_lists) GROUP BY ALL
),
sentence_tokens AS (
    SELECT *, count(*) AS n
    FROM (SELECT line_id, pos, rank, lower(unnest(tokens)) AS token FROM ranked) GROUP BY ALL
)""",
)

SUMMARY_RUN_REPORT = build_query(
    """
SELECT a.shard, count(*) AS n_articles, sum(len(a.sentence_list))::BIGINT AS n_sentences,
       sum(len(s.sentence_list))::BIGINT AS n_kept,
       count(*) FILTER (len(s.sentence_list) > 10) AS n_over_ten,
       coalesce(max(rounds), 0) AS max_rounds,
       sum(len(flatten(s.sentence_list))) / nullif(sum(len(flatten(a.sentence_list))), 0)
           AS token_share
FROM sentence_lists a JOIN summaries s USING (line_id)
LEFT JOIN (SELECT DISTINCT line_id, rounds FROM ranked) USING (line_id) GROUP BY a.shard""",
    SUMMARIES,
)
