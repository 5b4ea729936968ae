"""SQL equivalents of the corpus queries."""

from gistmill.plans.inputs_sql import (
    SENTENCE_LISTS,
    STOP_LIST,
    TEXT_ARTICLES,
    compact_list,
    latest_per_id,
    sentences,
    build_query,
    tokenize,
)

READ_SHARDS = (
    "SELECT line_id, shard, fetched_at, id, title, content FROM sentence_articles"
)

WRITE_JSONL = """
SELECT shard, field, n_lines FROM (
    UNPIVOT (SELECT shard, count(COLUMNS(* EXCLUDE shard)) FROM keyword_articles GROUP BY shard)
    ON COLUMNS(* EXCLUDE shard) INTO NAME field VALUE n_lines
) WHERE n_lines > 0"""

VALIDATE_SHARDS = """
SELECT source, shard, count(*) AS n_rows, count(*) - count(id) AS n_no_id,
       count(*) FILTER (coalesce(title, '') = '') AS n_no_title,
       count(*) FILTER (coalesce(size, 0) = 0) AS n_no_content,
       count(id) - count(DISTINCT id) AS n_surplus, count(*) = count(DISTINCT id) AS key_ok
FROM (
    SELECT 'keyword_articles' AS source, shard, id, title, length(content) AS size
    FROM keyword_articles
    UNION ALL SELECT 'sentence_articles', shard, id, title, len(content) FROM sentence_articles
) GROUP BY source, shard"""

RECONCILE_ARTICLE_SHAPES = build_query(
    f"""
SELECT id,
       (SELECT count(*) FROM keyword_articles other WHERE other.id = k.id) AS keyword_rows,
       (SELECT count(*) FROM sentence_articles other WHERE other.id = s.id) AS sentence_rows,
       CASE WHEN s.id IS NULL THEN 'keyword_only'
            WHEN k.id IS NULL THEN 'sentence_only'
            WHEN {compact_list("k.words")} = flatten(s.sentence_list) THEN 'same'
            ELSE 'different' END AS status
FROM {latest_per_id("keyword_articles")} k FULL JOIN {latest_per_id("sentence_lists")} s USING (id)""",
    SENTENCE_LISTS,
)

LENGTH_QUANTILES = build_query(
    """
SELECT measure, percentile, len(sorted) AS n, sorted[(percentile * n + 99) // 100] AS estimate
FROM (
    SELECT measure, list_sort(list(size)) AS sorted, unnest([50, 90, 99]) AS percentile
    FROM lengths GROUP BY measure
)""",
    SENTENCE_LISTS,
    """
lengths(measure, size) AS (
    SELECT 'sentences_per_article', len(sentence_list) FROM sentence_lists
    UNION ALL SELECT 'tokens_per_article', len(flatten(sentence_list)) FROM sentence_lists
    UNION ALL SELECT 'tokens_per_sentence', len(unnest(sentence_list)) FROM sentence_lists
)""",
)

PREPARE_DOCUMENTS = f"""
SELECT doc_id::VARCHAR AS id, ((doc_id % 9 + 9) % 9)::INT AS shard,
       left(string_split(text, chr(10))[1], 80) AS title, {tokenize("text")} AS words,
       list_transform({sentences("text")}, lambda s: {tokenize("s")}) AS sentence_list
FROM documents"""

NONEMPTY_ARTICLES = build_query(
    "SELECT line_id, id, words, title, content FROM text_articles", TEXT_ARTICLES
)

DOCUMENT_INDEX = build_query(
    """
SELECT row_number() OVER (ORDER BY shard, line_id) - 1 AS doc_index, line_id, id
FROM text_articles""",
    TEXT_ARTICLES,
)

READ_STOPWORDS = build_query("SELECT word FROM stop_list", STOP_LIST)

REMOVE_STOPWORDS = build_query(
    f"""
SELECT line_id,
       list_filter({compact_list("words")}, lambda w: NOT list_contains(listed, lower(w))) AS words
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_list) AS listed FROM text_articles)""",
    TEXT_ARTICLES,
    STOP_LIST,
)

STOPWORD_CANDIDATES = build_query(
    """
SELECT word, df, total, df / m AS article_share FROM (
    SELECT word, count(DISTINCT line_id) AS df, count(*) AS total,
           (SELECT count(*) FROM text_articles) AS m
    FROM (SELECT line_id, lower(unnest(words)) AS word FROM text_articles)
    WHERE word IS NOT NULL AND word NOT IN (FROM stop_list) GROUP BY word
) WHERE 4 * df >= m""",
    TEXT_ARTICLES,
    STOP_LIST,
)

EXTENDED_STOP_LIST = build_query(
    r"""
SELECT word, 'given' AS source, coalesce(df, 0) AS df FROM stop_list LEFT JOIN usage USING (word)
UNION ALL
SELECT word, 'corpus', df FROM usage
WHERE 4 * df >= (SELECT count(*) FROM text_articles) AND word NOT IN (FROM stop_list)
  AND NOT regexp_matches(word, '^$|^[#\x00-\x20]|[\x00-\x20]$|[\r\n]')""",
    TEXT_ARTICLES,
    STOP_LIST,
    """
usage AS (
    SELECT word, count(DISTINCT line_id) AS df
    FROM (SELECT line_id, lower(unnest(words)) AS word FROM text_articles) GROUP BY word
)""",
)
