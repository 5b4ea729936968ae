"""SQL equivalents of the graph queries."""

from gistmill.plans.inputs_sql import SENTENCE_LISTS, STOP_LIST, build_query

SENTENCE_LINKS = """
sentences AS MATERIALIZED (
    SELECT line_id, (generate_subscripts(sentence_list, 1) - 1)::INT AS pos,
           unnest(sentence_list) AS tokens
    FROM sentence_lists
),
holdings AS (
    SELECT line_id, pos, size, token, count(*) AS n
    FROM (SELECT line_id, pos, len(tokens) AS size, unnest(tokens) AS token FROM sentences)
    GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT line_id, a.pos AS src, b.pos AS dst, sum(least(a.n, b.n))::BIGINT AS overlap,
           overlap / nullif(ln(a.size) + ln(b.size), 0) AS weight, weight IS NULL AS is_infinite
    FROM holdings a JOIN holdings b USING (line_id, token) WHERE a.pos <> b.pos
    GROUP BY line_id, a.pos, b.pos, a.size, b.size
),
links AS (SELECT * EXCLUDE overlap FROM pairs WHERE is_infinite OR weight > 0.5),
totals AS (
    SELECT line_id, src AS pos, sum(weight) AS total FROM links
    GROUP BY ALL HAVING NOT bool_or(is_infinite)
),
steps AS (
    SELECT l.line_id, src, dst, weight / sender.total AS p
    FROM links l JOIN totals sender ON (sender.line_id, sender.pos) = (l.line_id, src)
    SEMI JOIN totals receiver ON (receiver.line_id, receiver.pos) = (l.line_id, dst)
)"""


def build_walk_ctes(nodes_query: str, base: str) -> str:
    """Build PageRank CTEs ending in ``scores``: ``base`` plus damped inflow along ``steps``."""
    return f"""
nodes(line_id, node) AS ({nodes_query}),
flows AS MATERIALIZED (FROM steps UNION ALL SELECT line_id, node, node, 0 FROM nodes),
walk(line_id, node, score, rounds, move) AS (
    SELECT line_id, node, 1::DOUBLE, 0, 1::DOUBLE FROM nodes
    UNION ALL
    SELECT line_id, dst, {base} + 0.85 * inflow AS updated, rounds + 1,
           max(abs(updated - previous)) OVER (PARTITION BY line_id)
    FROM (
        SELECT w.line_id, dst, rounds, sum(score * p) AS inflow,
               max(score) FILTER (src = dst) AS previous
        FROM walk w JOIN flows f ON w.line_id = f.line_id AND node = src
        WHERE move > 0.001 GROUP BY ALL
    )
),
scores AS MATERIALIZED (
    SELECT line_id, node, if(score < 1e-300, 0, score) AS score, rounds
    FROM walk WHERE move <= 0.001
)"""


_GRAPH = (SENTENCE_LISTS, SENTENCE_LINKS)

ARTICLE_SENTENCES = build_query("FROM sentences", *_GRAPH)

SENTENCE_SIMILARITY = build_query("FROM pairs WHERE src < dst", *_GRAPH)

SENTENCE_GRAPH = build_query("FROM links", *_GRAPH)

SENTENCE_RELATIONS = build_query(
    "SELECT * EXCLUDE overlap FROM pairs WHERE is_infinite OR weight > 0.2", *_GRAPH
)

SENTENCE_TRANSITIONS = build_query("FROM steps", *_GRAPH)

EDGE_THRESHOLD_SWEEP = build_query(
    """
SELECT threshold_pct, count(*) FILTER (src < dst) AS n_links,
       (SELECT count(*) FROM sentences)
           - count(DISTINCT (line_id, src)) FILTER (line_id IS NOT NULL) AS n_isolated,
       count(DISTINCT line_id) AS n_linked_articles
FROM (SELECT unnest([20, 35, 50, 75, 100]) AS threshold_pct)
LEFT JOIN pairs ON is_infinite OR weight > threshold_pct / 100 GROUP BY threshold_pct""",
    *_GRAPH,
)

SENTENCE_COMPONENTS = build_query(
    """
SELECT *, count(*) OVER (PARTITION BY line_id, component)::INT AS n_sentences
FROM (SELECT line_id, pos, min(origin) AS component FROM reached GROUP BY ALL)""",
    *_GRAPH,
    """
reached(line_id, origin, pos) AS (
    SELECT line_id, pos, pos FROM sentences
    UNION
    SELECT r.line_id, origin, dst FROM reached r JOIN links l ON r.line_id = l.line_id AND pos = src
    WHERE origin < dst
)""",
)

TEXTRANK_KEYWORDS = build_query(
    """
SELECT line_id,
       row_number() OVER (PARTITION BY line_id ORDER BY score::FLOAT DESC, node)::INT AS rank,
       node AS word, score
FROM scores QUALIFY rank <= 10""",
    SENTENCE_LISTS,
    STOP_LIST,
    """
neighbours AS (
    SELECT * FROM (
        SELECT line_id, lower(unnest(tokens[:-2])) AS a, lower(unnest(tokens[2:])) AS b
        FROM (SELECT line_id, unnest(sentence_list) AS tokens FROM sentence_lists)
        WHERE len(tokens) > 1
    ) WHERE a <> b AND '' NOT IN (a, b) AND a NOT IN (FROM stop_list) AND b NOT IN (FROM stop_list)
),
steps AS (
    SELECT line_id, a AS src, b AS dst, 1 / count(*) OVER (PARTITION BY line_id, a) AS p
    FROM (FROM neighbours UNION SELECT line_id, b, a FROM neighbours)
)""",
    build_walk_ctes("SELECT DISTINCT line_id, src FROM steps", base="0.15"),
)
