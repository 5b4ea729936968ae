"""SQL equivalents of the vocabulary and keyword queries."""

from gistmill.plans.inputs_sql import STOP_LIST, latest_per_id, build_query, tokenize


def build_tfidf_ctes(
    source: str = "keyword_articles",
    corpus: str = "0",
    fit_on: str = "true",
    cut: bool = True,
) -> str:
    """Build the TF-IDF CTEs ending in ``keywords``, with one vocabulary per ``corpus`` value."""
    return f"""
articles AS (SELECT *, {corpus} AS corpus FROM {source} WHERE content <> ''),
cells AS (
    SELECT corpus, shard, line_id, term, count(*) AS tf
    FROM (SELECT corpus, shard, line_id, unnest(words) AS term FROM articles)
    WHERE term IS NOT NULL GROUP BY ALL
),
corpus_sizes AS (SELECT corpus, count(*) AS m FROM articles WHERE {fit_on} GROUP BY corpus),
frequent AS (
    SELECT corpus, term, sum(tf)::BIGINT AS total, count(*) AS df
    FROM cells WHERE {fit_on} GROUP BY ALL HAVING df >= 4
),
vocabulary AS (
    SELECT f.*, ln((m + 1) / (df + 1)) AS idf,
           (row_number() OVER (PARTITION BY f.corpus ORDER BY total DESC, term) - 1)::INT AS term_id
    FROM frequent f JOIN corpus_sizes s ON f.corpus IS NOT DISTINCT FROM s.corpus
    {"QUALIFY term_id < 262144" if cut else ""}
),
weights AS (
    SELECT c.*, term_id, tf * idf AS tfidf
    FROM cells c JOIN vocabulary v ON c.term = v.term AND c.corpus IS NOT DISTINCT FROM v.corpus
),
keywords AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY tfidf::FLOAT DESC, term)::INT AS rank
    FROM weights QUALIFY rank <= 10
)"""


TFIDF_CTES = build_tfidf_ctes()
FIRST_SHARD_TFIDF_CTES = build_tfidf_ctes(fit_on="shard = 0")

VOCABULARY = build_query("SELECT term_id, term, total, df FROM vocabulary", TFIDF_CTES)

IDF = build_query("SELECT term, df, idf FROM vocabulary", TFIDF_CTES)

TERM_COUNTS = build_query("SELECT line_id, term_id, term, tf FROM weights", TFIDF_CTES)

TFIDF = build_query("SELECT line_id, term, tfidf FROM weights", TFIDF_CTES)

_MATRIX_SIZE = """
(SELECT count(*) FROM articles) AS n_articles, count(*) AS n_terms,
coalesce(sum(df), 0)::BIGINT AS n_cells, coalesce(sum(total), 0)::BIGINT AS n_tokens"""

CORPUS_STATS = build_query(
    f"""
SELECT 'keywords' AS corpus, {_MATRIX_SIZE} FROM vocabulary
UNION ALL
SELECT 'topics', {_MATRIX_SIZE} FROM (
    FROM frequent WHERE lower(term) NOT IN (FROM stop_list) ORDER BY total DESC, term LIMIT 262144
)""",
    TFIDF_CTES,
    STOP_LIST,
)

TFIDF_KEYWORDS = build_query(
    "SELECT line_id, id, rank, term, tfidf FROM keywords JOIN articles USING (line_id)",
    TFIDF_CTES,
)

KEYWORD_REPORT = build_query(
    """
SELECT line_id, id, title, coalesce(string_agg(term, ' ' ORDER BY rank), '') AS keywords
FROM articles LEFT JOIN keywords USING (line_id) GROUP BY ALL""",
    TFIDF_CTES,
)

SHARD_KEYWORDS = build_query(
    "SELECT shard, line_id, rank, term, tfidf FROM keywords",
    build_tfidf_ctes(corpus="shard"),
)

_DOCUMENTS = f"""(
    SELECT doc_id AS line_id, 0 AS shard, lang, text AS content, {tokenize("text")} AS words
    FROM documents
)"""

DOCUMENT_KEYWORDS_BY_LANGUAGE = build_query(
    "SELECT line_id AS doc_id, corpus AS lang, rank, term, tfidf FROM keywords",
    build_tfidf_ctes(_DOCUMENTS, corpus="lang"),
)

SCORE_NEW_ARTICLES = build_query(
    "SELECT line_id, rank, term, tfidf FROM keywords WHERE shard <> 0",
    FIRST_SHARD_TFIDF_CTES,
)

VOCABULARY_COVERAGE = build_query(
    """
SELECT *, n_known / nullif(n_tokens, 0) AS coverage FROM (
    SELECT a.shard, count(DISTINCT line_id) AS n_articles, coalesce(sum(tf), 0)::BIGINT AS n_tokens,
           coalesce(sum(tf) FILTER (df IS NOT NULL), 0)::BIGINT AS n_known,
           count(DISTINCT term) FILTER (df IS NULL) AS n_new_terms
    FROM articles a LEFT JOIN cells USING (line_id) LEFT JOIN vocabulary USING (term)
    GROUP BY a.shard
)""",
    FIRST_SHARD_TFIDF_CTES,
)

UPDATE_VOCABULARY = build_query(
    "SELECT term, total, df, idf FROM vocabulary",
    build_tfidf_ctes(latest_per_id("keyword_articles"), cut=False),
)

KEYWORD_INDEX = build_query(
    """
SELECT term, place AS rank, line_id, title, tfidf, n_articles FROM (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY tfidf DESC, line_id)::INT AS place,
           count(*) OVER (PARTITION BY term) AS n_articles
    FROM keywords
) JOIN articles USING (line_id) WHERE place <= 10""",
    TFIDF_CTES,
)

_KEYWORD_LINKS = """
links AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both
    FROM keywords a JOIN keywords b USING (line_id) WHERE a.term <> b.term GROUP BY ALL
)"""

KEYWORD_PAIRS = build_query(
    """
SELECT term_a, term_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS jaccard
FROM links JOIN uses a ON a.term = term_a JOIN uses b ON b.term = term_b
WHERE term_a < term_b AND n_both >= 4""",
    TFIDF_CTES,
    _KEYWORD_LINKS,
    "uses AS (SELECT term, count(*) AS n FROM keywords GROUP BY term)",
)

CORPUS_KEYWORD_RANK = build_query(
    "SELECT term, strength, score FROM walk JOIN strengths USING (term) WHERE move <= 0.001",
    TFIDF_CTES,
    _KEYWORD_LINKS,
    """
strengths AS (SELECT term_a AS term, sum(n_both)::BIGINT AS strength FROM links GROUP BY term_a),
flows AS MATERIALIZED (
    SELECT term_a, term_b, n_both / strength AS p FROM links JOIN strengths ON term = term_a
    UNION ALL SELECT term, term, 0 FROM strengths
),
walk(term, score, move) AS (
    SELECT term, 1::DOUBLE, 1::DOUBLE FROM strengths
    UNION ALL
    SELECT term_b, updated, max(abs(updated - previous)) OVER () FROM (
        SELECT term_b, 0.15 + 0.85 * sum(score * p) AS updated,
               max(score) FILTER (term_a = term_b) AS previous
        FROM walk JOIN flows ON term = term_a WHERE move > 0.001 GROUP BY term_b
    )
)""",
)

RELATED_ARTICLES = build_query(
    """
SELECT line_id,
       row_number() OVER (PARTITION BY line_id ORDER BY n_shared DESC, related_line_id)::INT
           AS rank,
       related_line_id, n_shared
FROM (
    SELECT a.line_id, b.line_id AS related_line_id, count(*)::INT AS n_shared
    FROM tagged a JOIN tagged b USING (term)
    WHERE a.line_id <> b.line_id AND (a.id = b.id) IS NOT TRUE GROUP BY ALL
) WHERE n_shared >= 4 QUALIFY rank <= 5""",
    TFIDF_CTES,
    "tagged AS (SELECT line_id, id, term FROM keywords JOIN articles USING (line_id))",
)
