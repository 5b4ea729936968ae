"""SQL equivalents of the key phrase queries."""

from gistmill.plans.inputs_sql import STOP_LIST, build_query, strip_text

# DuckDB regexes don't support lookaround, so the pattern captures the characters on both sides of
# a stop word and restores them with backreferences. This skips every other stop word in a
# consecutive run, so the replacement is applied twice.
PHRASE_RANKING = rf"""{STOP_LIST},
stop_pattern AS (
    SELECT '(^|[^\p{{L}}\p{{Nd}}_])(?:'
           || coalesce(string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC), '\t')
           || ')($|[^a-z0-9_-])' AS pattern
    FROM stop_list WHERE NOT contains(word, chr(9))
),
texts AS (
    SELECT line_id, (FROM stop_pattern) AS pattern, '\1' || chr(9) || '\2' AS cut,
           lower(regexp_replace(
               content, '[.!?,;:\t\\"()''’–]|[ \t\n\v\f\r]-[ \t\n\v\f\r]', chr(9), 'g'
           )) AS text
    FROM keyword_articles
),
phrase_lists AS (
    SELECT line_id, list_filter(list_transform(
        string_split(
            regexp_replace(regexp_replace(text, pattern, cut, 'g'), pattern, cut, 'g'), chr(9)
        ),
        lambda piece: {strip_text("piece")}
    ), lambda piece: piece <> '') AS phrases
    FROM texts
),
candidates AS MATERIALIZED (
    SELECT line_id, (generate_subscripts(phrases, 1) - 1)::INT AS phrase_pos,
           unnest(phrases) AS phrase
    FROM phrase_lists
),
phrase_words AS (
    SELECT line_id, phrase_pos, (generate_subscripts(words, 1) - 1)::INT AS word_pos,
           unnest(words) AS word, len(words)::INT AS phrase_len
    FROM (
        SELECT *, list_filter(
            regexp_extract_all(phrase, '[a-z0-9_+/-]+'),
            lambda w: NOT regexp_full_match(w, '[0-9]+')
        ) AS words FROM candidates
    )
),
word_scores AS (
    SELECT line_id, word, count(*) AS freq, sum(phrase_len)::BIGINT AS degree,
           degree / freq AS score
    FROM phrase_words GROUP BY line_id, word
),
phrase_scores AS (
    SELECT line_id, phrase, max(score) AS score FROM (
        SELECT line_id, phrase_pos, phrase, coalesce(sum(score), 0) AS score
        FROM candidates LEFT JOIN phrase_words USING (line_id, phrase_pos)
        LEFT JOIN word_scores USING (line_id, word) GROUP BY ALL
    ) GROUP BY ALL
),
ranked_phrases AS (
    SELECT line_id,
           row_number() OVER (PARTITION BY line_id ORDER BY score::FLOAT DESC, phrase)::INT AS rank,
           phrase, score
    FROM phrase_scores
)"""

RAKE_CANDIDATES = build_query("FROM candidates", PHRASE_RANKING)

RAKE_PHRASE_WORDS = build_query("FROM phrase_words", PHRASE_RANKING)

RAKE_WORD_SCORES = build_query("FROM word_scores", PHRASE_RANKING)

RAKE_PHRASE_SCORES = build_query("FROM phrase_scores", PHRASE_RANKING)

RAKE_KEYWORDS = build_query("FROM ranked_phrases", PHRASE_RANKING)

CORPUS_KEY_PHRASES = build_query(
    """
SELECT phrase, count(*) FILTER (rank <= 10) AS n_key, count(*) AS n_articles,
       n_key / n_articles AS key_share, avg(score) AS mean_score
FROM ranked_phrases GROUP BY phrase HAVING n_key >= 2""",
    PHRASE_RANKING,
)
