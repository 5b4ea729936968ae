"""DuckDB reference SQL for testing the parts of the predefined queries that SQL can express."""

RENDERED_DIALOGUES = """
WITH participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role NOT IN ('', 'system')
)
SELECT conv_id, perspective,
       string_agg(
           '<|im_start|>'
           || CASE WHEN role = perspective THEN 'assistant'
                   WHEN role = 'system' THEN 'system'
                   WHEN role <> '' THEN 'user name=' || role
                   ELSE 'user' END
           || chr(10) || coalesce(text, '') || '<|im_end|>' || chr(10),
           '' ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST
       ) AS text
FROM conversations JOIN participants USING (conv_id)
GROUP BY conv_id, perspective
"""

LICENSE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
ahead AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '')
               AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
           ('cc by nc ', 'cc-by-nc')
),
found AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(run, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

TEXT_COUNTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
runs AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w || ' '
               || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
