"""Shared expression builders and CTEs for the SQL queries."""


def build_query(select: str, *ctes: str) -> str:
    """Prefix ``select`` with a ``WITH RECURSIVE`` clause; each CTE is ``name AS (...)``."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


def tokenize(text: str) -> str:
    """Return SQL that lowercases the text and extracts its alphanumeric tokens."""
    return rf"coalesce(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+'), [])"


def strip_text(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def compact_list(items: str) -> str:
    """Return SQL that removes nulls from a list, treating a null list as empty."""
    return f"list_filter(coalesce({items}, []), lambda item: item IS NOT NULL)"


def sentences(text: str) -> str:
    """Return SQL that splits the text into sentences and drops those without tokens."""
    segments = rf"regexp_split_to_array({text}, '[.!?]+[ \t\n\v\f\r]+|\n+')"
    return f"coalesce(list_filter({segments}, lambda piece: len({tokenize('piece')}) > 0), [])"


def latest_per_id(table_name: str) -> str:
    """Return a subquery that selects the latest row for each non-null id."""
    return f"""(
    SELECT * FROM {table_name} WHERE id IS NOT NULL
    WINDOW newest_first AS (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, line_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)"""


STOP_LIST = f"""
stop_list AS (
    SELECT DISTINCT word FROM (SELECT lower({strip_text("word")}) AS word FROM stop_words)
    WHERE word <> '' AND NOT starts_with(word, '#')
)"""

TEXT_ARTICLES = """
text_articles AS (SELECT * FROM keyword_articles WHERE content <> '')"""

SENTENCE_LISTS = f"""
sentence_lists AS (
    SELECT line_id, shard, fetched_at, id, title,
           list_transform(coalesce(content, []), lambda s: {compact_list("s")}) AS sentence_list
    FROM sentence_articles
)"""
