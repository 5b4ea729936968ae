"""Schemas of the input records.

Every operator uses ``line_id`` as the primary key. An article's ``id`` is unsuitable because it is
nullable and is duplicated whenever a page is fetched again.
"""

_ARTICLE_FIELDS = "line_id bigint, fetched_at timestamp, id string, title string"

TEXT_ARTICLE_SCHEMA = f"{_ARTICLE_FIELDS}, content string, words array<string>"
SENTENCE_ARTICLE_SCHEMA = f"{_ARTICLE_FIELDS}, content array<array<string>>"
SUMMARY_SCHEMA = (
    "line_id bigint, id string, title string, sentence_list array<array<string>>"
)

TABLE_SCHEMAS = {
    "keyword_articles": f"{TEXT_ARTICLE_SCHEMA}, shard int",
    "sentence_articles": f"{SENTENCE_ARTICLE_SCHEMA}, shard int",
    "article_lines": "line_id bigint, shard int, line string",
    "corpus_lines": "shard int, line string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, lang string",
}
