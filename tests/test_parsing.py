import random
from collections import Counter, defaultdict

import pytest
from gistmill.operators.parsing import field_types, parse_articles
from gistmill.plans import (
    combined,
    corpus,
    keywords_sql,
    phrases_sql,
    streams,
    summaries_sql,
)
from tests import brute_force
from tests.comparing import as_tuples, assert_rows, run_sql
from tests.frames import make_df
from tests.odd_rows import write_folder


def parsed_lines(data_dir: str) -> list[tuple]:
    return [
        (row["line_id"], row["shard"], *brute_force.parse_article(row["line"]))
        for row in brute_force.load(data_dir, "article_lines")
    ]


def test_read_articles_matches_python_parser(spark, data_dir):
    assert_rows(corpus.read_articles(spark, data_dir), parsed_lines(data_dir))


def test_parsing_corrupted_lines_matches_python_parser(spark):
    # Synthetic valid lines that are randomly corrupted below.
    valid_lines = [
        '{"id":12,"title":"t","content":[["a",null],[]],"x":{"y":[1.5e3,true]}}',
        '{"words":["a"],"content":"b\\n","id":"k"}',
        '{"m":{"a":[1],"a":"}"},"id":-3,"content":[["\\"]"]],"words":[]}',
    ]
    rng, lines = random.Random(6), [None]
    for _ in range(5000):
        line = rng.choice(valid_lines)
        start = rng.randrange(len(line) + 1)
        replacement = rng.choice(["", "null", *'{}[],:" \t\r\x0c\\-+.0e/'])
        lines.append(
            line[:start] + replacement + line[start + rng.choice([0, 0, 1, 3]) :]
        )
    parsed_df = parse_articles(
        make_df(spark, "line string", [(line,) for line in lines]).repartition(8)
    )
    assert_rows(parsed_df, [(line, *brute_force.parse_article(line)) for line in lines])


EDGE_CASE_JSON_VALUES = {
    '{"a":1,"a":2}': "object",
    "9" * 5000: "number",
    "[" * 50_000 + "]" * 50_000: "nested_array",
    '{"a":' * 1100 + '"]}\\""' + "}" * 1100: "object",
    f"[0.{'1' * 1200}]": "array",
}


def test_ignored_fields_accept_any_valid_json(spark):
    rows = [
        (i, f'{{"id":1,"x":{value},"content":"é"}}')
        for i, value in enumerate(EDGE_CASE_JSON_VALUES)
    ]
    lines_df = make_df(spark, "shard int, line string", rows)
    assert_rows(
        parse_articles(lines_df).select("status", "id", "content"),
        [("text", "1", "é")] * 5,
    )
    types_df = field_types(lines_df).filter("field = 'x'").select("shard", "json_type")
    assert_rows(types_df, enumerate(EDGE_CASE_JSON_VALUES.values()))


def test_fallback_parser_is_as_strict_as_primary_parser(spark):
    # Synthetic test lines; all but the first are intentionally invalid.
    deep = "[" * 1100 + "%s" + "]" * 1100
    digits = "7" * 1200
    cases = {
        f'{{"id":{digits},"content":[["a"]]}}': ("sentences", digits),
        f'{{"id":{digits}.0,"content":"x"}}': ("bad_type", None),
        f'{{"id":1,"content":{deep % ""}}}': ("bad_type", None),
        f'{{"id":1,"content":"x","words":[{digits}]}}': ("bad_type", None),
        f'{{"id":1,"content":"x","x":{deep % "1,"}}}': ("malformed", None),
        f'{{"id":1,"content":"x","x":{deep % "NaN"}}}': ("malformed", None),
        f'{{"id":1,"content":"x","x":{deep % "[}"}}}': ("malformed", None),
        f'{{"id":1,"content":"x","x":{deep % "["}}}': ("malformed", None),
    }
    parsed_df = parse_articles(make_df(spark, "n int, line string", enumerate(cases)))
    assert_rows(
        parsed_df.select("n", "status", "id"),
        [(n, *x) for n, x in enumerate(cases.values())],
    )


def test_infers_fields_and_types_per_shard(spark, data_dir):
    expected = Counter(
        (row["shard"], name, brute_force.json_type(value))
        for row in brute_force.load(data_dir, "article_lines")
        for name, value in (brute_force.parse_json_object(row["line"]) or {}).items()
    )
    schemas_df = corpus.infer_shard_schemas(spark, data_dir)
    assert_rows(schemas_df, [(*key, n) for key, n in expected.items()])


def test_stream_routes_each_non_blank_line_exactly_once(spark, odd_dir):
    ids_by_group = {}
    for _, shard, status, article_id, *_ in parsed_lines(odd_dir):
        ids_by_group.setdefault((shard, status), []).append(article_id)
    expected = [
        (shard, status, len(article_ids), len(set(article_ids) - {None}))
        for (shard, status), article_ids in ids_by_group.items()
        if status != "blank"
    ]
    assert_rows(streams.stream_read_articles(spark, odd_dir), expected)


def test_ingest_and_analyze_matches_standalone_jobs(spark, data_dir, tmp_path):
    keyword_rows, sentence_rows = [], []
    for (
        line_id,
        shard,
        status,
        article_id,
        title,
        content,
        words,
        sentences,
    ) in parsed_lines(data_dir):
        if status == "text":
            keyword_rows.append(
                (line_id, shard, None, article_id, title, content, words)
            )
        elif status == "sentences":
            sentence_rows.append((line_id, shard, None, article_id, title, sentences))
    stop_word_rows = [(word,) for word in brute_force.stop_words(data_dir)]
    tables = {
        "keyword_articles": keyword_rows,
        "sentence_articles": sentence_rows,
        "stop_words": stop_word_rows,
    }
    clean_dir = write_folder(tmp_path, **tables)

    def get_top_ten(sql: str, column: str) -> dict[int, list[str]]:
        query = f"SELECT line_id, list({column} ORDER BY rank)[:10] FROM ({sql}) GROUP BY line_id"
        return defaultdict(list, as_tuples(run_sql(query, clean_dir)))

    terms = get_top_ten(keywords_sql.TFIDF_KEYWORDS, "term")
    phrases = get_top_ten(phrases_sql.RAKE_KEYWORDS, "phrase")
    expected = [
        (row[1], "text", row[3], row[4], terms[row[0]], phrases[row[0]], None)
        for row in keyword_rows
    ]
    summaries = as_tuples(run_sql(summaries_sql.SUMMARIZE_ARTICLES, clean_dir))
    for _, shard, article_id, title, summary in summaries:
        expected.append((shard, "sentences", article_id, title, None, None, summary))
    assert_rows(combined.ingest_and_analyze(spark, data_dir), expected)


def test_ingest_and_analyze_returns_no_rows_for_empty_input(spark, empty_dir):
    assert_rows(combined.ingest_and_analyze(spark, empty_dir), [])
