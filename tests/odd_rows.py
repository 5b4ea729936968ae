"""A small dataset of edge-case rows. All text, including malformed lines, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TOKENS = pa.list_(pa.string())
_LINE = [("line_id", pa.int64()), ("shard", pa.int32())]
_ARTICLE = [
    *_LINE,
    ("fetched_at", pa.timestamp("us", "UTC")),
    ("id", "str"),
    ("title", "str"),
]
SCHEMAS = {
    "keyword_articles": pa.schema([*_ARTICLE, ("content", "str"), ("words", _TOKENS)]),
    "sentence_articles": pa.schema([*_ARTICLE, ("content", pa.list_(_TOKENS))]),
    "article_lines": pa.schema([*_LINE, ("line", "str")]),
    "corpus_lines": pa.schema([("shard", pa.int32()), ("line", "str")]),
    "stop_words": pa.schema([("word", "str")]),
    "documents": pa.schema([("doc_id", pa.int64()), ("text", "str"), ("lang", "str")]),
}

THEMES = [
    "apple pear plum fig lime kiwi peach melon grape date cherry mango".split(),
    "bolt gear nut axle screw lever spring valve rivet shaft cam pin".split(),
    "météo wind rain Rain fog snow ｈail ☂ 𝒳ray in-land 2018 c++".split(),
]
FILLERS = ["the", "The", "of", "in", "and", "", None, "don't"]
STOP_ENTRIES = [
    "the",
    "THE ",
    "\tof",
    "in",
    "in",
    "",
    "  ",
    "# note",
    "don't",
    "t",
    "e.g.",
    "a|b",
]

RAW_LINES = [
    "",
    " \t ",
    " ",
    "null",
    "12",
    "{}",
    "<p>gone</p>",
    '[{"id":"1","content":"x"}]',
    '{"id":"1","content":"x"',
    '{"id":"1","content":"x"}{"id":"2","content":"y"}',
    '{"id":"1","content":"x"},{"id":"2","content":"y"}',
    '{"id":"1","content":"x"} trailing',
    '{"id":"1","content":"x"}]}',
    '{"id":"1","content":"x"},{"0":0}]}',
    '{"id":"1","content":"x"}],"items":[{"id":"2","content":"y"}',
    '{"id":"1","content":"x",}',
    "{'id':'1','content':'x'}",
    '{id:"1",content:"x"}',
    '{"id":"1","content":"x","n":NaN}',
    '{"id":"1","content":"x","n":01}',
    '{"id":"1","content":"x","s":"\\q"}',
    '{"id":"1","content":"a\tb"}',
    '{"id":"1","content":"x"/* note */}',
    ' \t{"id":"1","content":"x"} ',
    '{"id":"","content":""}',
    '{"id":7,"content":[],"title":null,"words":[null,"a"]}',
    '{"id":-7,"content":[null,[],["a",null]]}',
    '{"id":123456789012345678901234567890,"content":"x"}',
    '{"id":1234567890123456789012345678901234567890123,"content":"x"}',
    '{"id":7.0,"content":"x"}',
    '{"id":7e0,"content":"x"}',
    '{"id":true,"content":"x"}',
    '{"id":["7"],"content":"x"}',
    '{"ID":"7","content":"x"}',
    '{"\\u0069d":"7","content":"\\u00e9\\n\\ud83c\\udf3f"}',
    '{"id":"1","id":"2","content":"x"}',
    '{"id":null,"content":"x"}',
    '{"id":"1","Content":"x"}',
    '{"id":"1","content":["a"]}',
    '{"id":"1","content":[["a"],"b"]}',
    '{"id":"1","content":[["a",1]]}',
    '{"id":"1","content":[[[]]]}',
    '{"id":"1","content":{}}',
    '{"id":"1","content":"[[\\"a\\"]]"}',
    '{"id":"1","content":"x","title":5}',
    '{"id":"1","content":"x","words":"a"}',
    '{"id":"1","content":"x","words":[["a"]]}',
    '{"content":5}',
    '{"id":"1","content":"x","error":"e","items":[1,[2]],"meta":{"id":5},"":1e999,"a.b":false}',
]


def write_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def random_sentences(rng: random.Random, n: int) -> list:
    vocabulary = rng.choice(THEMES) * 2 + FILLERS
    return [
        rng.choices(vocabulary, k=rng.choice([0, 1, 1, 2, 3, 6, 12])) for _ in range(n)
    ]


def _as_text(rng: random.Random, sentences: list | None) -> str:
    delimiters = [". ", "! ", ", ", "\n", " - ", "?!\t", " – ", "\r\n", " ", "  "]
    sentence_texts = (
        " ".join(filter(None, tokens or [])) for tokens in sentences or []
    )
    return "".join(sentence + rng.choice(delimiters) for sentence in sentence_texts)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, late versions, a hot key and many identical bodies."""
    rng = random.Random(5)
    word_chain = [[f"w{i}", f"w{i + 1}"] for i in range(30)]
    duplicate_body = random_sentences(rng, 14)
    bodies = [
        None,
        [],
        [None],
        [[]],
        [[None]],
        [["x"]] * 12,
        word_chain,
        [["the"] * 150, ["the"] * 120],
    ]
    bodies += [duplicate_body] * 25
    bodies += [random_sentences(rng, rng.randint(1, 25)) for _ in range(70)]

    keyword_rows = []
    sentence_rows = []
    start = datetime(2024, 3, 1, 22, 0, 0, 123456, tzinfo=UTC)
    for index, body in enumerate(bodies):
        fetched_at = rng.choice([None, start, start + timedelta(hours=index)])
        article_id = rng.choice(
            ["77", "77", None, "", str(index), str(index), str(index // 9)]
        )
        title = rng.choice([None, "", "?!", *[_as_text(rng, (body or [])[:2])] * 5])
        shard = rng.choice([0, 0, 0, 1, 3, 4, 5, 7, 8])
        metadata = (7 * index - 20, shard, fetched_at, article_id, title)
        content = rng.choice([None, "", " ", *[_as_text(rng, body)] * 20])
        words = body and [token for sentence in body for token in sentence or []]
        if rng.random() < 0.95:
            keyword_rows.append((*metadata, content, words))
        if rng.random() < 0.95 or index < 8:
            sentence_rows.append((*metadata, body))

    article_lines = RAW_LINES * 2
    article_lines += [
        json.dumps({"id": row[3], "content": row[5]}) for row in sentence_rows[::5]
    ]
    corpus_lines = [
        (row[5] or "").replace("\r", " ").replace("\n", " ") for row in keyword_rows
    ]
    corpus_lines += ["", "   ", " (a,1) b,2)  \tc\t ", "footer line\u0085end"] * 6
    languages = ["en", "en", "fr", None]
    return {
        "keyword_articles": keyword_rows,
        "sentence_articles": sentence_rows,
        "article_lines": [(i, i % 9, line) for i, line in enumerate(article_lines)],
        "corpus_lines": [(1 + i % 8, line) for i, line in enumerate(corpus_lines)],
        "stop_words": [(entry,) for entry in STOP_ENTRIES],
        "documents": [(row[0], row[5], rng.choice(languages)) for row in keyword_rows],
    }
