"""SQL equivalents of the word count query plans."""

READ_LINES = "SELECT shard, line FROM corpus_lines"

SPLIT_WORDS = r"""
SELECT shard, word
FROM (SELECT shard, unnest(regexp_split_to_array(line, '[ \r\n]')) AS word FROM corpus_lines)
WHERE word <> ''"""

SHARD_WORD_COUNTS = (
    f"SELECT shard, word, count(*) AS n FROM ({SPLIT_WORDS}) GROUP BY ALL"
)

WORD_TOTALS = f"SELECT word, count(*) AS n FROM ({SPLIT_WORDS}) GROUP BY word"

WORD_COUNT = (
    f"SELECT word, n, '(' || word || ',' || n || ')' AS record FROM ({WORD_TOTALS})"
)

WRITE_WORD_COUNTS = f"SELECT record FROM ({WORD_COUNT})"

MERGE_WORD_COUNTS = f"""
SELECT word, count(*) AS n, count(DISTINCT shard) AS n_shards FROM ({SPLIT_WORDS}) GROUP BY word"""
