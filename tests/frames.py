"""Build small article DataFrames with a sequential ``line_id`` starting at 0."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.operators.articles import with_sentence_list


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_words_df(spark: SparkSession, word_lists: Iterable) -> DataFrame:
    return make_df(spark, "line_id bigint, words array<string>", enumerate(word_lists))


def make_texts_df(spark: SparkSession, texts: Iterable) -> DataFrame:
    return make_df(spark, "line_id bigint, content string", enumerate(texts))


def make_sentences_df(spark: SparkSession, sentence_lists: Iterable) -> DataFrame:
    df = make_df(
        spark, "line_id bigint, content array<array<string>>", enumerate(sentence_lists)
    )
    return with_sentence_list(df)


def sentences(text: str) -> list[list[str]]:
    """Split text into tokenized sentences: ``"a b|c"`` becomes ``[a, b]`` and ``[c]``."""
    return [sentence.split() for sentence in text.split("|")]
