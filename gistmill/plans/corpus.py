"""Corpus ingestion, validation and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.text import join_tokens, split_tokens
from gistmill.jobs import ingest, stop_list
from gistmill.operators import articles, parsing, profiling, stopwords
from gistmill.plans import inputs
from gistmill.sources import schemas
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.shards import read_json_shards, read_text_shards
from gistmill.sources.tables import read_table, scan_table


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines and return each line's status and stored values."""
    lines = read_table(spark, data_dir, "article_lines")
    output_dir = scratch_folder(spark, "ingested")
    ingest.ingest_lines(lines, output_dir)
    blank_lines = lines.filter(parsing.is_blank()).withColumn("status", F.lit("blank"))
    df = ingest.read_ingested(spark, output_dir).unionByName(
        blank_lines, allowMissingColumns=True
    )
    return df.select(
        "line_id", "shard", "status", "id", "title", "content", "words", "sentence_list"
    )


def read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentence articles as JSON Lines shards and read them all back in one scan."""
    shard_dir = inputs.export_json_shards(spark, data_dir, "sentence_articles")
    df = read_json_shards(spark, shard_dir, schemas.SENTENCE_ARTICLE_SCHEMA)
    return df.select("line_id", "shard", "fetched_at", "id", "title", "content")


def write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text articles as JSON Lines and count the lines containing each field per shard."""
    shard_dir = inputs.export_json_shards(spark, data_dir, "keyword_articles")
    field_col = F.explode(F.json_object_keys("line")).alias("field")
    shard_fields = read_text_shards(spark, shard_dir).select("shard", field_col)
    return shard_fields.groupBy("shard", "field").agg(F.count("*").alias("n_lines"))


def infer_shard_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw shard's fields and JSON types to detect drift before applying a schema."""
    shard_dir = inputs.export_text_shards(spark, data_dir, "article_lines")
    return parsing.field_types(read_text_shards(spark, shard_dir))


def validate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and missing ids, titles and content per article table and shard."""
    text_report, sentence_report = (
        profiling.validate_shards(scan_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("source"), "*"
        )
        for table_name in ("keyword_articles", "sentence_articles")
    )
    return text_report.union(sentence_report)


def reconcile_article_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each id appears in both article tables with matching tokens."""
    return profiling.reconcile_shapes(
        scan_table(spark, data_dir, "keyword_articles"),
        scan_table(spark, data_dir, "sentence_articles"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of article and sentence lengths."""
    return profiling.length_percentiles(inputs.sentence_articles(spark, data_dir))


def prepare_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as text and sentence article shards, then read both back and join."""
    text_dir = scratch_folder(spark, "text")
    sentence_dir = scratch_folder(spark, "sentences")
    ingest.prepare_documents(
        read_table(spark, data_dir, "documents"), text_dir, sentence_dir
    )
    texts = read_json_shards(spark, text_dir, schemas.TEXT_ARTICLE_SCHEMA)
    sentences = read_json_shards(spark, sentence_dir, schemas.SENTENCE_ARTICLE_SCHEMA)
    # Serialize the token arrays to strings for the join, with one line per sentence.
    lines_col = F.array_join(F.transform("content", join_tokens), "\n").alias("lines")
    joined = texts.select(
        "id", "shard", "title", join_tokens(F.col("words")).alias("words")
    ).join(sentences.select("id", lines_col).hint("merge"), "id")
    sentence_list = F.transform(
        F.array_remove(F.split("lines", "\n"), ""), split_tokens
    )
    array_cols = {"words": split_tokens(F.col("words")), "sentence_list": sentence_list}
    return joined.withColumns(array_cols).drop("lines")


def nonempty_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text articles with non-empty content, as used by the keyword and topic jobs."""
    df = scan_table(spark, data_dir, "keyword_articles")
    return articles.nonempty_articles(df).select(
        "line_id", "id", "words", "title", "content"
    )


def document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the articles with non-empty content."""
    df = scan_table(spark, data_dir, "keyword_articles")
    return articles.index_articles(articles.nonempty_articles(df))


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the stop list from a text file."""
    return stopwords.StopList.read(
        spark, inputs.export_stop_list(spark, data_dir)
    ).table


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each article's tokens."""
    words = inputs.read_text_articles(spark, data_dir).select("line_id", "words")
    return stopwords.remove_stopwords(words, inputs.stop_list(spark, data_dir))


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 25% of the articles and are not in the stop list."""
    return stopwords.find_stopword_candidates(
        inputs.read_text_articles(spark, data_dir), inputs.stop_list(spark, data_dir)
    )


def extend_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add words with high document frequency to the stop list, write it and read it back."""
    input_dir = inputs.export_stop_list(spark, data_dir)
    output_dir = scratch_folder(spark, "stop_list")
    return stop_list.extend_stop_list(
        inputs.read_text_articles(spark, data_dir), input_dir, output_dir
    )
