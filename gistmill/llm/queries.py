"""Predefined queries that run each operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.chat import rotate_perspectives
from gistmill.llm.columns import token_count
from gistmill.llm.licenses import distinct_labels, scan_licenses
from gistmill.llm.mixing import (
    Mixture,
    TemperedTarget,
    fit_mixture,
    is_sampled,
    keyword_topic,
)
from gistmill.llm.near_duplicates import near_duplicate_classes
from gistmill.llm.packing import pack_documents
from gistmill.llm.quality_classifier import classify_quality, fit_quality_model
from gistmill.llm.quality_rules import apply_quality_rules, fit_ratio_model
from gistmill.llm.secrets import find_secrets
from gistmill.llm.tables import is_held_out, read_documents, scan, read_training_labels
from gistmill.llm.token_matrices import read_matrices, token_matrices, write_matrices
from gistmill.operators.joins import Lookup
from gistmill.sources.scratch import materialize, scratch_folder

MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.5),
}
MIX_KEEP_SHARE = 0.6


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in sequences of 512 to 8,192 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, at 0.8 similarity on five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def stored_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed matrices of token ids, and return the rows read back."""
    path = scratch_folder(spark, "token-matrices")
    write_matrices(token_matrices(read_documents(spark, data_dir)), path)
    return read_matrices(spark, path)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by known kind, a hash of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_kinds = ("assign", "access", "hex")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mix_profile(documents: DataFrame) -> DataFrame:
    """Select each document's id, mixture dimensions and token count."""
    return documents.select(
        "doc_id",
        "source",
        "lang",
        keyword_topic().alias("topic"),
        token_count().alias("n_tokens"),
    )


def fit_corpus_mixture(profile: DataFrame) -> Mixture:
    """Fit a mixture that keeps 60% of tokens and partly balances sources, languages and topics."""
    return fit_mixture(profile, MIX_TARGETS, MIX_KEEP_SHARE)


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, topic, token count, probability and sampled flag."""
    profile = materialize(mix_profile(read_documents(spark, data_dir)))
    weighted = fit_corpus_mixture(profile).weigh(profile)
    return weighted.withColumn("kept", is_sampled(F.col("probability")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return rotate_perspectives(scan(spark, data_dir, "conversations"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's literal licence phrase positions, and all licences with their spans."""
    literal_spans = F.filter("spans", lambda span: span["literal"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(literal_spans).cast("long").alias("n_base"),
        F.array_min(literal_spans["word_start"]).alias("first_word"),
        F.array_max(literal_spans["word_start"]).alias("last_word"),
        F.array_join(distinct_labels(literal_spans), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document with a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    scored = classify_quality(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using the positively labelled documents as the trusted corpus."""
    documents = read_documents(spark, data_dir)
    positive_ids = (
        read_training_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    trusted = Lookup.measure(positive_ids, "doc_id").attach(
        documents, "left_semi", None
    )
    return apply_quality_rules(documents, fit_ratio_model(trusted, documents))
