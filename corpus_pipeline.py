"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All stages except the last return the retained documents with their input columns.
"""

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.mixing import keyword_topic, sample_mixture
from gistmill.llm.near_duplicates import drop_near_duplicates
from gistmill.llm.packing import pack_documents
from gistmill.llm.quality_classifier import drop_low_quality, fit_quality_model
from gistmill.llm.queries import fit_corpus_mixture, mix_profile
from gistmill.llm.secrets import redact_secrets
from gistmill.llm.tables import scan, repartition_small_input, read_training_labels
from gistmill.session import build_session
from gistmill.sources.scratch import scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and filter out low-quality documents.

    Null text is treated as empty. If no documents are labelled, all documents are retained.
    """
    docs = repartition_small_input(docs)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and empty texts count as duplicates of each other. Rows with a null id are retained.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and recompute ``n_chars``. Null text stays null."""
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return redact_secrets(repartition_small_input(docs)).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target proportions of sources, languages and topics.

    A null source or language is a separate category, and null text counts as one token.
    """
    docs = repartition_small_input(docs)
    return sample_mixture(
        docs, fit_corpus_mixture(mix_profile(docs)), {"topic": keyword_topic()}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in a training sequence. Null text counts as one token."""
    return pack_documents(repartition_small_input(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final sequence assignments.

    Each result is written as Parquet to ``<output>/<stage>`` and read back for the next stage.
    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = posixpath.join(output, name)
        result.write.parquet(path, compression="zstd")
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
