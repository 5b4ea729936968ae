"""The batch jobs as commands. Each reads a folder of numbered shards and writes to a folder."""

import argparse
import posixpath
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gistmill.jobs import (
    analyze,
    ingest,
    keywords,
    stop_list,
    stories,
    summarize,
    topics,
    word_count,
)
from gistmill.jobs.summarize import SummarySettings
from gistmill.operators.lda import TopicSettings, save_model, topic_terms
from gistmill.operators.stopwords import MIN_SHARE
from gistmill.operators.stories import MIN_SHARED
from gistmill.operators.tfidf import N_KEYWORDS
from gistmill.operators.topics import fit_report
from gistmill.operators.vocabulary import MIN_DF
from gistmill.session import build_session
from gistmill.sources import files
from gistmill.sources.shards import with_line_ids


def _run_summarize(spark: SparkSession, args: Namespace) -> None:
    """Keep each sentence article's most central sentences."""
    settings = SummarySettings(args.size, args.threshold, args.tolerance)
    written_shards = summarize.summarize_shards(
        spark,
        args.input,
        args.output,
        args.shards,
        settings,
        args.resume,
        args.wave_bytes,
    )
    print(f"shards written: {written_shards}")


def _run_keywords(spark: SparkSession, args: Namespace) -> None:
    """Store each text article's TF-IDF keywords or RAKE key phrases."""
    keywords.extract_keywords(
        spark,
        args.method,
        args.input,
        args.output,
        stop_list_path=args.stop_list,
        k=args.count,
        min_df=args.min_df,
        shards=args.shards,
    )


def _run_keyword_report(spark: SparkSession, args: Namespace) -> None:
    """Write each text article's title beside its keywords, as JSON Lines."""
    files.require_absent(spark, args.output)
    report = keywords.report_keywords(
        spark, args.input, args.min_df, args.count, args.shards
    )
    report.write.json(args.output)


def _run_key_phrases(spark: SparkSession, args: Namespace) -> None:
    """Write all phrases of each text article with their rank and score, as JSON Lines."""
    files.require_absent(spark, args.output)
    phrases = keywords.find_key_phrases(
        spark, args.input, args.stop_list, shards=args.shards
    )
    phrases.write.json(args.output)


def _run_topics(spark: SparkSession, args: Namespace) -> None:
    """Fit a topic model; write it, its leading terms and its fit to model/, terms/ and fit/."""
    files.require_absent(spark, args.output)
    settings = TopicSettings(args.topics, args.iterations, seed=args.seed)
    model, bags = topics.learn_topics(
        spark, args.input, args.stop_list, settings, args.shards
    )
    articles = keywords.read_text_articles(spark, args.input, args.shards)
    save_model(model, posixpath.join(args.output, "model"))
    topic_terms(model, args.terms).write.json(posixpath.join(args.output, "terms"))
    fit_report(model, bags, articles).write.json(posixpath.join(args.output, "fit"))


def _run_assign_topics(spark: SparkSession, args: Namespace) -> None:
    """Write each text article's leading topic under a saved model, as JSON Lines."""
    files.require_absent(spark, args.output)
    topics.infer_topics(spark, args.model, args.input, args.shards).write.json(
        args.output
    )


def _run_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words of raw text and write (word,count) lines."""
    word_count.count_shards(spark, args.input, args.output, args.shards)


def _run_merge_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Add the word counts of new shards to stored totals."""
    print(
        f"shards merged: {word_count.merge_shards(spark, args.input, args.output, args.shards)}"
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Sort raw JSON lines into one table per article shape, and quarantine the bad ones."""
    ingest.ingest_shards(spark, args.input, args.output, args.shards)


def _run_analyze(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw JSON lines, and give each good one its keywords and phrases, or its summary."""
    analyze.ingest_and_analyze(
        spark, args.input, args.output, args.stop_list, args.shards
    )


def _run_stop_list(spark: SparkSession, args: Namespace) -> None:
    """Write a stop list that adds the most widespread words of the text articles to a given one."""
    articles = keywords.read_text_articles(spark, args.input, args.shards)
    stop_words = stop_list.extend_stop_list(
        articles, args.stop_list, args.output, args.min_share
    )
    print(f"words added: {stop_words.filter(stop_words.source == 'corpus').count()}")


def _run_stories(spark: SparkSession, args: Namespace) -> None:
    """Group the text articles into stories; write members/ and, with summaries, stories/."""
    texts = ingest.scan_articles(spark, args.input, ingest.TEXT_ARTICLES, args.shards)
    sentences = ingest.scan_articles(
        spark, args.sentences or args.input, ingest.SENTENCE_ARTICLES
    )
    stories.summarize_stories(
        with_line_ids(texts), with_line_ids(sentences), args.output, args.min_shared
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="gistmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "input", help="folder of numbered shards, or a pattern with *"
        )
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--shards", type=int, nargs="+", help="read only these shards"
        )
        return subparser.add_argument

    stop_list_help = (
        "file with one stop word per line, in place of Spark's English list"
    )
    min_df_help = "fewest articles that a term must occur in"

    add_arg = add_command("summarize", _run_summarize)
    add_arg(
        "--size",
        type=int,
        default=SummarySettings.size,
        help="sentences to keep, plus ties",
    )
    add_arg(
        "--threshold",
        type=float,
        default=SummarySettings.threshold,
        help="weight of a link",
    )
    add_arg(
        "--tolerance",
        type=float,
        default=SummarySettings.tolerance,
        help="last score change",
    )
    add_arg(
        "--resume", action="store_true", help="complete the output of a stopped run"
    )
    add_arg("--wave-bytes", type=int, help="size up to which small shards run together")

    add_arg = add_command("keywords", _run_keywords)
    add_arg(
        "--method",
        choices=keywords.METHODS,
        default="tfidf",
        help="how to choose keywords",
    )
    add_arg("--count", type=int, default=N_KEYWORDS, help="keywords per article")
    add_arg("--min-df", type=int, default=MIN_DF, help=min_df_help)
    add_arg("--stop-list", help=stop_list_help)

    add_arg = add_command("keyword-report", _run_keyword_report)
    add_arg("--count", type=int, default=N_KEYWORDS, help="keywords per article")
    add_arg("--min-df", type=int, default=MIN_DF, help=min_df_help)

    add_arg = add_command("key-phrases", _run_key_phrases)
    add_arg("--stop-list", help=stop_list_help)

    add_arg = add_command("topics", _run_topics)
    add_arg(
        "--topics", type=int, default=TopicSettings.n_topics, help="number of topics"
    )
    add_arg(
        "--iterations",
        type=int,
        default=TopicSettings.n_iterations,
        help="passes to make",
    )
    add_arg(
        "--seed",
        type=int,
        default=TopicSettings.seed,
        help="seed of the starting point",
    )
    add_arg("--terms", type=int, default=20, help="terms to list per topic")
    add_arg("--stop-list", help=stop_list_help)

    add_arg = add_command("assign-topics", _run_assign_topics)
    add_arg(
        "--model", required=True, help="the model/ folder written by the topics command"
    )

    add_arg = add_command("analyze", _run_analyze)
    add_arg("--stop-list", help=stop_list_help)

    add_arg = add_command("stop-list", _run_stop_list)
    add_arg("--stop-list", help=stop_list_help)
    add_arg(
        "--min-share",
        type=float,
        default=MIN_SHARE,
        help="share of articles with a stop word",
    )

    add_arg = add_command("stories", _run_stories)
    add_arg(
        "--sentences",
        help="shards in the sentence shape, unless the input was ingested",
    )
    add_arg(
        "--min-shared",
        type=int,
        default=MIN_SHARED,
        help="keywords that link two articles",
    )

    add_command("word-count", _run_word_count)
    add_command("merge-word-counts", _run_merge_word_counts)
    add_command("ingest", _run_ingest)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    try:
        args.run(spark, args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"gistmill: {error}\n")
