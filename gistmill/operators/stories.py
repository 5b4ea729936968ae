"""Cluster articles into stories by shared keywords and summarize each story."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import subsets_of_size
from gistmill.operators.components import connected_components
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import collect_in_order, top_k_per_group
from gistmill.operators.summaries import SUMMARY_SIZE
from gistmill.operators.tfidf import N_KEYWORDS, top_keywords
from gistmill.operators.vocabulary import assign_term_ids
from gistmill.session import partitions_for_load
from gistmill.sources.scratch import materialize, materialize_with_aggregates
from gistmill.validation import require_at_least

MIN_SHARED = 5
# Target number of keyword subsets sorted per task.
TASK_SUBSETS = 2**21


def _link_identical_term_sets(term_sets: DataFrame) -> tuple[DataFrame, Lookup]:
    """Link each row with duplicate ``terms`` to the smallest ``line_id`` in its group."""
    groups = term_sets.groupBy("terms").agg(
        F.min("line_id").alias("root"), F.count("*").alias("n")
    )
    root_lookup = Lookup.compute(groups.filter("n > 1").drop("n"), "terms")
    return (
        root_lookup.attach(term_sets).select(F.col("line_id").alias("node"), "root"),
        root_lookup,
    )


def _link_by_term_subsets(
    term_sets: DataFrame, min_shared: int, n_keywords: int
) -> DataFrame:
    """Link the articles sharing each ``min_shared``-term subset to their smallest ``line_id``.

    Each article is replicated to every keyword that could be the rarest in such a subset. Subsets
    are generated and compared within that keyword's partition, so they are shuffled only for hot
    keywords that would overload a single task.
    """
    term_sets, (n_sets,) = materialize_with_aggregates(
        term_sets.select("line_id", "terms"), F.count("*")
    )
    n_tasks = partitions_for_load(
        term_sets.sparkSession, n_sets * math.comb(n_keywords, min_shared), TASK_SUBSETS
    )
    candidates = (
        term_sets.select("*", F.posexplode("terms").alias("place", "rarest"))
        .filter(F.col("place") >= min_shared - 1)
        .select("line_id", "rarest", F.slice("terms", 1, F.col("place")).alias("terms"))
    )
    load = F.col("count") * math.comb(n_keywords - 1, min_shared - 1)
    hot_keys = Lookup.compute(
        candidates.groupBy("rarest").count().filter(load > TASK_SUBSETS), "rarest"
    )

    def explode_subsets(join_type: str, partition_key: str) -> DataFrame:
        subsets = F.array(F.slice("terms", 1, 0))
        if min_shared > 1:
            subsets = subsets_of_size(F.col("terms"), min_shared - 1, n_keywords - 1)
        partitioned = hot_keys.attach(candidates, join_type).repartition(
            n_tasks, partition_key
        )
        return partitioned.withColumn("terms", F.explode(subsets))

    root = F.min("line_id").over(Window.partitionBy("rarest", "terms")).alias("root")
    links = explode_subsets("left_anti", "rarest").select(
        F.col("line_id").alias("node"), root
    )
    if hot_keys.n_rows:
        full_subset = F.array_append("terms", F.col("rarest")).alias("terms")
        hot_key_links, _ = _link_identical_term_sets(
            explode_subsets("left_semi", "line_id").select("line_id", full_subset)
        )
        links = links.union(hot_key_links)
    return links.filter(F.col("node") != F.col("root"))


def find_stories(
    articles: DataFrame,
    vocabulary: Lookup,
    min_shared: int = MIN_SHARED,
    n_keywords: int = N_KEYWORDS,
) -> DataFrame:
    """Return ``(id, story_id, keywords)`` for each article in a story. Input ids must be unique.

    Articles that share at least ``min_shared`` keywords are linked. A story is a connected
    component, identified by its smallest id. No pairwise comparison is needed: articles with the
    same ``min_shared`` keywords form a clique, so linking each to the first yields the same
    components.
    """
    require_at_least(1, min_shared=min_shared)
    ranked = top_keywords(
        articles, assign_term_ids(vocabulary), n_keywords, keep=["id"]
    )
    article_keywords = materialize(
        ranked.groupBy("line_id", "id").agg(
            collect_in_order("term").alias("keywords"),
            F.sort_array(F.collect_list("term_id")).alias("terms"),
        )
    )
    term_sets = article_keywords.select("line_id", "terms").filter(
        F.size("terms") >= min_shared
    )
    duplicate_links, root_lookup = _link_identical_term_sets(term_sets)
    distinct_sets = root_lookup.attach(term_sets, "left").filter(
        F.coalesce("root", "line_id") == F.col("line_id")
    )
    subset_links = _link_by_term_subsets(distinct_sets, min_shared, n_keywords)

    components = connected_components(duplicate_links.union(subset_links.distinct()))
    members = components.renamed(node="line_id").attach(
        article_keywords, "left", spread_by=None
    )
    members = members.withColumn("root", F.coalesce("root", "line_id"))
    stories = members.groupBy("root").agg(
        F.min("id").alias("story_id"), F.count("*").alias("n")
    )
    story_members = Lookup.compute(stories.filter("n > 1"), "root").attach(members)
    return story_members.select("id", "story_id", "keywords")


def describe_stories(
    members: DataFrame,
    summaries: DataFrame,
    n_keywords: int = N_KEYWORDS,
    size: int = SUMMARY_SIZE,
) -> DataFrame:
    """Summarize each story as ``(story_id, n_ids, keywords, sentence_list)``.

    Takes the output of ``find_stories`` and the summaries of its articles. Keywords are ranked by
    article count, then by term. The summary contains the ``size`` distinct sentences that match the
    most keywords, with ties broken by id and position. Every limit is applied before its shuffle,
    so a story never has to be collected in one task, however large it is.
    """
    story_terms = members.select("story_id", F.explode("keywords").alias("term"))
    story_terms = story_terms.groupBy("story_id", "term").count()
    top_terms = top_k_per_group(
        story_terms, ["story_id"], [F.desc("count"), "term"], n_keywords
    )
    story_keywords = top_terms.groupBy("story_id").agg(
        collect_in_order("term").alias("keywords")
    )
    story_sizes = members.groupBy("story_id").agg(F.count("*").alias("n_ids"))
    stories = Lookup.compute(story_sizes.join(story_keywords, "story_id"), "story_id")

    member_summaries = summaries.select("id", "sentence_list").join(
        members.select("id", "story_id"), "id"
    )
    sentences = (
        stories.attach(member_summaries, spread_by="id")
        .select(
            "story_id",
            "id",
            "keywords",
            F.posexplode("sentence_list").alias("pos", "tokens"),
        )
        .filter(F.size("tokens") > 0)
        .withColumn("n_hits", F.size(F.array_intersect("keywords", "tokens")))
        .drop("keywords")
    )
    order_by = [F.desc("n_hits"), "id", "pos"]
    deduplicated = top_k_per_group(sentences, ["story_id", "tokens"], order_by, 1).drop(
        "rank"
    )
    top_sentences = top_k_per_group(deduplicated, ["story_id"], order_by, size)
    story_summaries = top_sentences.groupBy("story_id").agg(
        collect_in_order("tokens").alias("sentence_list")
    )
    joined = stories.rows.join(story_summaries, "story_id", "left")
    return joined.withColumn("sentence_list", F.coalesce("sentence_list", F.array()))
