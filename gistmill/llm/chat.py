"""Convert multi-speaker dialogues into chat training examples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.llm.columns import text_or_empty
from gistmill.llm.kernels import dialogue
from gistmill.llm.kernels.batches import bind_settings
from gistmill.llm.kernels.tokens import Tokenizer
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import number_rows
from gistmill.session import get_shuffle_partitions
from gistmill.validation import require_at_least

EXAMPLE_SCHEMA = (
    "conv_id long, window long, part int, perspective string, n_turns int, text string, "
    "loss_spans array<struct<start long, end long>>, input_ids array<int>, loss_mask array<boolean>"
)


def _assign_windows(turns_df: DataFrame, max_turns: int) -> Lookup:
    """Map ``(conv_id, turn)`` to a ``window`` by rank, without moving a dialogue to one task."""
    sort_keys = ["conv_id", F.asc_nulls_last("turn")]
    ranks_df = number_rows(turns_df.select("conv_id", "turn"), sort_keys, "place")
    ranks_df = ranks_df.groupBy("conv_id", "turn").agg(F.min("place").alias("place"))
    start_ranks = Lookup.compute(
        ranks_df.groupBy("conv_id").agg(F.min("place").alias("start")), "conv_id"
    )
    window_index = F.floor((F.col("place") - F.col("start")) / max_turns).alias(
        "window"
    )
    windows_df = start_ranks.attach(ranks_df, spread_by="turn").select(
        "conv_id", "turn", window_index
    )
    return Lookup.compute(windows_df, "conv_id", "turn")


def _carry_forward_system_turns(
    system_turns_df: DataFrame, window_lookup: Lookup
) -> DataFrame:
    """Copy each distinct system message to every later window, with its most recent turn number."""
    last_windows_df = window_lookup.rows.groupBy("conv_id").agg(
        F.max("window").alias("end")
    )
    messages_df = system_turns_df.groupBy("conv_id", "speaker", "text", "window")
    messages_df = messages_df.agg(F.max("turn").alias("turn"))
    next_occurrence = F.lead("window").over(
        Window.partitionBy("conv_id", "text").orderBy("window")
    )
    return (
        Lookup.compute(last_windows_df, "conv_id")
        .attach(messages_df, spread_by="window")
        .withColumn("end", F.coalesce(next_occurrence, "end"))
        .where(F.col("window") < F.col("end"))
        .withColumn("window", F.explode(F.sequence(F.col("window") + 1, "end")))
        .drop("end")
    )


def _split_into_windows(turns_df: DataFrame, system: str, max_turns: int) -> DataFrame:
    """Add ``window`` and carry system turns into later windows, flagged as ``is_carried``.

    ``must_show`` flags the turns of a split dialogue that has a participant in any of its windows.
    """
    has_participant = F.bool_or(~F.col("speaker").isin("", system)).alias("must_show")
    turn_counts_df = turns_df.groupBy("conv_id").agg(
        F.count("*").alias("n"), has_participant
    )
    long_dialogues = Lookup.compute(
        turn_counts_df.where(F.col("n") > max_turns).drop("n"), "conv_id"
    )
    turns_df = turns_df.withColumn("is_carried", F.lit(False))
    if not long_dialogues.n_rows:
        return turns_df.withColumns({"window": F.lit(0), "must_show": F.lit(False)})

    window_lookup = _assign_windows(
        long_dialogues.attach(turns_df, "left_semi", "turn"), max_turns
    )
    turns_df = window_lookup.attach(turns_df, "left", "text")
    should_carry = (F.col("speaker") == system) & F.col("window").isNotNull()
    carried_df = _carry_forward_system_turns(
        turns_df.where(should_carry), window_lookup
    ).withColumn("is_carried", F.lit(True))
    turns_df = long_dialogues.attach(turns_df, "left", "turn").unionByName(
        carried_df, allowMissingColumns=True
    )
    return turns_df.fillna({"window": 0, "must_show": False})


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system: str = "system",
    max_turns: int = 1024,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    ``turns_df`` needs ``conv_id``, the sequence number ``turn``, ``text`` and the column named by
    ``speaker_col``. The output ``text`` is ChatML, in which the ``perspective`` speaker has the
    ``assistant`` role and the others are ``user name=...``. The ``system`` speaker keeps its role
    and gets no perspective. The loss covers the assistant's messages and their end-of-turn markers:
    ``loss_spans`` holds their end-exclusive code point offsets, and ``loss_mask`` flags them in
    ``input_ids``. Special tokens inside a message are encoded as plain text to prevent turn
    injection.

    Dialogues of up to ``max_turns`` turns are never split, regardless of numbering. Longer ones are
    split by turn rank into ``window``s of ``max_turns`` and rendered across tasks, so no task holds
    an entire long dialogue and no turn is dropped. Tied turn numbers share a rank; if they overflow
    a window, it continues in additional ``part``s. Each window and part starts with the preceding
    system turns, deduplicated by text and included in ``n_turns``. A window or part in which no
    participant speaks produces one row with a null ``perspective`` and no training targets.

    Turns are sorted by number (nulls last), then speaker, then text. Duplicate rows are kept, and
    null text is treated as empty. A null or empty speaker becomes an unnamed user with no
    perspective. Turns with a null ``conv_id`` form one dialogue. Dialogues without participants
    have no training targets and produce no rows.
    """
    require_at_least(1, max_turns=max_turns)
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("")).alias("speaker"),
        text_or_empty().alias("text"),
    )
    windowed_df = _split_into_windows(normalized_df, system, max_turns)
    partitioned_df = windowed_df.repartition(
        get_shuffle_partitions(turns_df.sparkSession), "conv_id", "window"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id",
        "window",
        F.desc("is_carried"),
        F.asc_nulls_last("turn"),
        "speaker",
        "text",
    )
    render = bind_settings(
        dialogue.render,
        tokenizer=tokenizer or Tokenizer.load(),
        system=system,
        max_turns=max_turns,
        schema=to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA)),
    )
    return sorted_df.mapInArrow(render, EXAMPLE_SCHEMA)
