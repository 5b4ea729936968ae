"""Pack documents into training sequences of several allowed lengths."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.llm.columns import document_id, token_count
from gistmill.llm.kernels import variable_bins
from gistmill.llm.kernels.batches import bind_settings
from gistmill.llm.kernels.tokens import Tokenizer
from gistmill.sources.scratch import materialize_with_aggregates
from gistmill.validation import require_above, require_at_least

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
CHUNKS_PER_SHARD = 4096
CHUNK_SCHEMA = "doc_id long, token_start long, n_tokens int"
PLACEMENT_SCHEMA = f"{CHUNK_SCHEMA}, sequence_id long, capacity int, offset int"


def sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_span: float = 32768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in units of one token's dense-layer cost.

    ``overhead`` is a fixed cost per sequence. Attention cost is quadratic in the length and equals
    the dense-layer cost at ``attention_span`` tokens.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign ``(doc_id, n_tokens)`` rows to sequences using variable-capacity best-fit bin packing.

    ``costs`` maps each allowed length to its cost. The result has one row per chunk: ``n_tokens``
    tokens of the document, starting at ``token_start``, are placed at ``offset`` in sequence
    ``sequence_id``, whose length is ``capacity``. A document is split into several chunks only if
    it exceeds the maximum length, and no tokens are dropped.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard``, which are packed
    independently. This bounds task memory and makes the placement of distinct rows independent of
    the input partitioning. Ties in length are broken by id. Rows whose length is null or below 1
    produce no chunks. Duplicate rows are spread across shards and placed once per occurrence, and a
    null id is treated like any other.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    require_at_least(1, lengths=len(costs), pieces_per_shard=pieces_per_shard)
    require_above(0, length=min(costs), cost=min(costs.values()))
    max_length = F.lit(max(costs)).cast("long")

    doc_lengths = lengths.select(
        document_id(), F.col("n_tokens").cast("long").alias("total")
    )
    chunk_starts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, max_length)
    chunks = doc_lengths.filter("total > 0").withColumn(
        "token_start", F.explode(chunk_starts)
    )
    n_tokens = F.least(F.col("total") - F.col("token_start"), max_length).cast("int")
    chunks, (n_chunks,) = materialize_with_aggregates(
        chunks.select("doc_id", "token_start", n_tokens.alias("n_tokens")), F.count("*")
    )

    n_shards = max(math.ceil(n_chunks / pieces_per_shard), 1)
    salted = chunks.mapInArrow(variable_bins.add_salts, f"{CHUNK_SCHEMA}, salt long")
    sharded = salted.withColumn(
        "shard", F.pmod(F.xxhash64(*salted.columns), F.lit(n_shards))
    )
    pack_shard = bind_settings(variable_bins.pack_shard, costs=costs)
    return sharded.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    tokenizer: Tokenizer | None = None,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Run ``pack_lengths`` on the documents' token counts. No text is shuffled.

    Every document ends with an end-of-text token, so a null or empty text counts as one token.
    """
    lengths = documents.select("doc_id", token_count(tokenizer).alias("n_tokens"))
    return pack_lengths(lengths, costs, pieces_per_shard)
