"""Sequence packing of documents into token id matrices for training."""

import io
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.llm.columns import document_id, text_or_empty
from gistmill.llm.kernels import matrices
from gistmill.llm.kernels.batches import bind_settings
from gistmill.llm.kernels.tokens import Tokenizer
from gistmill.validation import require_at_least

MATRIX_SCHEMA = (
    "shard long, matrix int, n_sequences int, n_tokens long, input_ids binary, "
    "position_ids binary, cu_seqlens array<int>, doc_ids array<long>, token_starts array<long>"
)
# Rows are large, so use small row groups to limit writer and reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def token_matrices(
    documents: DataFrame,
    sequence_length: int = 2048,
    sequences_per_matrix: int = 32,
    tokenizer: Tokenizer | None = None,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize documents and pack them by best-fit decreasing, returning one row per matrix.

    ``input_ids`` and ``position_ids`` are ``n_sequences`` by ``sequence_length`` matrices in
    NumPy's ``.npy`` format. In row-major order, a matrix is a series of segments: segment ``i``
    spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``, and its position ids restart at 0. It holds
    the tokens of document ``doc_ids[i]`` from offset ``token_starts[i]``, or, where both are null,
    the padding at the end of a sequence. ``n_tokens`` excludes padding.

    Only documents longer than a sequence are split, and splitting is lossless. Every document ends
    with an end-of-text token; null or empty text yields only that token. Rows are not deduplicated,
    null ids are packed like any other, and ties in length are broken by id.

    Chunks are hash-partitioned into shards that each cover about ``shard_bytes`` of text. Text is
    tokenized once, and the token ids are shuffled instead of the text.
    """
    require_at_least(
        1,
        sequence_length=sequence_length,
        sequences_per_matrix=sequences_per_matrix,
        shard_bytes=shard_bytes,
    )
    tokenizer = tokenizer or Tokenizer.load()
    n_bytes = documents.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 1
    shard = F.pmod(
        F.xxhash64(*matrices.CHUNK_SCHEMA.names),
        F.lit(math.ceil(n_bytes / shard_bytes)),
    )

    split = bind_settings(
        matrices.cut_documents, tokenizer=tokenizer, length=sequence_length
    )
    pack = bind_settings(
        matrices.pack_shard,
        length=sequence_length,
        n_rows=sequences_per_matrix,
        dtype=tokenizer.dtype,
        padding=tokenizer.padding,
        schema=to_arrow_schema(StructType.fromDDL(MATRIX_SCHEMA)),
    )
    texts = documents.select(document_id(), "text")
    chunks = texts.mapInArrow(
        split, "doc_id long, token_start long, ids binary, salt long"
    )
    return (
        chunks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack, MATRIX_SCHEMA)
    )


def write_matrices(df: DataFrame, path: str) -> None:
    """Write matrices to a new Parquet directory. Spark's committer prevents duplicates on retry."""
    df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read the matrices written by ``write_matrices``."""
    return spark.read.schema(MATRIX_SCHEMA).parquet(path)


def load_matrix(npy_bytes: bytes) -> np.ndarray:
    """Deserialize an ``input_ids`` or ``position_ids`` value into a NumPy array."""
    return np.load(io.BytesIO(npy_bytes))
