"""Column expressions for documents, including UDFs that wrap the text functions in ``kernels``."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gistmill.llm.kernels.batches import make_text_mapper, bind_settings
from gistmill.llm.kernels.bulk_tokens import document_lengths
from gistmill.llm.kernels.tokens import Tokenizer


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def deterministic_uniform(seed: int = 0) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``seed`` and ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_id()), 11) / 2.0**53


def apply_text_udf(
    func: Callable[[str], Any], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF. Only that column is serialized to Python.

    The UDF is marked nondeterministic so that Catalyst does not re-evaluate it for each filter on
    its result.
    """
    data_type = DataType.fromDDL(result_type)
    text_udf = F.arrow_udf(make_text_mapper(func, to_arrow_type(data_type)), data_type)
    return text_udf.asNondeterministic()(text_col)


def token_count(tokenizer: Tokenizer | None = None) -> Column:
    """Count the tokens in each row's ``text``, including the end-of-text token."""
    count_tokens = bind_settings(
        document_lengths, tokenizer=tokenizer or Tokenizer.load()
    )
    return F.arrow_udf(count_tokens, "long").asNondeterministic()("text")
