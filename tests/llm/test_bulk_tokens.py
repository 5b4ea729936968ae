import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gistmill.llm.kernels import bulk_tokens, tokens
from gistmill.llm.kernels.batches import iter_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

WHITE_SPACE = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
PIECES = st.sampled_from(
    [" ", "  ", " the", "a", "'s", "12", "é", "«", "—", "の", "😀", "!", "\x00"]
)
TEXTS = st.none() | st.lists(PIECES | st.just(" ") | st.sampled_from(WHITE_SPACE)).map(
    "".join
)


def assert_matches_per_document_encoding(column: pa.Array, tokenizer) -> None:
    expected = [tokenizer.encode_document(text).tolist() for text in iter_texts(column)]
    assert [
        ids.tolist() for ids in bulk_tokens.encode_documents(column, tokenizer)
    ] == expected
    assert bulk_tokens.document_lengths(column, tokenizer).to_pylist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(TEXTS), st.sampled_from([1, 30, 10_000]), st.sampled_from([8, 10_000]))
def test_bulk_encoding_matches_per_document_encoding(
    tokenizer, texts, block_bytes, chunk_chars
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bulk_tokens, "BLOCK_BYTES", block_bytes)
        patch.setattr(tokens, "STRETCH_CHARS", chunk_chars)
        assert_matches_per_document_encoding(pa.array(texts, pa.string()), tokenizer)


@pytest.mark.parametrize(
    "texts", [[], [None], ["", ""], ["a  ", "b", " ", "c"], EDGE_CASE_TEXTS]
)
def test_handles_edge_case_texts(tokenizer, texts):
    assert_matches_per_document_encoding(pa.array(texts, pa.string()), tokenizer)


def test_handles_invalid_utf8_in_sliced_column(tokenizer):
    # Deliberately corrupted for this test.
    column = pa.array([b"skipped", b"cut \xe2\x80 off \xff", b" \xc3"]).view(
        pa.string()
    )
    assert_matches_per_document_encoding(column.slice(1), tokenizer)


def test_respects_custom_split_pattern():
    tokenizer = tokens.Tokenizer.load(pattern=r"\S+\s*|\s+")
    assert_matches_per_document_encoding(
        pa.array([prose(1), " " + prose(2), prose(1)]), tokenizer
    )
