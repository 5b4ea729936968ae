"""Batch tokenization that encodes each distinct word only once per block of documents.

A *word* starts at a space followed by a non-whitespace character and ends before the next such
space. The split pattern never produces a token that crosses these boundaries, so a text's token ids
are the concatenation of its words' token ids.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gistmill.llm.kernels.batches import iter_texts
from gistmill.llm.kernels.tokens import SPLIT_PATTERN, Tokenizer

BLOCK_BYTES = 2**23
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class _EncodedBlock(NamedTuple):
    """A dictionary-encoded block of texts.

    Text ``i`` is ``words[bounds[i]:bounds[i + 1]]``, and word ``w`` has the token ids ``ids[w]``.
    """

    bounds: np.ndarray
    words: np.ndarray
    ids: pa.LargeListArray


def _offsets(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _word_starts(
    data: np.ndarray, text_offsets: np.ndarray, tokenizer: Tokenizer
) -> np.ndarray:
    """Return a mask of the bytes that start a word in the concatenated texts.

    The mask is all false for a custom split pattern, which may use different boundaries.
    """
    is_start = np.zeros(len(data) + 1, bool)
    if tokenizer.pattern == SPLIT_PATTERN:
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_start[space_offsets] = ~_WHITESPACE_LEAD_BYTE_MASK[data[1:][space_offsets]]
        is_start[text_offsets - 1] = False
    return is_start


def _encode_words(
    words: pa.LargeBinaryArray, tokenizer: Tokenizer
) -> pa.LargeListArray:
    """Encode words in concatenated chunks and return the token ids of each word.

    A new chunk starts only at the first word of a text, which has no leading space to delimit it.
    """
    offsets = _offsets(words)
    data = words.buffers()[2].to_pybytes()
    continues_chunk = _word_starts(np.frombuffer(data, np.uint8), offsets, tokenizer)[
        offsets
    ]
    chunks = (
        data[start:end].decode()
        for start, end in pairwise([0, *offsets[~continues_chunk]])
    )
    ids = np.concatenate(
        [np.array(tokenizer.encode(chunk), tokenizer.dtype) for chunk in chunks]
    )
    token_ends = np.cumsum(tokenizer.token_bytes[ids])
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_ends, offsets, "right"), ids
    )


def _encode_block(texts: list[bytes], tokenizer: Tokenizer) -> _EncodedBlock:
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = _word_starts(np.frombuffer(data, np.uint8), text_offsets, tokenizer)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    ids = _encode_words(words.dictionary, tokenizer)
    return _EncodedBlock(
        np.searchsorted(word_offsets, text_offsets), words.indices.to_numpy(), ids
    )


def _blocks(column: pa.Array, tokenizer: Tokenizer) -> Iterator[_EncodedBlock]:
    texts, n_bytes = [], 0
    for text in iter_texts(column):
        texts.append(text.encode())
        n_bytes += len(texts[-1])
        if n_bytes >= BLOCK_BYTES:
            yield _encode_block(texts, tokenizer)
            texts, n_bytes = [], 0
    if texts:
        yield _encode_block(texts, tokenizer)


def encode_documents(column: pa.Array, tokenizer: Tokenizer) -> Iterator[np.ndarray]:
    """Yield each text's token ids, matching ``tokenizer.encode_document``. Null counts as empty."""
    end_of_text = np.array([tokenizer.end_of_text], tokenizer.dtype)
    for block in _blocks(column, tokenizer):
        word_tokens = block.ids.take(block.words)
        ids = word_tokens.values.to_numpy()
        offsets = word_tokens.offsets.to_numpy()[block.bounds]
        for start, end in pairwise(offsets):
            yield np.concatenate([ids[start:end], end_of_text])


def document_lengths(column: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Compute ``tokenizer.document_length`` for each text without materializing its token ids."""
    lengths = [np.empty(0, np.int64)]
    for block in _blocks(column, tokenizer):
        token_offsets = np.append(
            0, np.cumsum(block.ids.value_lengths().to_numpy()[block.words])
        )
        lengths.append(np.diff(token_offsets[block.bounds]) + 1)
    return pa.array(np.concatenate(lengths))
