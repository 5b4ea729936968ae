"""A byte-level BPE tokenizer that can be serialized and sent to executors."""

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Words are by far the most common matches, and no
# other alternative starts the same way, so they are tried first.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'(?:[sdmt]|ll|ve|re)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a pre-token, so long texts are encoded in chunks.
STRETCH_CHARS = 2**14


def _find_chunk_end(text: str, start: int) -> int:
    """Find the chunk end, preferring a space before a word, where the pattern splits anyway."""
    limit = start + STRETCH_CHARS
    if limit >= len(text):
        return len(text)
    space_index = text.rfind(" ", start + 1, limit)
    while space_index > 0 and text[space_index + 1].isspace():
        space_index = text.rfind(" ", start + 1, space_index)
    return space_index if space_index > 0 else limit


@dataclass
class Tokenizer:
    """A tokenizer for a vocabulary in tiktoken's rank format. Special ids follow the last rank."""

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        vocab_size = len(self.rank_lines.splitlines())
        self.end_of_text, self.padding, self.turn_start, self.turn_end = range(
            vocab_size, vocab_size + 4
        )
        self.dtype = np.dtype("<u2" if self.turn_end < 2**16 else "<u4")

    def __getstate__(self) -> dict:
        cached_attrs = ("encoding", "token_bytes")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a rank file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_bytes().strip(), pattern)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The encoder, built on first use."""
        entries = map(bytes.split, self.rank_lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each non-special token, indexed by token id."""
        return np.array(
            list(map(len, self.encoding.decode_tokens_bytes(range(self.end_of_text))))
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, treating special token strings as ordinary text."""
        ids, start = [], 0
        while start < len(text):
            end = _find_chunk_end(text, start)
            ids += self.encoding.encode_ordinary(text[start:end])
            start = end
        return ids

    def encode_document(self, text: str) -> np.ndarray:
        """Encode text as token ids and append ``end_of_text``."""
        return np.array([*self.encode(text), self.end_of_text], self.dtype)

    def document_length(self, text: str) -> int:
        """Return the number of tokens that ``encode_document`` produces."""
        return len(self.encode(text)) + 1

    def decode(self, ids) -> str:
        """Decode token ids to text, skipping special tokens."""
        return self.encoding.decode(
            [int(token) for token in ids if token < self.end_of_text]
        )
