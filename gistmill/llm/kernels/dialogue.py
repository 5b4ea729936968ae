"""Render the turns of a dialogue from each participant's perspective."""

import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

from gistmill.llm.kernels.batches import iter_texts
from gistmill.llm.kernels.tokens import Tokenizer

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_UNSAFE_IN_NAME = re.compile(r"[\s%<>|]")
_BATCH_TOKENS = 2**19


class _Turn(NamedTuple):
    window: tuple[int | None, int]
    speaker: str
    text: str
    is_carried: bool
    must_show: bool


def _format_role_header(speaker: str, perspective: str | None, system: str) -> str:
    if speaker == perspective:
        return "assistant"
    if speaker == system:
        return "system"
    name = _UNSAFE_IN_NAME.sub(lambda match: quote(match[0]), speaker)
    return f"user name={name}" if speaker else "user"


def _render_perspectives(
    turns: list[tuple[str, str]], tokenizer: Tokenizer, system: str, must_show: bool
) -> Iterator[dict]:
    """Render ``(speaker, text)`` turns once per participant, tokenizing each text only once.

    If there are no participants and ``must_show`` is set, yield one record with a null perspective.
    """
    encoded_bodies = [
        [*tokenizer.encode(text), tokenizer.turn_end] for _, text in turns
    ]
    newline_ids = tokenizer.encode("\n")
    participants = sorted({speaker for speaker, _ in turns} - {"", system})
    for perspective in participants or ([None] if must_show else []):
        rendered = []
        n_chars = 0
        spans = []
        ids = []
        mask = []
        for (speaker, text), body_ids in zip(turns, encoded_bodies):
            header = f"{_format_role_header(speaker, perspective, system)}\n"
            rendered.append(f"{TURN_START}{header}{text}{TURN_END}\n")
            is_assistant = speaker == perspective
            if is_assistant:
                start = n_chars + len(TURN_START) + len(header)
                spans.append((start, start + len(text) + len(TURN_END)))
            n_chars += len(rendered[-1])
            header_ids = [tokenizer.turn_start, *tokenizer.encode(header)]
            ids += header_ids + body_ids + newline_ids
            mask += (
                [False] * len(header_ids)
                + [is_assistant] * len(body_ids)
                + [False] * len(newline_ids)
            )
        yield {
            "perspective": perspective,
            "n_turns": len(turns),
            "text": "".join(rendered),
            "loss_spans": spans,
            "input_ids": ids,
            "loss_mask": mask,
        }


def _iter_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[_Turn]:
    for batch in batches:
        keys = zip(batch["conv_id"].to_pylist(), batch["window"].to_pylist())
        flags = batch["is_carried"].to_pylist(), batch["must_show"].to_pylist()
        yield from map(
            _Turn, keys, iter_texts(batch["speaker"]), iter_texts(batch["text"]), *flags
        )


def _parts(
    window_turns: Iterable[_Turn], system: str, max_turns: int
) -> Iterator[list[_Turn]]:
    """Split a window's turns, excluding carried-over ones, into chunks of up to ``max_turns``.

    Each chunk is prefixed with the preceding system turns, deduplicated by text.
    """
    system_turns = {}
    for is_carried, group in itertools.groupby(
        window_turns, lambda turn: turn.is_carried
    ):
        for turns in itertools.batched(group, max_turns):
            if not is_carried:
                yield [*system_turns.values(), *turns]
            for turn in turns:
                if turn.speaker == system:
                    system_turns.pop(turn.text, None)
                    system_turns[turn.text] = turn


def render(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    system: str,
    max_turns: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Render a partition's sorted turns, buffering up to ``max_turns`` plus the system turns."""
    buffer, n_tokens = [], 0
    for (conv_id, window), group in itertools.groupby(
        _iter_turns(batches), lambda turn: turn.window
    ):
        for part, turns in enumerate(_parts(group, system, max_turns)):
            messages = [(turn.speaker, turn.text) for turn in turns]
            for record in _render_perspectives(
                messages, tokenizer, system, turns[-1].must_show
            ):
                buffer.append(
                    {"conv_id": conv_id, "window": window, "part": part, **record}
                )
                n_tokens += len(record["input_ids"])
                if n_tokens >= _BATCH_TOKENS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_tokens = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
