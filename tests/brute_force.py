"""Slow, plain-Python reference implementations of the jobs, for small inputs."""

import json
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

TRIM_CHARS = "".join(map(chr, range(0x21)))


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def stop_words(data_dir: str) -> set[str]:
    entries = (
        row["word"].strip(TRIM_CHARS).lower() for row in load(data_dir, "stop_words")
    )
    return {entry for entry in entries if entry and not entry.startswith("#")}


def title_tokens(title: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (title or "").lower()))


def split_words(line: str) -> list[str]:
    return [word for word in re.split("[ \r\n]", line) if word]


class DocumentTermMatrix:
    """Dense document-term count matrix for the text articles in a data directory."""

    def __init__(self, data_dir: str, without=frozenset(), fit_on=lambda article: True):
        self.articles = [
            row for row in load(data_dir, "keyword_articles") if row["content"]
        ]
        bags = [
            Counter(
                w
                for w in row["words"] or []
                if w is not None and w.lower() not in without
            )
            for row in self.articles
        ]
        doc_freq = Counter(
            term for row, bag in zip(self.articles, bags) if fit_on(row) for term in bag
        )
        self.column = {
            term: i
            for i, term in enumerate(term for term in doc_freq if doc_freq[term] >= 4)
        }
        self.row = {article["line_id"]: i for i, article in enumerate(self.articles)}
        self.counts = np.zeros((len(bags), len(self.column)))
        for i, bag in enumerate(bags):
            for term in bag.keys() & self.column.keys():
                self.counts[i, self.column[term]] = bag[term]
        self.df = (self.counts > 0).sum(axis=0)
        self.tfidf = self.counts * np.log((len(bags) + 1) / (self.df + 1))


def cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    return unit_vectors @ unit_vectors.T


def area_under_curve(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def extract_phrases(text: str, stopwords: set[str]) -> list[str]:
    """Scan each clause character by character, splitting on the longest matching stop word."""
    candidates = []
    for clause in re.split(r"""[.!?,;:\t\\"()'’–]|\s-\s""", text, flags=re.ASCII):
        clause, pos = clause.lower(), 0
        candidates.append("")
        while pos < len(clause):
            prev_char = clause[pos - 1] if pos else " "
            match_lengths = [
                len(word)
                for word in stopwords
                if clause.startswith(word, pos)
                and not (
                    prev_char.isalpha() or prev_char.isdecimal() or prev_char == "_"
                )
                and not re.match("[a-z0-9_-]", clause[pos + len(word) :])
            ]
            if match_lengths:
                candidates.append("")
            else:
                candidates[-1] += clause[pos]
            pos += max(match_lengths, default=1)
    return [
        phrase for candidate in candidates if (phrase := candidate.strip(TRIM_CHARS))
    ]


def link_weights(sentences: list[list[str]], threshold: float = 0.5) -> np.ndarray:
    bags = [Counter(tokens) for tokens in sentences]
    weights = np.zeros((len(bags), len(bags)))
    for i, j in zip(*np.triu_indices(len(bags), 1)):
        if overlap := (bags[i] & bags[j]).total():
            scale = math.log(bags[i].total()) + math.log(bags[j].total())
            weights[i, j] = weights[j, i] = overlap / scale if scale else math.inf
    return np.where(weights > threshold, weights, 0)


def sentence_scores(
    sentences, threshold=0.5, tolerance=0.001
) -> tuple[list[float], int]:
    """Apply the dense transition matrix until no score changes by more than ``tolerance``."""
    weights = link_weights(sentences, threshold)
    totals = weights.sum(axis=1)
    active = np.flatnonzero(np.isfinite(totals) & (totals > 0))
    transition = 0.15 * np.eye(len(sentences))
    transition[np.ix_(active, active)] += (
        0.85 * weights[np.ix_(active, active)] / totals[active]
    )
    history = [np.ones(len(sentences)), transition.sum(axis=1)]
    while not np.allclose(history[-1], history[-2], rtol=0, atol=tolerance):
        history.append(transition @ history[-1])
    return np.where(history[-1] < 1e-300, 0, history[-1]).tolist(), len(history) - 1


def components(sentences: list[list[str]]) -> list[int]:
    reachable = (link_weights(sentences) > 0) | np.eye(len(sentences), dtype=bool)
    for _ in range(len(sentences).bit_length()):
        reachable = reachable @ reachable
    return [int(row.argmax()) for row in reachable]


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str:
    if isinstance(value, list):
        return (
            "nested_array" if any(isinstance(item, list) for item in value) else "array"
        )
    type_names = {type(None): "null", bool: "boolean", str: "string", dict: "object"}
    return type_names.get(type(value), "number")


def _is_text(value, depth: int = 0) -> bool:
    """Return whether the value is a string nested in ``depth`` list levels, allowing nulls anywhere."""
    if value is None or depth == 0:
        return value is None or isinstance(value, str)
    return isinstance(value, list) and all(_is_text(item, depth - 1) for item in value)


def parse_article(line: str | None) -> tuple:
    """Parse a raw line into ``(status, id, title, content, words, sentence_list)``."""
    null_fields = (None,) * 5
    if not (line or "").strip(" \t"):
        return "blank", *null_fields
    if (record := parse_json_object(line)) is None:
        return "malformed", *null_fields
    article_id, title, words, content = map(
        record.get, ("id", "title", "words", "content")
    )
    type_checks = [
        _is_text(article_id) or type(article_id) is int,
        _is_text(title),
        _is_text(words, 1),
        _is_text(content) or _is_text(content, 2),
    ]
    if not all(type_checks):
        return "bad_type", *null_fields
    if article_id is None or content is None:
        return "no_id" if article_id is None else "no_content", *null_fields
    if isinstance(content, str):
        return "text", str(article_id), title, content, words, None
    return "sentences", str(article_id), title, None, words, content
