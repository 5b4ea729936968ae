"""Find licence templates in a text by computing matching statistics and chaining long matches."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from gistmill.llm.kernels.automaton import SuffixAutomaton

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()


def license_words(text: str) -> list[bytes]:
    """Split text into lowercased, UTF-8 encoded words."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class Template(NamedTuple):
    """Text that identifies a licence. A ``literal`` phrase is reported on every full match."""

    label: str
    text: str
    literal: bool = False


class MatchChain(NamedTuple):
    """Successive matches of a template, in both template and text order. Ends are exclusive."""

    covered: int
    template: int
    start: int
    end: int
    template_start: int
    template_end: int


class LicenseMatcher:
    """Scans texts for templates, in time linear in the text length."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        template_words = [license_words(template.text) for template in templates]
        if not all(template_words):
            raise ValueError("every template needs at least one word")
        self.templates = list(templates)
        self.sizes = [len(words) for words in template_words]
        self.automaton = SuffixAutomaton(template_words)
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        # Short templates differ by only a word or two (e.g. a version), so require a full match.
        self.needed = [
            size if template.literal or size <= 3 * min_match else min_match
            for template, size in zip(templates, self.sizes)
        ]
        self.shortest = min(self.needed, default=1)
        self.known_runs = re.compile(rb"\x01{%d,}" % self.shortest)

    def _matches(self, words: list[bytes]) -> list[MatchChain]:
        """Return the maximal exact matches that meet their template's minimum match length.

        Out-of-vocabulary words reset the automaton, so only runs of known words are fed to it.
        """
        match_lengths: dict[tuple[int, int, int], int] = {}
        is_known = bytes(map(self.automaton.moves[0].__contains__, words))
        for run in self.known_runs.finditer(is_known):
            statistics = self.automaton.matching_statistics(
                words[run.start() : run.end()]
            )
            for end, (state, n_matched) in enumerate(statistics, run.start() + 1):
                if n_matched < self.shortest:
                    continue
                occurrences = self.automaton.places(state, n_matched, self.shortest)
                for (template, template_end), length in occurrences.items():
                    match_lengths[template, end - length, template_end - length] = (
                        length
                    )
        return [
            MatchChain(
                length,
                template,
                start,
                start + length,
                template_start,
                template_start + length,
            )
            for (template, start, template_start), length in sorted(
                match_lengths.items()
            )
            if length >= self.needed[template]
        ]

    def _continued(self, chain: MatchChain, match: MatchChain) -> MatchChain | None:
        gaps = match.start - chain.end, match.template_start - chain.template_end
        n_new_words = match.covered + min(0, *gaps)
        if n_new_words <= 0 or max(gaps) > self.max_gap:
            return None
        return chain._replace(
            covered=chain.covered + n_new_words,
            end=match.end,
            template_end=match.template_end,
        )

    def _chains(self, matches: Iterable[MatchChain]) -> Iterator[MatchChain]:
        """Yield the highest-coverage chain ending at each match."""
        chains_by_template: dict[int, list[MatchChain]] = defaultdict(list)
        for match in matches:
            active = chains_by_template[match.template]
            active[:] = [
                chain for chain in active if match.start - chain.end <= self.max_gap
            ]
            extended = filter(None, (self._continued(chain, match) for chain in active))
            active.append(max([match, *extended], key=lambda chain: chain.covered))
            yield active[-1]

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]

    def _select(
        self, chains: Iterable[MatchChain], n_words: int
    ) -> Iterator[MatchChain]:
        """Resolve overlaps by keeping the highest-scoring chain. Literal phrases are exempt."""

        def score_chain(chain: MatchChain) -> int:
            return chain.covered - (self.sizes[chain.template] - chain.covered)

        selected_mask = bytearray(n_words)
        for chain in sorted(chains, key=score_chain, reverse=True):
            if self.templates[chain.template].literal:
                yield chain
            elif selected_mask.find(1, chain.start, chain.end) < 0:
                selected_mask[chain.start : chain.end] = b"\x01" * (
                    chain.end - chain.start
                )
                yield chain

    def scan(self, text: str) -> tuple[int, float, list[tuple]]:
        """Return the word count, the highest coverage of any template and the matched spans."""
        words = license_words(text)
        chains = list(self._chains(self._matches(words)))
        candidates = [
            chain for chain in chains if self._coverage(chain) >= self.min_coverage
        ]
        selected = sorted(
            self._select(candidates, len(words)), key=lambda chain: (chain.start, chain)
        )
        boundaries = {
            index for chain in selected for index in (chain.start, chain.end - 1)
        }
        indexed_words = zip(range(max(boundaries, default=-1) + 1), WORD.finditer(text))
        char_spans = {
            index: word.span() for index, word in indexed_words if index in boundaries
        }
        spans = [
            (
                self.templates[chain.template].label,
                self.templates[chain.template].literal,
                chain.start,
                chain.end,
                char_spans[chain.start][0],
                char_spans[chain.end - 1][1],
                chain.template_start,
                chain.template_end,
                self._coverage(chain),
            )
            for chain in selected
        ]
        return len(words), max(map(self._coverage, chains), default=0.0), spans
