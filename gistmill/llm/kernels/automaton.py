"""A generalised suffix automaton over the words of multiple templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every substring (contiguous word sequence) of any template.

    Each state represents the substrings with the same set of end positions. ``longest`` is the
    length of its longest substring, ``link`` is its suffix link, ``moves`` holds its transitions,
    and ``ends`` lists its end positions as ``(template index, exclusive end index)``.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]) -> None:
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.longest = [0]
        for words in templates:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for template_idx, words in enumerate(templates):
            for end, (state, _) in enumerate(self.matching_statistics(words), 1):
                while state > 0:
                    self.ends[state].append((template_idx, end))
                    state = self.link[state]

    def _add_state(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _state_after(self, source: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``source`` followed by ``word``.

        Clones the target state if necessary.
        """
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add_state(
            self.longest[source] + 1, self.link[target], {**self.moves[target]}
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self.moves[state]:
            return self._state_after(state, word)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._state_after(state, word)
        return new_state

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.moves[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def places(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map template end positions to the length of the longest matching suffix ending there."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths
