"""A generalised suffix automaton (Blumer et al., 1985) that accepts every token substring of a set of templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton with at most two states per template token. Substrings in a state share their end positions.

    For each state, ``moves`` holds the transitions, ``longest`` the length of the longest substring, ``link`` the
    suffix link, and ``ends`` the end positions as (template index, exclusive end offset) pairs.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.longest, self.link = [0], [-1]
        for template in templates:
            state = 0
            for token in template:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_index, template in enumerate(templates):
            for position, state, _ in self.matching_statistics(template):
                while state:
                    self.ends[state].append((template_index, position + 1))
                    state = self.link[state]

    def _add_state(
        self, transitions: dict[Hashable, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1

    def _solid_target(self, state: int, token: Hashable) -> int:
        """Return the target of the ``token`` transition, cloning it if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        self.link[target] = self._add_state(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = self.link[target]
            state = self.link[state]
        return self.link[target]

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._solid_target(state, token)
        new_state = self._add_state({}, self.longest[state] + 1, 0)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each token that occurs in a template.

        Makes a single pass over the input, in amortised constant time per token.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        vocabulary = self.moves[0]
        state = length = 0
        for position, token in enumerate(tokens):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            yield position, state, length
