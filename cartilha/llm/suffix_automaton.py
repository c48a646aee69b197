"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of its input sequences."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """A substring index over token sequences, built in linear time with at most two states per token.

    Each state represents the substrings that share the same end positions. The longest has `length[state]` tokens,
    and `link[state]` is the suffix link to the state of the next shorter suffixes. State 0 is the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(self, length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self.length[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Scan `tokens` and yield `(end, length, state)` wherever the longest match has at least `min_length` tokens."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.length
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in transitions[0]:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state
