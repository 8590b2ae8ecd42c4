"""Deterministic weighted transducers, with composition and compilation into a single transition table."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """`arc(state, symbol)` returns the next state, output symbol and weight. Weights are summed along a path."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def then(self, second: Transducer) -> Transducer:
        """Compose this transducer with `second`, which consumes its output."""

        def composed_arc(states, symbol):
            first_state, first_output, first_weight = self.arc(states[0], symbol)
            second_state, second_output, second_weight = second.arc(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight + second_weight,
            )

        return Transducer((self.start, second.start), composed_arc)


class TransducerCascade:
    """A transducer cascade compiled into a transition table of reachable states, so each symbol costs one lookup."""

    def __init__(self, transducers: Iterable[Transducer], n_symbols: int):
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._table: list[list[Arc]] = []
        for state in states:
            arcs = [composed.arc(state, symbol) for symbol in range(n_symbols)]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            self._table.append(
                [
                    (state_ids[next_state], int(output), weight)
                    for next_state, output, weight in arcs
                ]
            )

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol, beginning at the start state."""
        state = 0
        for symbol in symbols:
            state, output, weight = self._table[state][symbol]
            yield output, weight
