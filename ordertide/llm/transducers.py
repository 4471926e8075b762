"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# The candidate (symbol, weight) pairs for one word.
WeightedSymbols = Sequence[tuple[str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: Sequence[dict[str, tuple[int, str, float]]]
    final_weights: Sequence[float]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], tuple[Hashable, str, float] | None],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start``. ``transition`` returns None if no arc exists."""
        alphabet = list(alphabet)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                if arc := transition(state, symbol):
                    target, output, weight = arc
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs[-1][symbol] = (state_ids[target], output, weight)
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(
            pair: tuple[int, int], symbol: str
        ) -> tuple[Hashable, str, float] | None:
            arc = self.arcs[pair[0]].get(symbol)
            other_arc = arc and other.arcs[pair[1]].get(arc[1])
            return other_arc and (
                (arc[0], other_arc[0]),
                other_arc[1],
                arc[2] * other_arc[2],
            )

        def final_weight(pair: tuple[int, int]) -> float:
            return self.final_weights[pair[0]] * other.final_weights[pair[1]]

        return self.build(
            sorted({symbol for arcs in self.arcs for symbol in arcs}),
            (0, 0),
            transition,
            final_weight,
        )

    def total_weight(self, words: Iterable[WeightedSymbols]) -> float:
        """Sum the path weights over all candidate symbol sequences for ``words``, using the forward algorithm."""
        state_weights = {0: 1.0}
        for candidates in words:
            prev_weights, state_weights = state_weights, {}
            for state, weight in prev_weights.items():
                for symbol, symbol_weight in candidates:
                    if arc := self.arcs[state].get(symbol):
                        state_weights[arc[0]] = (
                            state_weights.get(arc[0], 0.0)
                            + weight * symbol_weight * arc[2]
                        )
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
