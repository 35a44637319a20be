"""Epsilon-free weighted finite-state transducers over the real semiring.

A path's weight is the product of its arc weights and the final weight of its last state. The
weights of alternative paths are summed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    writes: str
    to: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state ids and start state 0.

    Attributes:
        arcs: each state's outgoing arcs, keyed by input symbol.
        finals: each state's final weight.
    """

    arcs: tuple[dict[str, tuple[Arc, ...]], ...]
    finals: tuple[float, ...]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` via ``transition``."""
        state_ids, states, arcs = {start: 0}, [start], []

        def assign_target_id(arc: Arc) -> Arc:
            if arc.to not in state_ids:
                state_ids[arc.to] = len(states)
                states.append(arc.to)
            return arc._replace(to=state_ids[arc.to])

        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: tuple(
                        assign_target_id(arc)
                        for arc in transition(state, symbol)
                        if arc.weight
                    )
                    for symbol in alphabet
                }
            )
        return cls(tuple(arcs), tuple(map(final_weight, states)))

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.writes]:
                    yield Arc(
                        second.writes,
                        (first.to, second.to),
                        first.weight * second.weight,
                    )

        return Transducer.from_rule(
            self.arcs[0],
            (0, 0),
            transition,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def weights_of(self, output_symbol: str, symbols: Sequence[str]) -> list[float]:
        """Return the total weight of the paths that emit ``output_symbol`` at each input position.

        Uses the forward-backward algorithm, so it runs in linear time regardless of the path count.
        """
        forward: list[dict[int, float]] = [{0: 1.0}]
        for symbol in symbols:
            next_forward: dict[int, float] = defaultdict(float)
            for state, weight in forward[-1].items():
                for arc in self.arcs[state][symbol]:
                    next_forward[arc.to] += weight * arc.weight
            forward.append(next_forward)
        backward = {state: self.finals[state] for state in forward.pop()}
        totals = [0.0] * len(symbols)
        for position in reversed(range(len(symbols))):
            current_backward = dict.fromkeys(forward[position], 0.0)
            for state, weight in forward[position].items():
                for arc in self.arcs[state][symbols[position]]:
                    current_backward[state] += arc.weight * backward[arc.to]
                    if arc.writes == output_symbol:
                        totals[position] += weight * arc.weight * backward[arc.to]
            backward = current_backward
        return totals
