"""Repair a conversation's role order at minimum cost using dynamic programming.

Valid orders are defined by a state machine whose state is the most recent role. Each turn keeps its
role or is relabelled. It is then either merged into the previous message, if the roles match, or
starts a new message, preceded by any empty messages needed to make the transition valid.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, TypeVar

START = ""
# Maps each role to the roles that may follow it.
ALTERNATING_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}

Label = TypeVar("Label")
# Source state -> target state -> (transition cost, label).
Transitions = Mapping[str, Mapping[str, tuple[float, Label]]]


class TurnEdit(NamedTuple):
    """An edit to a turn: empty messages inserted before it, its role, and whether it is merged."""

    inserted: tuple[str, ...]
    role: str
    merged: bool


def find_min_cost_paths(
    start_state: str, layers: Iterable[Transitions]
) -> dict[str, tuple[float, list]]:
    """Return the minimum cost and the transition labels of the path to each reachable end state.

    A path takes one transition from each layer. Ties go to the source state that is listed first.
    """
    costs, history = {start_state: 0}, []
    for transitions in layers:
        next_costs, backpointers = {}, {}
        for state in (state for state in transitions if state in costs):
            for target, (cost, label) in transitions[state].items():
                if costs[state] + cost < next_costs.get(target, math.inf):
                    next_costs[target], backpointers[target] = costs[state] + cost, (
                        state,
                        label,
                    )
        costs = next_costs
        history.append(backpointers)

    def backtrack(state: str) -> list:
        reversed_labels = []
        for backpointers in reversed(history):
            state, label = backpointers[state]
            reversed_labels.append(label)
        return reversed_labels[::-1]

    return {state: (cost, backtrack(state)) for state, cost in costs.items()}


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, the required final role, and the cost of each edit.

    ``name_cost`` is the cost of assigning a role to a turn whose role is null or unknown.
    """

    successors: Mapping[str, Sequence[str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    last_role: str = "assistant"
    merge_cost: int = 4
    insert_cost: int = 5
    relabel_cost: int = 7
    name_cost: int = 1

    def __post_init__(self) -> None:
        if any(self.last_role not in self._routes(state) for state in self.successors):
            raise ValueError(f"Every role must be able to lead on to {self.last_role}")

    def _routes(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each role reachable from ``state`` to the intermediate roles on its shortest path."""
        routes = {}
        queue = [(role, ()) for role in self.successors[state]]
        for role, intermediates in queue:
            if role not in routes:
                routes[role] = intermediates
                queue += [
                    (successor, (*intermediates, role))
                    for successor in self.successors[role]
                ]
        return routes

    def _edits(
        self, state: str, input_role: str | None
    ) -> dict[str, tuple[float, TurnEdit]]:
        options = [
            (
                self.insert_cost * len(intermediates),
                TurnEdit(intermediates, role, False),
            )
            for role, intermediates in self._routes(state).items()
        ]
        if state != START:
            options.append((self.merge_cost, TurnEdit((), state, True)))
        change_cost = self.name_cost if input_role is None else self.relabel_cost
        by_cost_desc = sorted(options, reverse=True)
        return {
            e.role: (cost + change_cost * (e.role != input_role), e)
            for cost, e in by_cost_desc
        }

    @cached_property
    def _moves(self) -> dict[str | None, Transitions]:
        roles = [None, *(role for role in self.successors if role != START)]
        return {
            role: {s: self._edits(s, role) for s in self.successors} for role in roles
        }

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty messages to append in order to end on ``last_role``."""
        last_role = self.last_role
        return (
            () if state == last_role else (*self._routes(state)[last_role], last_role)
        )

    def repairs(
        self, start_state: str, roles: Iterable[str | None]
    ) -> dict[str, tuple[float, list]]:
        """Return the minimum cost and edits for each end state reachable from ``start_state``."""
        return find_min_cost_paths(
            start_state, (self._moves.get(role, self._moves[None]) for role in roles)
        )

    def best_end(self, paths: Mapping[str, tuple[float, list]]) -> str:
        """Return the end state with the lowest total cost, including closing messages."""
        end_states = (state for state in self.successors if state in paths)
        return min(
            end_states,
            key=lambda end: paths[end][0] + self.insert_cost * len(self.closing(end)),
        )
