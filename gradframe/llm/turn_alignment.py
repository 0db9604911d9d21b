"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

Turns are aligned to each feasible length of the alternating role sequence (Wagner and Fischer
1974). The best cost so far prunes the remaining lengths and restricts each dynamic programming
table to a diagonal band (Ukkonen 1985). Ties are broken lexicographically by the backtraced edit
script (``audit``).

Each turn is encoded as one character: the initial of its role, or ``x`` for a role outside the
grammar; uppercase if its text is truncated; and ``-`` if it must be deleted. The grammar state is
the most recent role. Long conversations are aligned in linear time by solving each block for every
pair of states. Insertions are attached to the following turn, so no edit script of a block is a
prefix of another, and a conversation's smallest script concatenates smallest scripts of its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3
UNUSABLE, OTHER_ROLE = "-", "x"

START = "^"
ALLOWED_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
STATES = "".join(ALLOWED_TRANSITIONS)
COMPLETE = START + "a"
ROLE_NAMES = {"u": "user", "a": "assistant"}

BLOCK_TURNS = 16
BLOCK_CACHE_SIZE = 1 << 16


class Repair(NamedTuple):
    """A cost and its edit script of K(eep), R(erole), D(elete) and I(nsert). Lower is better."""

    cost: int
    audit: str


def target(after: str, last: str, length: int) -> str | None:
    """Return the ``length`` roles leading from state ``after`` to ``last``, or None if infeasible."""
    if not length:
        return "" if after == last else None
    for first in ALLOWED_TRANSITIONS[after]:
        roles = (first + ("au" if first == "u" else "ua") * length)[:length]
        if roles[-1] == last:
            return roles
    return None


class _Block:
    """A block of consecutive turns. Only the final (``closing``) block may end with insertions."""

    def __init__(self, turns: str, closing: bool):
        self._turns, self._closing = turns, closing
        self._usable_before = [0, *accumulate(turn != UNUSABLE for turn in turns)]
        penalties = [
            TRUNCATED_COST * turn.isupper() for turn in turns if turn != UNUSABLE
        ]
        self._unavoidable = DELETE_COST * turns.count(UNUSABLE) + sum(penalties)
        self._deletions = [
            0,
            *accumulate(sorted(DELETE_COST - penalty for penalty in penalties)),
        ]

    def _least_extra(self, delta: int) -> float:
        """Return a lower bound on the extra cost of changing the usable turn count by ``delta``."""
        if delta >= 0:
            return INSERT_COST * delta
        return self._deletions[-delta] if -delta < len(self._deletions) else math.inf

    def _edits(
        self, i: int, j: int, roles: str
    ) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Yield ``(edit, cost, next_cell)`` for turn ``i`` and role ``j``, in ASCII order."""
        turn = self._turns[i : i + 1]
        role = roles[j : j + 1]
        if turn:
            yield "D", DELETE_COST, (i + 1, j)
        if role in ROLE_NAMES and (turn or self._closing):
            yield "I", INSERT_COST, (i, j + 1)
        if turn and turn.lower() == role:
            yield "K", TRUNCATED_COST * turn.isupper(), (i + 1, j + 1)
        elif turn and turn != UNUSABLE and role in ROLE_NAMES:
            yield "R", TRUNCATED_COST * turn.isupper() + REROLE_COST, (i + 1, j + 1)

    def _align(self, roles: str, band: list[int]) -> Repair | None:
        """Align to ``roles``, filling the table backward so ties favor the smallest edit first."""
        end = len(self._turns), len(roles)
        costs, choices = {end: 0}, {}
        for i in reversed(range(len(self._turns) + 1)):
            for j in (self._usable_before[i] + diagonal for diagonal in reversed(band)):
                for edit, cost, cell in (
                    self._edits(i, j, roles) if 0 <= j <= len(roles) else ()
                ):
                    if cost + costs.get(cell, math.inf) < costs.get((i, j), math.inf):
                        costs[i, j], choices[i, j] = cost + costs[cell], (edit, cell)
        audit, cell = "", (0, 0)
        while cell in choices:
            edit, cell = choices[cell]
            audit += edit
        return Repair(costs[0, 0], audit) if cell == end else None

    def repair(self, after: str, last: str) -> Repair | None:
        """Return the best repair from state ``after`` to ``last``, or None if there is none."""
        n_usable, best = self._usable_before[-1], None
        # Two consecutive insertions only help when moving between states without keeping any turn.
        deltas = range(-n_usable, n_usable + 3)
        for delta in sorted(deltas, key=self._least_extra):
            slack = best.cost - self._unavoidable if best else math.inf
            if self._least_extra(delta) > slack:
                break
            if (roles := target(after, last, n_usable + delta)) is not None:
                lower_bounds = {
                    d: self._least_extra(d) + self._least_extra(delta - d)
                    for d in deltas
                }
                candidate = self._align(
                    roles, [d for d in deltas if lower_bounds[d] <= slack]
                )
                best = min(filter(None, [best, candidate]), default=None)
        return best


def _compute_block_repairs(turns: str, closing: bool, after: str) -> dict[str, Repair]:
    block = _Block(turns, closing)
    end_states = COMPLETE if closing else STATES
    return {
        last: repair for last in end_states if (repair := block.repair(after, last))
    }


class Aligner:
    """Computes repairs for segments of a conversation, caching the results per block."""

    def __init__(self):
        self._of_block = lru_cache(BLOCK_CACHE_SIZE)(_compute_block_repairs)

    def repairs(
        self, turns: str, closing: bool = True, after: str = START
    ) -> dict[str, Repair]:
        """Return the best repair for each reachable end state."""
        best_by_state = {after: Repair(0, "")}
        for start in range(0, len(turns), BLOCK_TURNS):
            block = turns[start : start + BLOCK_TURNS]
            candidates = []
            is_final_block = closing and start + BLOCK_TURNS >= len(turns)
            for state, (cost, audit) in best_by_state.items():
                for last, repair in self._of_block(
                    block, is_final_block, state
                ).items():
                    candidates.append(
                        (last, Repair(cost + repair.cost, audit + repair.audit))
                    )
            best_by_state = dict(sorted(candidates, reverse=True))
        return best_by_state

    def options(self, turns: str, closing: bool) -> dict[tuple[str, str], int]:
        """Return the cost of each feasible state transition, in ASCII order of the edit scripts."""
        transitions = (
            (audit, after, last, cost)
            for after in STATES
            for last, (cost, audit) in self.repairs(turns, closing, after).items()
        )
        return {(after, last): cost for _, after, last, cost in sorted(transitions)}


def find_best_path(segment_costs: Iterable[Mapping[tuple[str, str], int]]) -> str:
    """Return the best repair's boundary states, given the ``options`` of consecutive segments."""
    costs, backpointers = {START: 0}, bytearray()
    for transition_costs in segment_costs:
        # ``costs`` is ordered by edit script, and the candidates preserve that order.
        candidates = [
            (cost + transition_costs[after, last], last, after)
            for state, cost in costs.items()
            for after, last in transition_costs
            if after == state
        ]
        by_cost = sorted(candidates, key=lambda c: c[0])
        best = {c[1]: c for c in reversed(by_cost)}
        costs = {c[1]: c[0] for c in candidates if best[c[1]] is c}
        backpointers += "".join(
            best[s][2] if s in best else " " for s in STATES
        ).encode()
    path = [min(costs, key=costs.get)]
    for offset in reversed(range(0, len(backpointers), len(STATES))):
        path.append(chr(backpointers[offset + STATES.index(path[-1])]))
    return "".join(reversed(path))


def outcome(audit: str, after: str, last: str) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's source index (None if inserted) and role (None if unchanged)."""
    source_indices = accumulate((edit != "I" for edit in audit), initial=0)
    output_turns = [
        (edit, index) for edit, index in zip(audit, source_indices) if edit != "D"
    ]
    return [
        (None if edit == "I" else index, None if edit == "K" else ROLE_NAMES[role])
        for (edit, index), role in zip(
            output_turns, target(after, last, len(output_turns)), strict=True
        )
    ]
