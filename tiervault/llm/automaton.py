"""Regular expressions compiled to transition arrays over bytes.

``compile_patterns`` builds one automaton for several patterns: an NFA from Python's own parse of
each pattern, made deterministic by subset construction and then minimised. Patterns may use
literals, classes, groups, alternatives and greedy repeats, over ASCII.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np

LANES = 2048


class _Nfa:
    """States with byte-class moves and free moves, one end state per pattern."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Append a parsed sequence behind ``start`` and return the state it ends in."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes([(kind, value)] if kind is op.LITERAL else value, fold), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, fold)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, fold)
                end = self.state()
                self.free[start].append(end)
                if most is op.MAXREPEAT:
                    self.free[self.add(body, end, fold)].append(end)
                for _ in range(0 if most is op.MAXREPEAT else most - least):
                    start = self.add(body, start, fold)
                    self.free[start].append(end)
            else:
                raise ValueError(f"{kind} is not supported in a rule")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes(items, fold: bool) -> frozenset[int]:
    out: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            out.add(value)
        elif kind is op.RANGE:
            out |= set(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"{kind} is not supported in a class")
    if fold:
        out |= {b ^ 32 for b in out if chr(b).isalpha()}
    return frozenset(out)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + column[byte]]`` is the next state; states are multiples of ``width``.

    State 0 is the start. ``accepts[state // width]`` has bit k set where pattern k may end.
    """

    moves: np.ndarray
    column: np.ndarray
    accepts: np.ndarray
    width: int
    dead: int

    def ends(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ascending positions of the bytes with which patterns end, and the bits of these patterns, in one pass over ``data``.

        The bytes are cut into lanes that advance together. A lane first assumes the start state;
        where the lane before it ended in another, it is run again until the states agree.
        """
        steps = max(1, -(-len(data) // LANES))
        padded = np.full(LANES * steps, self.column[10], np.uint8)
        padded[: len(data)] = self.column[data]
        lanes = np.ascontiguousarray(padded.reshape(LANES, steps).T)
        state, seen = np.zeros(LANES, self.moves.dtype), np.empty((steps, LANES), self.moves.dtype)
        for t in range(steps):
            state = self.moves[state + lanes[t]]
            seen[t] = state
        at = np.flatnonzero(state[:-1]) + 1
        state = state[at - 1]
        while len(at):
            for t in range(steps):
                state = self.moves[state + lanes[t, at]]
                differs = seen[t, at] != state
                at, state = at[differs], state[differs]
                if not len(at):
                    break
                seen[t, at] = state
            inner = at < LANES - 1
            at, state = at[inner] + 1, state[inner]
        step, lane = np.nonzero(np.repeat(self.accepts != 0, self.width)[seen])
        at, patterns = lane * steps + step, self.accepts[seen[step, lane] // self.width]
        order = np.argsort(at)
        return at[order], patterns[order]

    def matches(self, data: bytes, least_tail: int = 1) -> list[tuple[int, int]]:
        """Leftmost longest matches of a single anchored pattern, none overlapping.

        Of those, only the ones are returned in which at least ``least_tail`` positions accept: for a
        pattern that ends in a repeated class, that is the length of the closing run.

        A state from which a walk once found no further end is not walked from again at the same place, so the
        time grows with the length of the data even where matches begin everywhere and never end.
        """
        columns = self.column[np.frombuffer(data, np.uint8)]
        state, accepted = np.zeros(len(columns), self.moves.dtype), np.zeros(len(columns), bool)
        for k in range(min(6, len(columns))):  # drops nearly every place where no match begins
            state[: len(columns) - k] = self.moves[state[: len(columns) - k] + columns[k:]]
            state[len(columns) - k :] = self.dead
            accepted |= self.accepts[state // self.width] != 0
        found, resume = [], 0
        hopeless: set[int] = set()
        moves, width, accepts, row = self.moves.tolist(), self.width, self.accepts.tolist(), columns.tolist()
        for start in np.flatnonzero(accepted | (state != self.dead)).tolist():
            if start < resume:
                continue
            now, end, tail, since = 0, 0, 0, []
            for at in range(start, len(row)):
                now = moves[now + row[at]]
                place = at * len(moves) + now
                if now == self.dead or place in hopeless:
                    break
                since.append(place)
                if accepts[now // width]:
                    end, tail, since = at + 1, tail + 1, []
            hopeless.update(since)
            if end:
                resume = end
                if tail >= least_tail:
                    found.append((start, end))
        return found


def compile_patterns(patterns: list[str], anchored: bool = False) -> Automaton:
    """One minimal automaton for all patterns; ``(?i)`` before one takes its letters in either case.

    An ``anchored`` automaton follows a match from its first byte as far as it goes. Otherwise a match
    may begin anywhere and is left at its earliest end, which keeps the automaton small.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends: dict[int, int] = {}
    later: dict[int, frozenset[int]] = {}
    for k, pattern in enumerate(patterns):
        parsed, first_own = _parser.parse(pattern), len(nfa.moves)
        end = nfa.add(parsed, start, bool(parsed.state.flags & re.IGNORECASE))
        ends[end] = k
        later[end] = frozenset(range(first_own, len(nfa.moves))) - {end}
    sets = {s for moves in nfa.moves for s, _ in moves}
    signature = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {s: k for k, s in enumerate(dict.fromkeys(signature))}
    column = np.array([kinds[s] for s in signature], np.uint8)
    sample = [signature.index(s) for s in kinds]

    first = nfa.closure([start])
    number, rows, order = {first: 0}, [], [first]
    for current in order:
        row = []
        for byte in sample:
            target = nfa.closure({
                to for s in current if anchored or s not in ends for allowed, to in nfa.moves[s] if byte in allowed
            })
            if not anchored:
                target = target.difference(*(later[s] for s in target if s in ends)) | first
            if target not in number:
                number[target] = len(order)
                order.append(target)
            row.append(number[target])
        rows.append(row)
    accepts = np.array([sum(1 << ends[s] for s in states if s in ends) for states in order])
    return _minimal(np.array(rows), accepts, column, number.get(frozenset(), -1))


def _minimal(rows: np.ndarray, accepts: np.ndarray, column: np.ndarray, dead: int) -> Automaton:
    """Merge states that no input tells apart, by splitting classes until none splits further."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        split = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
        if split.max() == group.max():
            break
        group = split
    first = np.unique(group, return_index=True)[1]
    rank = np.argsort(np.argsort(first))  # the start state stays 0
    keep = np.sort(first)
    width = rows.shape[1]
    moves = rank[group[rows[keep]]] * width
    dead_state = int(rank[group[dead]]) * width if dead >= 0 else -1
    return Automaton(moves.ravel().astype(np.int32), column, accepts[keep], width, dead_state)
