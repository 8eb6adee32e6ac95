"""Regular expressions as minimal byte automata.

``compile_rules`` parses a set of expressions, joins them into one
non-deterministic automaton, makes it deterministic by subset construction and
merges equivalent states by partition refinement. The result is a transition
array of states x 256 bytes and, per state, a bit mask of the rules that accept.

Supported syntax: literals, escapes (``\\xHH``, ``\\.``), classes with ranges and
negation, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``, ``{n,}``, ``{n,m}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np


class _Parser:
    """Recursive descent to nested tuples: ('set', bytes), ('cat', ...), ('or', ...), ('rep', node, least, most)."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def parse(self) -> tuple:
        tree = self._choice()
        if self.at < len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {self.text!r}")
        return tree

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._sequence())
        return options[0] if len(options) == 1 else ("or", *options)

    def _sequence(self) -> tuple:
        parts = []
        while self._peek() not in ("", "|", ")"):
            parts.append(self._repeated(self._atom()))
        return ("cat", *parts)

    def _repeated(self, node: tuple) -> tuple:
        found = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(self.text, self.at)
        if not found:
            return node
        self.at = found.end()
        if found[1] is None:
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[found[0]]
        else:
            least = int(found[1])
            most = int(found[3]) if found[3] else None if found[2] else least
        return ("rep", node, least, most)

    def _atom(self) -> tuple:
        c = self._peek()
        if c == "(":
            self.at += 1
            tree = self._choice()
            if self._peek() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            self.at += 1
            return tree
        if c == "[":
            return self._byte_class()
        return ("set", frozenset([self._byte()]))

    def _byte(self) -> int:
        c = self._peek()
        self.at += 1
        if c == "\\":
            c = self._peek()
            self.at += 1
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        if not c or ord(c) > 127:
            raise ValueError(f"only ASCII is supported: {self.text!r}")
        return ord(c)

    def _byte_class(self) -> tuple:
        self.at += 1
        negated = self._peek() == "^"
        self.at += negated
        members: set[int] = set()
        while self._peek() != "]":
            low = high = self._byte()
            if self._peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.at += 1
                high = self._byte()
            members.update(range(low, high + 1))
        self.at += 1
        return ("set", frozenset(range(256)) - members if negated else frozenset(members))


def _reverse(tree: tuple) -> tuple:
    kind = tree[0]
    if kind == "cat":
        return ("cat", *(_reverse(x) for x in reversed(tree[1:])))
    if kind == "or":
        return ("or", *(_reverse(x) for x in tree[1:]))
    return ("rep", _reverse(tree[1]), *tree[2:]) if kind == "rep" else tree


class _Network:
    """Non-deterministic automaton: per state its free moves and one optional byte set with a target."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Append ``tree`` behind ``start`` and return its last state."""
        kind = tree[0]
        if kind == "set":
            here, end = self.state(), self.state()
            self.free[start].append(here)
            self.step[here] = (tree[1], end)
            return end
        if kind == "cat":
            for part in tree[1:]:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "or":
            for option in tree[1:]:
                self.free[self.add(option, start)].append(end)
            return end
        _, node, least, most = tree
        for _ in range(least):
            start = self.add(node, start)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(node, loop)].append(loop)
            start = loop
        else:
            for _ in range(most - least):
                self.free[start].append(end)
                start = self.add(node, start)
        self.free[start].append(end)
        return end

    def closure(self, states: list[int]) -> set[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen


@dataclass(frozen=True)
class Automaton:
    """Deterministic automaton; state 0 is the start, ``dead`` (if any) accepts nothing ever after."""

    moves: np.ndarray
    accepts: np.ndarray
    dead: int

    def rows(self) -> list[list]:
        """Rows that point to each other: ``row[byte]`` is the next row, ``row[256]`` its rule mask."""
        rows: list[list] = [[] for _ in self.accepts]
        for row, targets, mask in zip(rows, self.moves.tolist(), self.accepts.tolist()):
            row.extend(rows[t] for t in targets)
            row.append(mask)
        return rows

    def longest(self, data: bytes, start: int, stop: int, step: int = 1) -> int | None:
        """Where the longest match from ``start`` ends, without reading ``stop``; None if there is none."""
        state, found, at = 0, start if self.accepts[0] else None, start
        moves, accepts = self.moves, self.accepts
        while at != stop:
            state = moves[state, data[at]]
            at += step
            if state == self.dead:
                break
            if accepts[state]:
                found = at
        return found


def _minimal(moves: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that accept alike and move to merged states alike, until nothing splits."""
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    names = np.full(group.max() + 1, -1)
    first = np.unique(group, return_index=True)[1]
    order = np.argsort(np.where(first == first[group[0]], -1, first))  # the start state comes first
    names[order] = np.arange(len(order))
    kept = first[order]
    moves, accepts = names[group[moves[kept]]], accepts[kept]
    alone = (moves == np.arange(len(moves))[:, None]).all(1) & (accepts == 0)
    return Automaton(moves.astype(np.int32), accepts, int(np.flatnonzero(alone)[0]) if alone.any() else -1)


def compile_rules(patterns: list[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all patterns; ``anywhere`` lets a match begin at any byte."""
    net = _Network()
    root = net.state()
    ends = {}
    for i, pattern in enumerate(patterns):
        tree = _Parser(pattern).parse()
        begin = net.state()
        net.free[root].append(begin)
        ends[net.add(_reverse(tree) if backwards else tree, begin)] = 1 << i
    if anywhere:
        loop = net.state()
        net.free[root].append(loop)
        net.step[loop] = (frozenset(range(256)), root)

    # Bytes that every set treats alike share a column.
    sets = list({s[0] for s in net.step if s})
    _, sample, column = np.unique(
        np.array([[b in s for s in sets] for b in range(256)]), axis=0, return_index=True, return_inverse=True
    )
    # State sets are bit masks of the states that read a byte or accept.
    telling = [s for s in range(len(net.step)) if net.step[s] or s in ends]
    bit = {s: 1 << i for i, s in enumerate(telling)}
    reach = lambda s: sum(bit[x] for x in net.closure([s]) if x in bit)
    steps = [
        (reach(net.step[s][1]), [c for c, b in enumerate(sample.tolist()) if b in net.step[s][0]]) if net.step[s] else (0, [])
        for s in telling
    ]
    start = reach(root)
    number, queue, table = {start: 0}, [start], []
    for states in queue:
        row = [0] * len(sample)
        left = states
        while left:
            low = left & -left
            left ^= low
            target, columns = steps[low.bit_length() - 1]
            for c in columns:
                row[c] |= target
        for target in row:
            if target not in number:
                number[target] = len(queue)
                queue.append(target)
        table.append([number[t] for t in row])
    accepts = np.array([sum(mask for s, mask in ends.items() if states & bit[s]) for states in queue])
    return _minimal(np.array(table)[:, column.ravel()], accepts)
