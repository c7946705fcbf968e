"""Regular expressions compiled into minimal deterministic automata over bytes.

Supported: ASCII literals, escapes (also ``\\xHH``), classes, groups, ``|`` and the
quantifiers ``? * + {m} {m,} {m,n}``. Every rule becomes a small nondeterministic
automaton; subset construction joins any number of them into one deterministic
automaton whose states tell which rules have matched, and merging of equivalent states
makes it minimal.
"""

from __future__ import annotations

import numpy as np

CASES = {c: {c, c ^ 32} for c in (*range(65, 91), *range(97, 123))}


class _Graph:
    """Edges (from, bytes or None, to) of one expression, with its first and last node."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.text, self.at, self.fold = pattern, 0, ignore_case
        self.edges: list[tuple[int, frozenset[int] | None, int]] = []
        self.nodes = 0
        self.first, self.last = self.either()
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")

    def node(self) -> int:
        self.nodes += 1
        return self.nodes - 1

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> tuple[int, int]:
        a, b = self.node(), self.node()
        while True:
            first, last = self.sequence()
            self.edges += [(a, None, first), (last, None, b)]
            if self.peek() != "|":
                return a, b
            self.take()

    def sequence(self) -> tuple[int, int]:
        first = last = self.node()
        while self.peek() not in ("", "|", ")"):
            start = self.at
            part = self.atom()
            end = self.at
            low, high = self.repeats()
            after = self.at
            for i in range(max(low, high or 1, 1)):
                if i:
                    self.at = start  # a fresh copy of the repeated part
                    part = self.atom()
                    assert self.at == end
                self.edges.append((last, None, part[0]))
                if i >= low:
                    self.edges.append((part[0], None, part[1]))
                last = part[1]
            if high is None:
                self.edges.append((part[1], None, part[0]))
            self.at = after
        return first, last

    def repeats(self) -> tuple[int, int | None]:
        c = self.peek()
        if c in ("?", "*", "+"):
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[c]
        if c != "{":
            return 1, 1
        body = self.text[self.at + 1:self.text.index("}", self.at)]
        self.at += len(body) + 2
        low, comma, high = body.partition(",")
        return int(low), int(high) if high else (None if comma else int(low))

    def atom(self) -> tuple[int, int]:
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            inner = self.either()
            if self.peek() != ")":
                raise ValueError(f"missing ) in {self.text!r}")
            self.take()
            return inner
        found = self.members() if c == "[" else {self.literal(c)}
        if self.fold:
            found = {y for x in found for y in CASES.get(x, {x})}
        a, b = self.node(), self.node()
        self.edges.append((a, frozenset(found), b))
        return a, b

    def literal(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
            if c.isalnum():
                raise ValueError(f"unsupported escape \\{c}")
        elif c in ".^$*+?{":
            raise ValueError(f"unsupported {c!r}")
        return ord(c)

    def members(self) -> set[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self.peek() != "]":
            c = self.take()
            low = self.literal(c) if c == "\\" else ord(c)
            high = low
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                c = self.take()
                high = self.literal(c) if c == "\\" else ord(c)
            found |= set(range(low, high + 1))
        self.take()
        return set(range(256)) - found if negated else found


def compile_rules(rules: list[tuple[str, bool]], backwards: bool, anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """(transitions, accepts) of one minimal automaton for all (pattern, ignore case) rules.

    ``transitions[state, byte]`` is the next state; state 0 is the start. Bit r of
    ``accepts[state]`` says that rule r has matched. ``backwards`` reads texts from
    their end, and ``anywhere`` lets a match begin at every byte.
    """
    steps: dict[int, list[tuple[frozenset[int], int]]] = {}
    free: dict[int, list[int]] = {}
    begin, finish, base = [], {}, 0
    for r, (pattern, fold) in enumerate(rules):
        g = _Graph(pattern, fold)
        for a, on, b in g.edges:
            a, b = (b, a) if backwards else (a, b)
            if on is None:
                free.setdefault(base + a, []).append(base + b)
            else:
                steps.setdefault(base + a, []).append((on, base + b))
        first, last = (g.last, g.first) if backwards else (g.first, g.last)
        begin.append(base + first)
        finish[base + last] = 1 << r
        base += g.nodes

    def closure(nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for x in free.get(todo.pop(), ()):
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(x for x in seen if x in steps or x in finish)

    # bytes that no rule tells apart share one column
    sets = list({on for out in steps.values() for on, _ in out})
    looks = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {look: i for i, look in enumerate(dict.fromkeys(looks))}
    column = np.array([kinds[look] for look in looks])
    sample = [looks.index(look) for look in kinds]

    start = closure(begin)
    numbers, order, rows = {start: 0}, [start], []
    for state in order:
        row = []
        for b in sample:
            to = closure({t for x in state for on, t in steps.get(x, ()) if b in on})
            to = to | start if anywhere else to
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({finish[x] for x in s if x in finish}) for s in order], dtype=np.int64)

    # states stay together while they accept the same rules and lead to the same groups
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == groups.max():
            break
        groups = finer
    first_of = np.unique(groups, return_index=True)[1]
    rank = np.argsort(np.argsort(first_of))  # the start state keeps number 0
    members = first_of[np.argsort(first_of)]
    return rank[groups[table[members]]][:, column].astype(np.int32), accepts[members]
