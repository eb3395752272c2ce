"""Minimum-cost repair of conversation signatures, memoised by shared suffix.

A signature has two characters per turn: the role's initial (``s``, ``u``, ``a``, or ``o`` for any
other) and the fault (``B`` blank, ``D`` duplicate, ``T`` truncated, or ``-``). Signatures are
inserted in reverse into a trie, so equal suffixes share one node. The cost of a suffix depends only
on the state in which the grammar ``(s?(ua)+)?`` reaches it. Each node therefore stores the
cost-to-go and best edit for all four states, for reuse by every conversation with that suffix.

The best edits before a suffix depend only on the differences between its four costs, which have few
possible combinations. Nodes with the same differences share one edit table, which keeps memory use
to about 30 bytes per node.
"""

from array import array
from dataclasses import dataclass
from itertools import product
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_SYMBOL_CODES = {
    "".join(pair): code for code, pair in enumerate(product("suao", "BDT-"))
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Next state after an inserted or relabelled turn, whose role is determined by the current state.
_EXPECTED_ROLE_TRANSITIONS = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and a truncated turn cannot pay"
            )


class _EditPath(NamedTuple):
    """The best path through one turn: the cost-to-go, the edits, and the next state.

    Edits from the same state have distinct letters, so the first letter is enough to break ties
    between audit strings.
    """

    cost: float
    edits: str
    then: int


class _BestPaths(NamedTuple):
    """The best path from each state, with costs relative to the remaining suffix's minimum cost."""

    ways: tuple[_EditPath, ...]
    least: int
    above_least: tuple[int, ...]


class SuffixAutomaton:
    """A trie of signature suffixes, built lazily as signatures are repaired.

    Node 0 is the empty suffix. Every other node prepends one symbol to its parent, ``_rest``. A
    node's children form a linked list that starts at ``_longer`` and continues via ``_sibling``.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._symbol = array("B", [0])
        self._least_behind = array("q", [0])
        self._rest, self._longer, self._sibling = (array("I", [0]) for _ in range(3))
        terminal_paths = [
            _EditPath(0 if state in _ACCEPTING_STATES else inf, "", state)
            for state in STATES
        ]
        self._choices = [self._with_insertions(terminal_paths)]
        self._tables: dict[tuple[str, tuple[int, ...]], _BestPaths] = {}

    def __len__(self) -> int:
        """Return the number of nodes: one per distinct suffix seen, including the empty suffix."""
        return len(self._choices)

    def repair(self, signature: str) -> tuple[int, str]:
        """Return the minimum cost and the lexicographically smallest audit string with that cost."""
        node = 0
        for pos in range(len(signature) - 2, -1, -2):
            node = self._node(signature[pos : pos + 2], node)
        path = self._choices[node].ways[START]
        cost = self._least_behind[node] + path.cost
        edits = [path.edits]
        while node:
            node = self._rest[node]
            path = self._choices[node].ways[path.then]
            edits.append(path.edits)
        return cost, "".join(edits)

    def _node(self, symbol: str, parent: int) -> int:
        """Get or create the node that prepends ``symbol`` to the suffix ``parent``."""
        code = _SYMBOL_CODES[symbol]
        node = self._longer[parent]
        while node and self._symbol[node] != code:
            node = self._sibling[node]
        if node:
            return node
        node = len(self._choices)
        parent_paths = self._choices[parent]
        key = symbol, parent_paths.above_least
        if key not in self._tables:
            self._tables[key] = self._before(*symbol, parent_paths.above_least)
        self._choices.append(self._tables[key])
        self._least_behind.append(self._least_behind[parent] + parent_paths.least)
        self._symbol.append(code)
        self._rest.append(parent)
        self._longer.append(0)
        self._sibling.append(self._longer[parent])
        self._longer[parent] = node
        return node

    def _before(self, role: str, fault: str, cost_to_go: tuple[int, ...]) -> _BestPaths:
        costs, best_paths = self.costs, []
        penalty = costs.truncated if fault == "T" else 0
        for state in STATES:
            candidates = [(costs.delete, "D", state)]
            if fault not in "BD":
                candidates.append(
                    (costs.rerole + penalty, "R", _EXPECTED_ROLE_TRANSITIONS[state])
                )
                if (state, role) in _TRANSITIONS:
                    candidates.append((penalty, "K", _TRANSITIONS[state, role]))
            best_paths.append(
                min(
                    _EditPath(cost + cost_to_go[target], edit, target)
                    for cost, edit, target in candidates
                )
            )
        return self._with_insertions(best_paths)

    def _with_insertions(self, paths: list[_EditPath]) -> _BestPaths:
        """Relax ``paths`` with insertions. Cycles only add cost, so one pass in this order suffices."""
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            cost, edits, next_state = paths[_EXPECTED_ROLE_TRANSITIONS[state]]
            paths[state] = min(
                paths[state],
                _EditPath(self.costs.insert + cost, "I" + edits, next_state),
            )
        min_cost = min(path.cost for path in paths)
        return _BestPaths(
            tuple(paths), min_cost, tuple(path.cost - min_cost for path in paths)
        )
