"""A double-array trie (Aoe 1989) with vectorized prefix matching from many start positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_FAN_OUT = 256
# Free slots more than this far behind the last used slot are only filled by single-child nodes.
_SEARCH_DEPTH = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` moves on byte ``b`` to slot ``s = base[n] + b`` if ``check[s] == n``.

    Node 0 is the root. ``value`` holds the value of the key that ends at each node, or -1 if none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, mapping: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        used = bytearray(b"\1" * _FAN_OUT)
        base, check, value = {}, {}, {}
        first_free, end = _FAN_OUT, _FAN_OUT
        stack = [(0, 0, sorted(mapping))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = mapping[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            used.extend(bytes(end + 2 * _FAN_OUT - len(used)))
            first_free, min_byte = used.index(0, first_free), min(children)
            slot = used.index(
                0,
                (
                    max(first_free, end - _SEARCH_DEPTH)
                    if len(children) > 1
                    else first_free
                ),
            )
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.index(0, slot + 1)
            base[node] = slot - min_byte
            for byte, child_keys in children.items():
                child = base[node] + byte
                used[child], check[child], end = 1, node, max(end, child + 1)
                stack.append((child, depth + 1, child_keys))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(end + _FAN_OUT, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, -1))

    def matches(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray):
        """Return ``(start, end, value)`` arrays of all keys found at a start, within its limit."""
        results = [(starts[:0], starts[:0], self.value[:0])]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            slots = self.base[nodes] + data[ends]
            valid, ends = self.check[slots] == nodes, ends + 1
            matched = np.flatnonzero(valid & (self.value[slots] >= 0))
            results.append((starts[matched], ends[matched], self.value[slots[matched]]))
            active = np.flatnonzero(valid & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            nodes = slots[active]
        return tuple(np.concatenate(arrays) for arrays in zip(*results))
