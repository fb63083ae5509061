"""A double-array trie (Aoe, 1989) with vectorised prefix search from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_LABELS = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which byte ``b`` transitions from node ``n`` to node ``base[n] + b`` if ``check[base[n] + b] == n``.

    Node 0 is the root. ``value`` holds the value of the key ending at each node, or -1 for a non-terminal node.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth first from non-empty keys, using first-fit allocation for each node's children."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * _LABELS)
        first_free = _LABELS
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied.extend(bytes(occupied.rindex(1) + 2 * _LABELS - len(occupied)))
            min_label = min(children)
            slot = first_free = occupied.index(0, first_free)
            while any(occupied[slot - min_label + label] for label in children):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - min_label
            for label, group in children.items():
                child = base[node] + label
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + _LABELS, fill_value, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, -1))

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find all keys that are prefixes of each non-empty ``data[start:end]``.

        Yields (indices into ``starts``, values), shortest keys first.
        """
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int32)
        positions = starts
        while len(active):
            children = self.base[nodes] + data[positions]
            matched = np.flatnonzero(self.check[children] == nodes)
            active = active[matched]
            nodes = children[matched]
            positions = positions[matched] + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values >= 0)
            yield active[terminal], values[terminal]
            remaining = np.flatnonzero(positions < ends[active])
            active = active[remaining]
            nodes = nodes[remaining]
            positions = positions[remaining]
