"""In-memory connected components for a graph that fits in a single task."""

import numpy as np


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``count - 1``."""
    parent = np.arange(count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
