"""Union-find forests, which let a task report connected components without emitting every edge."""

import numpy as np


def union_trees(parent: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``(src, dst)`` pair and compress paths so every node points to its root."""
    while (parent[src] != parent[dst]).any():
        roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
