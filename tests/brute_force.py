"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return component_ids


def kernel_density(
    values: np.ndarray, num_points: int = 200
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute an exact Gaussian KDE using Scott's rule and return the grid, bandwidth and density."""
    grid = np.linspace(values.min(), values.max(), num_points)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return grid, bandwidth, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
