"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def normalize_text(text):
    return (text or "").lower().strip(" ")


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_indices = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in deletion_indices
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def count_cooccurrences(basket_items) -> Counter:
    """For each ordered pair of items, count the baskets that contain both."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


def page_rank(weights: Counter, damping: float = 0.85) -> dict:
    node_index = {
        node: index for index, node in enumerate({node for node, _ in weights})
    }
    matrix = np.zeros((len(node_index), len(node_index)))
    for (node, neighbor), weight in weights.items():
        matrix[node_index[node], node_index[neighbor]] = weight
    coefficients = np.eye(len(node_index)) - damping * matrix / matrix.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
    )
    return dict(zip(node_index, scores))
