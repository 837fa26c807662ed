"""Small Newton-boosted trees on binned features.

Fitted on a bounded sample of rows in the driver; used for the additive quality
model and for judging personal-data candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """A leaf with ``value``, or a split: bins up to ``cut`` of ``feature`` go left."""

    value: float = 0.0
    feature: int = -1
    cut: int = 0
    left: Node | None = None
    right: Node | None = None


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cut points between bins of about equal weight; few for features of few values."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, i], side="left") for i, e in enumerate(edges)], axis=1)


def fit_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, features: list[int], depth: int,
    least: float = 5.0, smooth: float = 1.0,
) -> Node:
    """A tree of up to ``depth`` splits a path that uses ``features`` only."""
    total_g, total_h = gradient.sum(), hessian.sum()
    leaf = Node(value=float(-total_g / (total_h + smooth)))
    if depth == 0 or len(bins) < 2 * least:
        return leaf
    best, gain = None, 1e-6
    for feature in features:
        column = bins[:, feature]
        g, h = np.cumsum(np.bincount(column, gradient)), np.cumsum(np.bincount(column, hessian))
        count = np.cumsum(np.bincount(column))
        gains = g**2 / (h + smooth) + (total_g - g) ** 2 / (total_h - h + smooth) - total_g**2 / (total_h + smooth)
        gains[(count < least) | (len(bins) - count < least)] = -1
        cut = int(np.argmax(gains))
        if gains[cut] > gain:
            best, gain = (feature, cut), float(gains[cut])
    if best is None:
        return leaf
    low = bins[:, best[0]] <= best[1]
    return Node(
        feature=best[0], cut=best[1],
        left=fit_tree(bins[low], gradient[low], hessian[low], features, depth - 1, least, smooth),
        right=fit_tree(bins[~low], gradient[~low], hessian[~low], features, depth - 1, least, smooth),
    )


def predict_tree(node: Node, bins: np.ndarray) -> np.ndarray:
    if node.left is None or node.right is None:
        return np.full(len(bins), node.value)
    return np.where(
        bins[:, node.feature] <= node.cut, predict_tree(node.left, bins), predict_tree(node.right, bins)
    )


def probability(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))


def prior_margin(labels: np.ndarray) -> float:
    """The log odds of label 1, smoothed so that one-sided samples stay finite."""
    share = (labels.sum() + 1.0) / (len(labels) + 2.0)
    return float(np.log(share / (1 - share)))
