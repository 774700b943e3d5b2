"""Histogram-based regression trees: each task builds partial histograms, and splits are chosen from the totals.

Statistics arrays hold three sums along the first axis: weights, weighted targets and weighted squared targets.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Tree depth, then each node's split feature, highest bin routed left, and left child. The right child is left + 1.
Routes = tuple[int, np.ndarray, np.ndarray, np.ndarray]

_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("last_bin", "i4"),
        ("left", "i4"),
        ("depth", "i4"),
        ("gain", "f8"),
        ("sums", "f8", 3),
    ]
)


def route_to_leaves(routes: Routes, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node index of each row. ``bins`` has shape ``(n_features, n_rows)``."""
    depth, features, thresholds, left_children = routes
    offsets = features.astype(np.intp) * bins.shape[1]
    left_children = left_children.astype(np.intp)
    rows = np.arange(bins.shape[1])
    nodes = left_children[0] + (bins[features[0]] > thresholds[0])
    # All indices are in range; "clip" is only used to skip the bounds check.
    for _ in range(depth - 1):
        row_bins = bins.take(offsets.take(nodes, mode="clip") + rows, mode="clip")
        nodes = left_children.take(nodes, mode="clip") + (
            row_bins > thresholds.take(nodes, mode="clip")
        )
    return nodes


def residual_sums(
    asked: dict[int, tuple[Routes, np.ndarray]],
    shape: tuple[int, int],
    factor: float,
    blocks: Iterable[tuple],
) -> Iterator[np.ndarray]:
    """Yield one array of statistics by feature, leaf and bin, concatenating each model's leaves in ``asked``.

    The target is ``factor`` times the residual: the label minus the prediction of the model's earlier trees.
    """
    n_features, n_bins = shape
    ends = np.cumsum([len(leaves) for _, leaves in asked.values()]) * n_bins
    histograms = np.zeros((3, n_features, ends[-1]))
    for bins, weights, labels, predictions in blocks:
        for end, (model_id, (routes, leaves)) in zip(ends, asked.items()):
            size = len(leaves) * n_bins
            offsets = np.full(len(routes[1]), size)
            offsets[leaves] = np.arange(0, size, n_bins)
            offsets = offsets.take(route_to_leaves(routes, bins), mode="clip")
            targets = factor * (labels - predictions[model_id])
            weighted_targets = weights * targets
            moments = (weights, weighted_targets, weighted_targets * targets)
            for feature, row_bins in enumerate(bins):
                indices = offsets + row_bins
                for histogram, moment in zip(
                    histograms[:, feature, end - size : end], moments
                ):
                    histogram += np.bincount(indices, moment, size)[:size]
    yield histograms.reshape(3, n_features, -1, n_bins)


def variance(stats: np.ndarray) -> np.ndarray:
    """Return the weighted variance of the targets, or NaN where the total weight is zero."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (stats[2] - stats[1] * stats[1] / stats[0]) / stats[0]


class GrowingTree:
    """A regression tree under construction. In ``nodes``, parents precede children and a leaf is its own left child."""

    def __init__(self, max_depth: int, n_bins: int) -> None:
        self._max_depth = max_depth
        self._n_bins = n_bins
        self._n_decided = 0
        self.nodes = np.zeros(0, _NODE_DTYPE)
        self._add_leaves(np.zeros(1), np.zeros((1, 3)))

    def routes(self) -> Routes:
        """Return the tree's depth and routing arrays, downcast to the smallest dtypes that fit."""
        fields = (self.nodes[name] for name in ("feature", "last_bin", "left"))
        return int(self.nodes["depth"][-1]), *(
            field.astype(np.min_scalar_type(field.max())) for field in fields
        )

    def values(self) -> np.ndarray:
        """Return the mean target at each node."""
        return self.nodes["sums"][:, 1] / self.nodes["sums"][:, 0]

    def open_leaves(self) -> np.ndarray:
        """Return the leaves that can still be split, in the order they must be passed to :meth:`split`."""
        if self._n_decided == 0:
            return np.arange(1)
        pending = self.nodes[self._n_decided :]
        is_impure = np.abs(variance(pending["sums"].T)) >= np.finfo(float).eps
        return self._n_decided + np.flatnonzero(
            is_impure & (pending["depth"] < self._max_depth)
        )

    def split(self, leaves: np.ndarray, histograms: np.ndarray) -> None:
        """Split each leaf at the candidate with the largest variance reduction, if positive. Ties go to the first."""
        cumulative = histograms.swapaxes(1, 2).cumsum(axis=3)
        left, right = (
            side.reshape(3, len(leaves), -1)
            for side in (cumulative, cumulative[..., -1:] - cumulative)
        )
        is_valid = (left[0] > 0) & (right[0] > 0)
        weights = left[0] + right[0]
        if self._n_decided == 0:
            self.nodes["sums"][0] = (left + right)[:, 0, is_valid.argmax()]
        self._n_decided = leaves[-1] + 1

        parent_impurity = variance(self.nodes["sums"][leaves].T)[:, None]
        gains = (
            parent_impurity
            - left[0] / weights * variance(left)
            - right[0] / weights * variance(right)
        )
        gains[~is_valid] = 0
        to_split = np.flatnonzero(
            (gains.max(axis=1) > 0) & (self.nodes["depth"][leaves] < self._max_depth)
        )
        parents = leaves[to_split]
        best_splits = gains.argmax(axis=1)[to_split]
        self.nodes["feature"][parents], self.nodes["last_bin"][parents] = np.divmod(
            best_splits, self._n_bins
        )
        self.nodes["gain"][parents] = gains[to_split, best_splits]
        self.nodes["left"][parents] = len(self.nodes) + 2 * np.arange(len(parents))
        child_stats = np.stack(
            (left[:, to_split, best_splits].T, right[:, to_split, best_splits].T),
            axis=1,
        )
        self._add_leaves(
            np.repeat(self.nodes["depth"][parents] + 1, 2), child_stats.reshape(-1, 3)
        )

    def _add_leaves(self, depths: np.ndarray, stats: np.ndarray) -> None:
        leaves = np.zeros(len(depths), _NODE_DTYPE)
        leaves["depth"], leaves["sums"], leaves["last_bin"] = (
            depths,
            stats,
            self._n_bins - 1,
        )
        leaves["left"] = len(self.nodes) + np.arange(len(leaves))
        self.nodes = np.concatenate((self.nodes, leaves))
