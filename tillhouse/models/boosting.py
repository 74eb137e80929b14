"""Stochastic gradient boosting (Friedman 2002) for small batches of daily time series.

A single fit is too small to benefit from NumPy vectorization, so fits are batched across series and across the
expanding training windows (prefixes) of a walk-forward backtest. Each fit is independent of the others.

``BoostedTrees.java`` implements the same histogram-based trees in the executor JVMs and must be kept in sync.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np

# Integer addition in float32 is exact up to twice this value. Residuals are quantized to fixed point, so the
# selected splits do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**23

# One tree per fit, trained on targets and weights of shape (fit, row). Holds the per-level split features and
# thresholds and the leaf means, all of shape (node, fit), plus each row's leaf index into the flattened means.
_Trees = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]
# A series' feature matrix of shape (row, feature), its targets, and the prefix sizes to fit in ascending order.
Prefixes = tuple[np.ndarray, np.ndarray, Sequence[int]]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the gradient-boosted demand model.

    ``bins`` is the number of histogram bins per feature; None uses exact split search, which is much
    slower. With ``log_target`` the model is trained on ln(1 + sales), with negative sales clipped to 0,
    which makes multiplicative seasonal and promotional effects additive.
    """

    trees: int = 350
    depth: int = 3
    learning_rate: float = 0.05
    subsample: float = 0.9
    seed: int = 0
    bins: int | None = 32
    log_target: bool = True


@dataclass(frozen=True)
class Ensemble:
    """An ensemble of complete binary trees, stored per level as arrays of shape (tree, node).

    In a level with ``w`` nodes, node ``j`` has left child ``j`` and right child ``j + w``.
    """

    base: float
    inputs: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray
    log_target: bool

    def predict(self, x: np.ndarray) -> np.ndarray:
        row_idx = np.arange(len(x))[:, None]
        tree_idx = np.arange(len(self.leaves))
        node = np.zeros((len(x), len(tree_idx)), dtype=np.intp)
        for features, thresholds in zip(self.inputs, self.cuts):
            node += (
                x[row_idx, features[tree_idx, node]] > thresholds[tree_idx, node]
            ) * thresholds.shape[1]
        score = self.base + self.leaves[tree_idx, node].sum(axis=1)
        return np.maximum(np.expm1(score), 0) if self.log_target else score


def make_rowwise_predictor(
    ensembles: Sequence[Ensemble],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that predicts row ``i`` with ensemble ``i``. All ensembles must share the same settings."""
    features = [
        np.array(level) for level in zip(*(model.inputs for model in ensembles))
    ]
    thresholds = [
        np.array(level) for level in zip(*(model.cuts for model in ensembles))
    ]
    base_scores = np.array([model.base for model in ensembles])
    leaves = np.array([model.leaves for model in ensembles])
    tree_idx = np.arange(leaves[..., 0].size).reshape(len(leaves), -1)

    def predict(x: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, x.size, x.shape[1])[:, None]
        node = np.zeros_like(tree_idx)
        for feature, threshold in zip(features, thresholds):
            flat_idx = tree_idx * threshold.shape[-1] + node
            node += (
                x.take(row_offsets + feature.take(flat_idx)) > threshold.take(flat_idx)
            ) * threshold.shape[-1]
        score = base_scores + leaves.take(tree_idx * leaves.shape[-1] + node).sum(
            axis=1
        )
        return np.maximum(np.expm1(score), 0) if ensembles[0].log_target else score

    return predict


def fit_prefixes(
    x: np.ndarray, y: np.ndarray, sizes: Sequence[int], settings: BoostingSettings
) -> list[Ensemble]:
    """Fit one ensemble on the first ``size`` rows for each size in ``sizes``, which must be ascending.

    Rows beyond an ensemble's prefix do not affect it.
    """
    return fit_prefixes_batched([(x, y, sizes)], settings)[0]


def fit_prefixes_batched(
    series: Sequence[Prefixes], settings: BoostingSettings
) -> list[list[Ensemble]]:
    """Return the result of ``fit_prefixes`` for each series in a batch. All series must share the same features."""
    if settings.bins is None and len(series) > 1:
        return [fit_prefixes(*prefixes, settings) for prefixes in series]
    datasets = [(x[: sizes[-1]], sizes) for x, _, sizes in series]
    grow = (
        _make_exact_split_search(datasets[0][0])
        if settings.bins is None
        else _BinnedSplitSearch(datasets, settings.bins).grow
    )
    labels = [y[:size] for _, y, sizes in series for size in sizes]
    if settings.log_target:
        labels = [np.log1p(np.maximum(y, 0)) for y in labels]

    sizes = np.array([len(y) for y in labels])
    base_scores = [y.mean() for y in labels]
    train_mask = (np.arange(sizes.max()) < sizes[:, None]).astype(np.float32)
    residuals = np.zeros_like(train_mask)
    residuals[train_mask > 0] = np.concatenate(
        [y - base for y, base in zip(labels, base_scores)]
    )
    resolution = np.float32(sizes) / _FIXED_POINT_SCALE
    random_draws = np.random.default_rng(settings.seed).random(
        (sizes.max(), settings.trees)
    )

    splits, leaves = [], []
    targets, weights = sample = np.empty((2, *train_mask.shape), dtype=np.float32)
    for subsample_mask in np.ascontiguousarray(
        random_draws.T < settings.subsample, dtype=np.float32
    ):
        np.multiply(train_mask, subsample_mask, out=weights)
        np.multiply(residuals, weights, out=targets)
        scale = np.abs(targets).max(axis=1, initial=1e-20) * resolution
        np.rint(targets / scale[:, None], out=targets)
        tree_splits, leaf_means, leaf_idx = grow(sample, settings.depth)
        leaf_updates = leaf_means * (scale * settings.learning_rate)
        residuals -= leaf_updates.take(leaf_idx, mode="wrap")
        splits.append(tree_splits)
        leaves.append(leaf_updates)

    levels = [
        [np.array(component) for component in zip(*level)] for level in zip(*splits)
    ]
    leaf_values = np.array(leaves, dtype=float)
    ensembles = (
        Ensemble(
            base=base,
            inputs=[features[..., fit_idx] for features, _ in levels],
            cuts=[thresholds[..., fit_idx] for _, thresholds in levels],
            leaves=leaf_values[..., fit_idx],
            log_target=settings.log_target,
        )
        for fit_idx, base in enumerate(base_scores)
    )
    return [list(islice(ensembles, len(prefix_sizes))) for _, prefix_sizes in datasets]


def _make_exact_split_search(x: np.ndarray) -> Callable[[np.ndarray, int], _Trees]:
    """Return a tree builder that evaluates every split using cumulative sums over each sorted feature.

    Each threshold is the midpoint between adjacent feature values in its node.
    """
    order = np.ascontiguousarray(x.argsort(axis=0, kind="stable").T)
    values = np.take_along_axis(x.T, order, axis=1)
    can_split = np.diff(values, append=values[:, -1:]) > 0

    def grow(sample: np.ndarray, depth: int) -> _Trees:
        fit_idx = np.arange(sample.shape[1])
        sorted_sample = sample.take(order, axis=-1)[:, None]
        node = np.zeros(sample.shape[1:], np.int16)
        splits = []
        for level in range(depth):
            nodes = np.arange(2**level, dtype=np.int16)[:, None]
            sums, counts = (
                sorted_sample * (node.take(order, axis=-1) == nodes[..., None, None])
            ).cumsum(axis=-1)
            gains = (
                _split_gain(sums, counts, sums[..., -1:], counts[..., -1:]) * can_split
            ).reshape(len(nodes), len(fit_idx), -1)
            features, last_left = np.divmod(gains.argmax(axis=-1), len(x))
            first_right = (
                counts[nodes, fit_idx, features]
                > counts[nodes, fit_idx, features, last_left][..., None]
            ).argmax(axis=-1)
            thresholds = np.where(
                gains.max(axis=-1) > 0,
                (values[features, last_left] + values[features, first_right]) / 2,
                np.inf,
            )
            splits.append((features, thresholds))
            node[
                x[np.arange(len(x)), features[node, fit_idx[:, None]]]
                > thresholds[node, fit_idx[:, None]]
            ] += (2**level)
        leaf_idx = node.astype(np.intp) * len(fit_idx) + fit_idx[:, None]
        sums, counts = (
            np.bincount(leaf_idx.ravel(), stat.ravel(), 2**depth * len(fit_idx))
            for stat in sample
        )
        return (
            splits,
            (sums / np.maximum(counts, 1)).reshape(-1, len(fit_idx)),
            leaf_idx,
        )

    return grow


class _BinnedSplitSearch:
    """Evaluate about ``bins`` thresholds per feature, using cumulative sums over one histogram per node and fit.

    A histogram concatenates the bins of all features, and each bin's upper edge is a candidate threshold. Candidate 0
    means no split. Entries are complex numbers: the real part is the target sum and the imaginary part the row count.
    """

    def __init__(self, datasets: Sequence[tuple[np.ndarray, Sequence[int]]], bins: int):
        bin_edges = [
            [_cuts(column, sizes, bins) for column in x.T] for x, sizes in datasets
        ]
        bins_per_feature = np.max(
            [
                [len(edges) + 1 for edges in dataset_edges]
                for dataset_edges in bin_edges
            ],
            axis=0,
        )
        self._starts = 1 + bins_per_feature.cumsum() - bins_per_feature
        self._inputs = np.r_[
            0, np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
        ]
        n_bins = len(self._inputs)
        n_rows = max(len(x) for x, _ in datasets)

        thresholds = np.full((len(datasets), n_bins), np.inf)
        goes_right = np.zeros((len(datasets), n_bins, n_rows), bool)
        bin_idx = np.tile(self._starts, (len(datasets), n_rows, 1))
        for dataset_idx, (x, _) in enumerate(datasets):
            for column, (start, edges) in enumerate(
                zip(self._starts, bin_edges[dataset_idx])
            ):
                thresholds[dataset_idx, start : start + len(edges)] = edges
                bin_idx[dataset_idx, : len(x), column] += edges.searchsorted(
                    x[:, column]
                )
            goes_right[dataset_idx, 1:] = (
                bin_idx[dataset_idx].T[self._inputs[1:]] > np.arange(1, n_bins)[:, None]
            )

        fit_to_dataset = np.repeat(
            np.arange(len(datasets)), [len(sizes) for _, sizes in datasets]
        )
        self._first_cut = fit_to_dataset * n_bins
        self._first_cell = np.arange(len(fit_to_dataset)) * n_bins
        self._cuts = thresholds.ravel()
        self._goes_right = goes_right.reshape(-1, n_rows)
        self._cells = (
            bin_idx[fit_to_dataset] + self._first_cell[:, None, None]
        ).reshape(-1, len(bins_per_feature))
        self._cells_by_input = self._cells.T.copy()

    def grow(self, sample: np.ndarray, depth: int) -> _Trees:
        """Grow one tree per fit using histogram subtraction.

        Only the smaller child's histogram is built; its sibling's is derived by subtracting it from the parent's.
        """
        _, n_fits, n_rows = sample.shape
        row_stats = np.empty(n_fits * n_rows, np.complex64)
        row_stats.real, row_stats.imag = sample.reshape(2, -1)
        root_hist = np.zeros(n_fits * len(self._inputs), np.complex64)
        for bin_idx in self._cells_by_input:
            np.add.at(root_hist, bin_idx, row_stats)
        totals = sample.sum(axis=-1)[:, None]
        cumsums = self._running_totals(root_hist, totals)

        splits = []
        node = np.zeros((n_fits, n_rows), np.min_scalar_type(2**depth))
        for level in range(depth):
            nodes = np.arange(2**level)[:, None]
            best = _split_gain(*cumsums, *totals[..., None]).argmax(axis=-1)
            splits.append((self._inputs[best], self._cuts[self._first_cut + best]))
            left = np.where(
                best,
                cumsums.reshape(2, -1)[
                    :, nodes * len(root_hist) + self._first_cell + best
                ],
                totals,
            )
            right = totals - left
            node_mask = node == nodes[..., None].astype(node.dtype)
            child_mask = self._goes_right[self._first_cut + best] & node_mask
            node += child_mask.any(axis=0).view(np.uint8) * node.dtype.type(2**level)
            totals = np.concatenate([left, right], axis=1)
            if level + 1 < depth:
                left_is_smaller = left[1] < right[1]
                child_mask[left_is_smaller] ^= node_mask[left_is_smaller]
                child_cumsums = self._running_totals(
                    self._histograms(child_mask, row_stats),
                    np.where(left_is_smaller, left, right),
                )
                left_cumsums = np.where(
                    left_is_smaller[..., None], child_cumsums, cumsums - child_cumsums
                )
                cumsums = np.concatenate([left_cumsums, cumsums - left_cumsums], axis=1)
        return (
            splits,
            totals[0] / np.maximum(totals[1], 1),
            node * np.intp(n_fits) + np.arange(n_fits)[:, None],
        )

    def _histograms(self, row_mask: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
        """Return per-bin totals for the rows selected by ``row_mask``, which has shape (node, fit, row)."""
        histograms = np.zeros(
            (len(row_mask), len(self._first_cell) * len(self._inputs)), np.complex64
        )
        for histogram, rows in zip(histograms, map(np.flatnonzero, row_mask)):
            np.add.at(
                histogram,
                self._cells.take(rows, axis=0).ravel(),
                row_stats.take(rows).repeat(len(self._starts)),
            )
        return histograms

    def _running_totals(self, histograms: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the target sums and row counts to the left of each threshold.

        Subtracting the node's ``totals`` resets the cumulative sum at each feature boundary.
        """
        histograms = histograms.reshape(*totals.shape[1:], -1)
        histograms[..., self._starts[1:]] -= (totals[0] + 1j * totals[1])[..., None]
        cumsums = histograms.cumsum(axis=-1)
        return np.array([cumsums.real, cumsums.imag])


def _split_gain(
    left_sum: np.ndarray,
    left_count: np.ndarray,
    node_sum: np.ndarray,
    node_count: np.ndarray,
) -> np.ndarray:
    """Return a split's reduction in squared error, up to a constant factor per node."""
    imbalance = left_sum * node_count - left_count * node_sum
    return imbalance * imbalance / (left_count * (node_count - left_count) + 1e-6)


def _cuts(column: np.ndarray, sizes: Sequence[int], bins: int) -> np.ndarray:
    """Return quantile bin edges for the shortest prefix, plus an edge wherever a longer prefix extends the range.

    The extra edges split no rows in the shorter prefixes, so later rows cannot leak into earlier fits.
    """
    values = np.unique(column[: sizes[0]])
    edges = (values[:-1] + values[1:]) / 2
    if len(edges) >= bins:
        edges = edges[np.arange(1, bins) * len(edges) // bins]
    prefix_ends = np.asarray(sizes[:-1], dtype=np.intp) - 1
    upper_edges = np.maximum.accumulate(column)[prefix_ends]
    lower_edges = np.nextafter(np.minimum.accumulate(column)[prefix_ends], -np.inf)
    return np.unique(
        np.r_[
            edges,
            upper_edges[upper_edges < column.max()],
            lower_edges[lower_edges >= column.min()],
        ]
    )
