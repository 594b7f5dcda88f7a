"""Train random forests and gradient-boosted trees on the full training set in few passes.

MLlib launches one Spark job per level of every boosted tree, or 3,000 jobs for 500 rounds. Here each job adds
a level to many trees at once: a forest takes one job per level, and boosting takes about one per round.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cardworth.models.spec import FeatureSpec
from cardworth.models.trees import LEAF, Nodes, Tree, TreeEnsemble
from cardworth.operators.binning import MAX_BINS, BinnedRows, bin_rows
from cardworth.operators.tree_growth import (
    NO_SPLIT,
    Draws,
    GrowthRules,
    Sapling,
    add_trees,
)
from cardworth.schema import SEED

# In a bootstrap sample of a large dataset, the number of times each row is drawn follows Poisson(1).
_BOOTSTRAP_ODDS = tuple(math.exp(-1) / math.factorial(k) for k in range(10))

# Boosting samples rows for this many trees at a time, then refreshes the cached predictions.
_TREES_PER_DRAW = 24
# The predictions stored with the checkpointed rows are refreshed after this many trees.
_TREES_PER_CHECKPOINT = 128


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Trees use bootstrap samples and consider every feature at every split."""

    trees: int = 200
    max_depth: int = 10
    min_rows_to_split: int = 5
    max_bins: int = MAX_BINS
    seed: int = SEED


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting with squared error loss and per-tree row and feature subsampling.

    With ``rounds_per_pass=1``, training is pipelined: each pass starts a tree while the previous few are still
    growing. With 0, trees are trained sequentially, which takes ``max_depth + 1`` times as many passes.
    """

    rounds: int = 500
    rate: float = 0.05
    max_depth: int = 6
    row_share: float = 0.8
    feature_share: float = 0.8
    leaf_penalty: float = 1.0
    rounds_per_pass: int = 1
    max_bins: int = MAX_BINS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rounds_per_pass not in (0, 1):
            raise ValueError(
                "rounds_per_pass must be 0 or 1: trees that start together would repeat each other."
            )


def fit_forest(
    train_df: DataFrame, spec: FeatureSpec, config: ForestConfig = ForestConfig()
) -> TreeEnsemble:
    """Fit a random forest to the training labels."""
    return grow_forest(bin_rows(train_df, spec, config.max_bins), spec, config)


def fit_boosted_trees(
    train_df: DataFrame, spec: FeatureSpec, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit boosted trees to the training labels. Tree 0 predicts the mean label; round n adds tree n."""
    return grow_boosted_trees(bin_rows(train_df, spec, config.max_bins), spec, config)


def grow_forest(
    binned: BinnedRows | None, spec: FeatureSpec, config: ForestConfig
) -> TreeEnsemble:
    """Fit a random forest to pre-binned rows, using one pass per tree level."""
    if binned is None:
        return TreeEnsemble("random_forest", spec, ())
    params = GrowthRules(
        config.max_depth, _BOOTSTRAP_ODDS, min_rows_to_split=config.min_rows_to_split
    )
    rng = np.random.default_rng(config.seed)
    partial_trees = [
        Sapling(tree_id, _random_salt(rng), range(len(spec.names)))
        for tree_id in range(config.trees)
    ]
    with Draws(binned, partial_trees, params) as samples:
        for _ in range(config.max_depth):
            samples.grow(partial_trees)
    for tree in partial_trees:
        tree.tip_values = (binned.mean_label + tree.tip_values).clip(
            *binned.label_range
        )
    trees = tuple(
        _to_tree(tree, 1 / config.trees, binned.cuts) for tree in partial_trees
    )
    return TreeEnsemble("random_forest", spec, trees)


def grow_boosted_trees(
    binned: BinnedRows | None, spec: FeatureSpec, config: BoostingConfig
) -> TreeEnsemble:
    """Fit boosted trees to pre-binned rows.

    Each split is chosen on the residuals of all earlier rounds. Up to ``max_depth`` of those trees may still be
    growing and contribute only the levels built so far. Leaf values are set once all earlier trees are finished,
    so each one is the exact boosting step.
    """
    if binned is None:
        return TreeEnsemble("boosted_trees", spec, ())
    sampling_probs = (1 - config.row_share, config.row_share)
    params = GrowthRules(
        config.max_depth,
        sampling_probs,
        config.leaf_penalty,
        boosted=True,
        rate=config.rate,
    )
    trees = _plan_rounds(len(spec.names), config)
    n_checkpointed = n_finished = n_started = 0
    while n_finished < len(trees):
        if n_finished - n_checkpointed >= _TREES_PER_CHECKPOINT:
            binned, n_checkpointed = (
                binned.updated(
                    partial(add_trees, finished=trees[n_checkpointed:n_finished])
                ),
                n_finished,
            )
        batch_start = n_finished
        batch_end = min(n_started + _TREES_PER_DRAW, len(trees))
        with Draws(
            binned,
            trees[batch_start:batch_end],
            params,
            trees[n_checkpointed:batch_start],
        ) as samples:
            while n_started < batch_end or n_finished < batch_end == len(trees):
                if n_started < batch_end and (
                    config.rounds_per_pass or n_started == n_finished
                ):
                    n_started += 1
                is_last_pass = trees[n_finished].tips == params.max_leaves
                samples.grow(trees[n_finished:n_started], trees[batch_start:n_finished])
                n_finished += is_last_pass
    fitted_trees = [_to_tree(tree, 1.0, binned.cuts) for tree in trees]
    return TreeEnsemble(
        "boosted_trees",
        spec,
        (Tree.constant(0, binned.mean_label, binned.count), *fitted_trees),
    )


def _plan_rounds(features: int, config: BoostingConfig) -> list[Sapling]:
    """Initialise one tree per boosting round, each with its own row-sampling salt and feature subset."""
    rng = np.random.default_rng(config.seed)
    subset_size = max(1, round(features * config.feature_share))
    trees = []
    for tree_id in range(1, config.rounds + 1):
        feature_indices = sorted(rng.permutation(features)[:subset_size].tolist())
        trees.append(Sapling(tree_id, _random_salt(rng), feature_indices))
    return trees


def _random_salt(rng: np.random.Generator) -> int:
    """Return a random odd 64-bit multiplier, used to derive an independent hash from a key's hash."""
    return 2 * int(rng.integers(2**63)) + 1


def _to_tree(
    partial_tree: Sapling, weight: float, bin_edges: tuple[np.ndarray, ...]
) -> Tree:
    """Build the final tree bottom-up, filling in split thresholds and covers and collapsing unsplit nodes."""
    level_size, (split_features, split_bins) = partial_tree.tips, partial_tree.splits.T
    flat_edges = np.concatenate(bin_edges)
    edge_offsets = np.cumsum([0, *map(len, bin_edges)])
    feature, left, right, cover = (
        np.full(2 * level_size, default) for default in (0, LEAF, LEAF, 1)
    )
    threshold = np.zeros(2 * level_size)
    value = np.zeros(2 * level_size)
    resolved_ids = np.arange(2 * level_size)
    value[level_size:] = partial_tree.tip_values
    cover[level_size:] = np.maximum(partial_tree.tip_rows, 1)
    while level_size := level_size // 2:
        node_ids = np.arange(level_size, 2 * level_size)
        split_ids = node_ids[split_bins[node_ids] != NO_SPLIT]
        unsplit_ids = node_ids[split_bins[node_ids] == NO_SPLIT]
        resolved_ids[unsplit_ids] = resolved_ids[2 * unsplit_ids]
        left[split_ids] = resolved_ids[2 * split_ids]
        right[split_ids] = resolved_ids[2 * split_ids + 1]
        cover[split_ids] = cover[left[split_ids]] + cover[right[split_ids]]
        feature[split_ids] = split_features[split_ids]
        threshold[split_ids] = flat_edges[
            edge_offsets[split_features[split_ids]] + split_bins[split_ids]
        ]
    return Tree.of(
        partial_tree.number,
        weight,
        Nodes(feature, threshold, left, right, value, cover),
        root=resolved_ids[1],
    )
