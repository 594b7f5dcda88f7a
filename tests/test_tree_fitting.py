"""Test random forests and boosted trees against exhaustive split search, MLlib and held-out cards."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sin, when

from cardworth.functions.metrics import msle
from cardworth.models.spec import FeatureSpec
from cardworth.operators import binning, ensembles, summaries
from cardworth.operators.ensembles import (
    BoostingConfig,
    ForestConfig,
    fit_boosted_trees,
    fit_forest,
)
from cardworth.operators.features import filter_split
from cardworth.operators.scoring import predict
from cardworth.plans import training
from cardworth.plans.inputs import load_encoded_rows
from cardworth.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, read_stored_rows

SPEC = FeatureSpec(("a", "b", "rarity"), (), (0.0,) * 3, (1.0,) * 3)
NO_SUBSAMPLING_CONFIG = BoostingConfig(
    rounds=3, rate=0.3, max_depth=3, row_share=1.0, feature_share=1.0
)


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.integers(0, 60, 400), rng.normal(size=400).round(1), np.zeros(400)]
    )
    return x, np.sin(x[:, 0] / 9) + (x[:, 1] > 0.5) * x[:, 0] / 30 + rng.normal(
        0, 0.1, 400
    )


def make_training_df(spark, x: np.ndarray, y: np.ndarray, split: str = "train"):
    rows = [
        (card_id, *values, split)
        for card_id, values in enumerate(np.column_stack([x, y]).tolist())
    ]
    return create_local_df(
        spark,
        rows,
        "card_id bigint, a double, b double, rarity double, label double, split string",
    )


def predict_ensemble(ensemble, x: np.ndarray) -> np.ndarray:
    return sum(tree.predict(x) for tree in ensemble.trees)


def brute_force_tree(x: np.ndarray, residuals: np.ndarray, depth: int) -> np.ndarray:
    """Return the fitted values of a greedy tree built by exhaustive split search with an L2 leaf penalty of 1."""

    def score_leaf(mask: np.ndarray) -> float:
        return residuals[mask].sum() ** 2 / (mask.sum() + 1)

    fitted = np.full(len(x), residuals.sum() / (len(x) + 1))
    candidate_splits = [
        column <= value for column in x.T for value in np.unique(column)
    ]
    left_mask = max(
        candidate_splits, key=lambda mask: score_leaf(mask) + score_leaf(~mask)
    )
    if depth and not left_mask.all():
        for child_mask in (left_mask, ~left_mask):
            fitted[child_mask] = brute_force_tree(
                x[child_mask], residuals[child_mask], depth - 1
            )
    return fitted


def test_sequential_boosting_matches_exhaustive_search(spark, points):
    x, y = points
    expected = np.full(len(y), y.mean())
    for _ in range(NO_SUBSAMPLING_CONFIG.rounds):
        expected += NO_SUBSAMPLING_CONFIG.rate * brute_force_tree(
            x, y - expected, NO_SUBSAMPLING_CONFIG.max_depth
        )
    model = fit_boosted_trees(
        make_training_df(spark, x, y),
        SPEC,
        replace(NO_SUBSAMPLING_CONFIG, rounds_per_pass=0),
    )
    assert predict_ensemble(model, x) == pytest.approx(expected, abs=1e-5)


def test_pipelined_boosting_computes_exact_leaf_values(spark, points, monkeypatch):
    monkeypatch.setattr(ensembles, "_TREES_PER_CHECKPOINT", 40)
    x, y = points
    model = fit_boosted_trees(
        make_training_df(spark, x, y),
        SPEC,
        replace(NO_SUBSAMPLING_CONFIG, rounds=110, feature_share=0.7),
    )
    assert [tree.number for tree in model.trees] == list(range(111))
    residuals = y - model.trees[0].predict(x)
    for tree in model.trees[1:]:
        leaf_ids = (
            replace(tree, value=np.arange(len(tree.value))).predict(x).astype(int)
        )
        leaf_values = (
            NO_SUBSAMPLING_CONFIG.rate
            * np.bincount(leaf_ids, residuals)
            / (np.bincount(leaf_ids) + 1)
        )
        assert tree.predict(x) == pytest.approx(leaf_values[leaf_ids], abs=1e-5)
        assert (tree.cover[leaf_ids] == np.bincount(leaf_ids)[leaf_ids]).all()
        residuals -= tree.predict(x)


class InProcessExecutors:
    """Test double that runs executor work in-process, so thousands of passes finish in seconds."""

    def __init__(self, binned: binning.BinnedRows):
        self.__dict__ |= vars(binned) | {
            "blocks": list(
                binning.deserialize_parts(binned.blocks.toArrow().to_batches())
            )
        }
        self.persist = self.unpersist = lambda: None

    def updated(self, update_fn):
        self.blocks = list(map(update_fn, self.blocks))
        return self

    def derive(self, derive_fn):
        self.parts = [dict(derive_fn(block)) for block in self.blocks]
        return self

    def where(self, condition: str) -> list[list]:
        return [
            [parts[int(part_id)] for part_id in re.findall(r"-?\d+", condition)]
            for parts in self.parts
        ]

    @staticmethod
    def summarise(partitions, summarise_partition, combine, _, finish, *__) -> dict:
        partials = [dict(summarise_partition(parts)) for parts in partitions]
        return {
            key: finish(key, combine(partial[key] for partial in partials))
            for key in partials[0]
        }


def make_additive_df(spark):
    """Return a DataFrame and its feature spec, with an additive label that depends on every feature.

    This is the worst case for splits chosen on stale residuals.
    """
    names = (*"abcdefghij", "rarity")
    features_df = spark.range(16_000).select(
        "id", *(pmod(F.hash("id", lit(n)), lit(32.0)).alias(n) for n in names)
    )
    label = sum(sin(col(name) / 3) for name in names) + sin(col("id") * 1e3) / 7
    split = when(col("id") % 2 == 0, "train").otherwise("test")
    spec = FeatureSpec(names, (), (0.0,) * len(names), (1.0,) * len(names))
    return (
        features_df.withColumns({"card_id": col("id"), "label": label, "split": split}),
        spec,
    )


def test_skewed_feature_gets_equal_frequency_bins(spark):
    x = np.zeros((12_000, 3))
    x[:, 0] = np.append(np.arange(9_000) % 90, 1e6 + np.arange(3_000) ** 2)
    x[:, 1] = np.minimum(np.arange(12_000), 39)
    train_df = make_training_df(spark, x, (x[:, 0] > 44).astype(float))
    skewed_cuts, low_cardinality_cuts, constant_cuts = binning.bin_rows(
        train_df, SPEC, max_bins=40
    ).cuts
    assert set(np.bincount(np.searchsorted(skewed_cuts, x[:, 0]))) == {300}
    assert low_cardinality_cuts.tolist() == [
        value + 0.5 for value in range(39)
    ] and not len(constant_cuts)
    tail_label_df = train_df.withColumn("label", (col("a") > 5e6).cast("double"))
    exact_forest = fit_forest(tail_label_df, SPEC, ForestConfig(3, 1, max_bins=4_000))
    assert all(4.98e6 < tree.threshold[0] < 5.02e6 for tree in exact_forest.trees)


def test_fit_is_independent_of_partitioning_and_test_rows(spark, points, monkeypatch):
    x, y = points
    config = BoostingConfig(rounds=25, max_depth=3)
    baseline_model = fit_boosted_trees(make_training_df(spark, x, y), SPEC, config)
    monkeypatch.setattr(binning, "MAX_TASK_ROWS", 80)
    monkeypatch.setattr(summaries, "FAN_IN", 2)
    mixed_df = (
        make_training_df(spark, x, y)
        .union(make_training_df(spark, x + 0.25, -y, "test"))
        .repartition(7)
    )
    assert (
        predict_ensemble(fit_boosted_trees(mixed_df, SPEC, config), x)
        == predict_ensemble(baseline_model, x)
    ).all()


def test_fit_on_single_row_predicts_its_label(spark):
    x, y = np.ones((1, 3)), np.array([2.5])
    assert predict_ensemble(
        fit_forest(make_training_df(spark, x, y), SPEC, ForestConfig(20, 2)), x
    ) == pytest.approx(y)
    boosted_model = fit_boosted_trees(
        make_training_df(spark, x, y), SPEC, BoostingConfig(5, max_depth=2)
    )
    assert predict_ensemble(boosted_model, x) == pytest.approx(y)


def test_forest_is_as_accurate_as_mllib(spark, medium):
    encoded_df, spec = load_encoded_rows(spark, medium)
    predictions_df = predict(
        filter_split(encoded_df, "test"),
        fit_forest(encoded_df, spec, ForestConfig(trees=30, max_depth=6)),
    )
    assembled_df = VectorAssembler(
        inputCols=list(spec.names), outputCol="features"
    ).transform(encoded_df)
    regressor = RandomForestRegressor(
        numTrees=30, maxDepth=6, maxBins=256, featureSubsetStrategy="all", seed=1
    )
    mllib_model = regressor.setPredictionCol("pred_log").fit(
        filter_split(assembled_df, "train")
    )
    mllib_predictions_df = mllib_model.transform(filter_split(assembled_df, "test"))
    assert predictions_df.agg(msle()).first()[0] == pytest.approx(
        mllib_predictions_df.agg(msle()).first()[0], rel=0.04
    )


def check_test_predictions(
    predictions_df, medium: str, model_dir: str, model_name: str
) -> tuple[dict, float]:
    """Assert that the predictions match the saved trees and clearly beat the training-mean baseline.

    Return the saved trees and the test MSE in log space.
    """
    saved_models = brute_force.SavedModels(model_dir)
    test_rows = brute_force.matrix(medium, "test")
    log_preds = np.array(
        [saved_models.tree_prediction(model_name, row["features"]) for row in test_rows]
    )
    assert_same_rows(
        collect_rows(predictions_df),
        map(brute_force.prediction_row, test_rows, log_preds),
    )
    labels = np.array([row["label"] for row in test_rows])
    train_mean = np.mean([row["label"] for row in brute_force.matrix(medium, "train")])
    assert np.mean((log_preds - labels) ** 2) < 0.45 * np.mean(
        (train_mean - labels) ** 2
    )
    assert len(read_stored_rows(model_dir, "feature_specs")) == 11
    return saved_models.trees[model_name], np.mean((log_preds - labels) ** 2)


def depth_of(nodes: dict[int, dict], number: int = 0) -> int:
    children = [nodes[number]["left_no"], nodes[number]["right_no"]]
    if children[0] == -1:
        return 0
    assert sum(nodes[child]["cover"] for child in children) == nodes[number]["cover"]
    return 1 + max(depth_of(nodes, child) for child in children)


def test_random_forest_job(spark, medium, tmp_path):
    predictions_df = training.random_forest(spark, medium, str(tmp_path))
    trees, _ = check_test_predictions(
        predictions_df, medium, str(tmp_path), "random_forest"
    )
    assert len(trees) == 200 and max(map(depth_of, trees.values())) == 10
    assert (
        min(
            node["cover"]
            for nodes in trees.values()
            for node in nodes.values()
            if node["left_no"] != -1
        )
        == 5
    )
    bootstrap_sizes = [nodes[0]["cover"] for nodes in trees.values()]
    n_train = len(brute_force.matrix(medium, "train"))
    assert np.mean(bootstrap_sizes) == pytest.approx(n_train, rel=0.01)
    assert np.std(bootstrap_sizes) == pytest.approx(n_train**0.5, rel=0.2)


def test_boosted_trees_job(spark, medium, tmp_path):
    predictions_df = training.boosted_trees(spark, medium, str(tmp_path))
    trees, mse = check_test_predictions(
        predictions_df, medium, str(tmp_path), "boosted_trees"
    )
    assert len(trees) == 1 + 500 and max(map(depth_of, trees.values())) == 6
    assert (
        max(
            len({node["feature"] for node in nodes.values()} - {""})
            for nodes in trees.values()
        )
        == 9
    )
    sample_sizes = [trees[tree_no][0]["cover"] for tree_no in range(1, 501)]
    assert np.mean(sample_sizes) == pytest.approx(0.8 * trees[0][0]["cover"], rel=0.01)
    rmse_curve = {
        row["tree_no"]: row["test_rmse_log"]
        for row in read_stored_rows(str(tmp_path), "test_error")
    }
    assert rmse_curve.keys() == trees.keys() and rmse_curve[500] == pytest.approx(
        mse**0.5
    )
