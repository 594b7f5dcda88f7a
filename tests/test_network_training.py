"""Tests for gradients, data-parallel training, checkpointing and output layer refitting."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cardworth.models.encoder import TextEncoder
from cardworth.models.layers import as_type, init_weights
from cardworth.models.network import PriceNetwork
from cardworth.models.tokenizer import Tokenizer
from cardworth.operators import summaries
from cardworth.operators.features import fit_scaler, with_label_and_split
from cardworth.operators.network_training import (
    TrainingConfig,
    iter_mini_batches,
    train_network,
)
from cardworth.operators.tokens import with_fixed_length_input
from cardworth.plans import study, training
from cardworth.plans.inputs import load_encoded_rows, load_gold_rows
from cardworth.plans.preparation_sql import STANDARD_SCALE
from cardworth.runtime import get_shared_root
from cardworth.sources import files
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("rows", [1, 32, 33, 64, 1_000, 100_003])
def test_mini_batches_respect_batch_size_for_any_row_count(rows):
    shard = pa.table(
        {"places": [[0]] * rows, "scaled": [[0.0]] * rows, "label": np.arange(rows)}
    )
    batchings = [
        [
            batch.labels.tolist()
            for batch in iter_mini_batches(shard.to_batches(size), 32)
        ]
        for size in (7, 10_000)
    ]
    assert batchings[0] == batchings[1] and np.concatenate(
        batchings[0]
    ).tolist() == list(range(rows))
    assert all(len(batch) == 32 for batch in batchings[0][:-2])
    assert all(min(rows, 16) <= len(batch) <= 32 for batch in batchings[0])


@pytest.fixture(scope="module")
def odd_setup(spark, odd):
    encoded_df, spec = load_encoded_rows(spark, odd)
    return encoded_df, PriceNetwork.hybrid(
        TextEncoder.load(spark, odd), fit_scaler(encoded_df, spec)
    )


def assert_same_weights(first: dict, second: dict):
    assert first.keys() == second.keys() and all(
        (first[key] == second[key]).all() for key in first
    )


def test_resume_after_truncated_checkpoint_matches_uninterrupted_run(
    spark, odd_setup, tmp_path
):
    config = TrainingConfig(epochs=4)
    uninterrupted = train_network(*odd_setup, config, str(tmp_path / "unbroken"))
    train_network(*odd_setup, replace(config, epochs=3), str(tmp_path / "stopped"))
    # Truncate the third checkpoint to simulate the job crashing mid-write.
    (latest_checkpoint,) = tmp_path.glob("stopped/checkpoints/*/epoch-00003.npz")
    latest_checkpoint.write_bytes(latest_checkpoint.read_bytes()[: 512 * 1000])
    encoded_df, network = odd_setup
    without_scaler = replace(network, spec=replace(network.spec, centers=(0.0,) * 11))
    resumed = train_network(
        encoded_df, without_scaler, config, str(tmp_path / "stopped")
    )

    assert [epoch.attempt for epoch in resumed.history] == [1, 1, 2, 2]
    assert [
        epoch._replace(attempt=1) for epoch in resumed.history
    ] == uninterrupted.history
    assert_same_weights(resumed.optimizer.weights, uninterrupted.optimizer.weights)
    assert_same_weights(
        PriceNetwork.load(spark, str(tmp_path / "stopped")).weights,
        uninterrupted.kept_weights,
    )


def test_checkpoints_are_ignored_when_training_data_changes(odd_setup, tmp_path):
    encoded_df, network = odd_setup
    train_network(encoded_df, network, TrainingConfig(epochs=1), str(tmp_path))
    retrained = train_network(
        encoded_df.withColumn("label", col("label") + 1),
        network,
        TrainingConfig(epochs=2),
        str(tmp_path),
    )
    assert [epoch.attempt for epoch in retrained.history] == [1, 1]


def test_weights_are_independent_of_partitioning_and_test_labels(odd_setup, tmp_path):
    encoded_df, network = odd_setup
    config = TrainingConfig(epochs=2)
    modified_df = encoded_df.withColumn(
        "label", when(col("split") == "train", col("label")).otherwise(9.0)
    ).repartition(5)
    first, second = (
        train_network(df, network, config, str(tmp_path / str(n)))
        for n, df in enumerate([encoded_df, modified_df])
    )
    assert_same_weights(first.optimizer.weights, second.optimizer.weights)


def test_weights_are_independent_of_arrow_batch_size(spark, odd_setup, tmp_path):
    config = TrainingConfig(epochs=1, shards=2)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    default_run = train_network(*odd_setup, config, str(tmp_path / "usual"))
    spark.conf.set(conf_key, 25)
    try:
        assert_same_weights(
            train_network(*odd_setup, config, str(tmp_path / "small")).kept_weights,
            default_run.kept_weights,
        )
    finally:
        spark.conf.unset(conf_key)


def test_network_persists_max_length_and_saves_frozen_vocabulary_once(
    spark, odd, tmp_path
):
    config = study.StudyConfig(max_length=32).for_networks(epochs=2)
    progress = study.train_text(
        load_gold_rows(spark, odd), TextEncoder.load(spark, odd), str(tmp_path), config
    )
    assert [
        len(list(tmp_path.glob(f"versions/*/{name}.parquet")))
        for name in ("net_layers", "wordpieces")
    ] == [2, 1]
    network = PriceNetwork.load(spark, str(tmp_path))
    reference = brute_force.SavedModels(str(tmp_path))
    rows = with_fixed_length_input(
        with_label_and_split(load_gold_rows(spark, odd)),
        Tokenizer.load(spark, str(tmp_path)),
    )
    rows = collect_rows(rows.withColumn("pred_log", network.prediction()))
    assert any(row["truncated"] for row in rows) and {
        len(row["input_ids"]) for row in rows
    } == {32}
    for row in rows:
        vector = reference.token_vector(reference.subwords(row["oracle_text"])[:30])
        assert row["pred_log"] == pytest.approx(
            reference.layer("output", reference.layer("text_1", vector))[0]
        )
    squared_errors = [
        (row["pred_log"] - row["label"]) ** 2 for row in rows if row["split"] == "train"
    ]
    assert np.mean(squared_errors) == pytest.approx(
        progress.history[-1].train_loss, rel=1e-5
    )


def test_epoch_with_multiple_sync_rounds_learns_keyword(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(summaries, "FAN_IN", 2)
    has_flying = col("card_id") % 3 == 0
    gold_df = (
        spark.range(8000)
        .toDF("card_id")
        .withColumns(
            {
                "oracle_text": when(has_flying, "Flying").otherwise("Haste"),
                "price_usd": when(has_flying, 9.0).otherwise(0.5),
            }
        )
    )
    config = study.StudyConfig().for_networks(epochs=1, max_local_steps=20)
    (epoch,) = study.train_text(
        gold_df, TextEncoder.load(spark, odd), str(tmp_path), config
    ).history
    assert config.text.stretches(epoch.n_train) == 3
    assert not [
        name
        for name in files.list_names(spark, get_shared_root(spark))
        if name.startswith("epoch-")
    ]
    assert epoch.val_loss < 0.02


def test_hybrid_allows_missing_features_but_requires_rarity(spark, odd, tmp_path):
    encoder = TextEncoder.load(spark, odd)
    config = study.StudyConfig().for_networks(epochs=1)
    study.train_hybrid(
        load_gold_rows(spark, odd).drop("cmc", "devotion_W"),
        encoder,
        str(tmp_path),
        config,
    )
    assert PriceNetwork.load(spark, str(tmp_path)).weights[
        "tower_1", "weights"
    ].shape == (128, 9)
    with pytest.raises(ValueError, match="rarity"):
        study.train_hybrid(
            load_gold_rows(spark, odd).drop("rarity"), encoder, str(tmp_path), config
        )


def compute_model_and_baseline_mse(
    predictions: list[dict], data_dir: str
) -> tuple[float, float]:
    labels = np.log1p([row["price_usd"] for row in predictions])
    train_mean = np.mean(
        [row["label"] for row in brute_force.matrix(data_dir, "train")]
    )
    return np.mean(([row["pred_log"] for row in predictions] - labels) ** 2), np.mean(
        (train_mean - labels) ** 2
    )


def test_text_regressor(spark, medium, tmp_path):
    predictions = collect_rows(training.text_regressor(spark, medium, str(tmp_path)))
    reference = brute_force.SavedModels(str(tmp_path))
    expected = [
        brute_force.prediction_row(
            card,
            reference.layer(
                "output",
                reference.layer("text_1", reference.text_vector(card["oracle_text"])),
            )[0],
        )
        for card in brute_force.cards(medium).values()
        if card["lot"] < 2000
        and card["price_usd"] is not None
        and card["price_usd"] >= 0
    ]
    assert_same_rows(predictions, expected)
    assert reference.layers["text_1"]["weights"].shape == (256, 768)
    model_mse, baseline_mse = compute_model_and_baseline_mse(predictions, medium)
    assert model_mse < 0.85 * baseline_mse


def test_hybrid_regressor_matches_resumed_run(spark, medium, tmp_path):
    predictions = collect_rows(training.hybrid_regressor(spark, medium, str(tmp_path)))
    reference = brute_force.SavedModels(str(tmp_path))
    history = sorted(
        collect_rows(training.hybrid_training_resume(spark, medium)),
        key=lambda row: row["epoch"],
    )
    assert [row["attempt"] for row in history] == [1] * 5 + [2] * 5
    (best,) = [row for row in history if row["is_best"]]
    assert best == min(history, key=lambda row: row["val_loss"])

    scaled = {
        row.pop("card_id"): list(row.values())
        for row in run_sql(medium, STANDARD_SCALE).to_pylist()
    }
    cards = [
        brute_force.cards(medium)[row["card_id"]]
        for row in brute_force.matrix(medium, "test")
    ]
    expected = [
        brute_force.prediction_row(
            card, reference.hybrid_of(card | {"scaled": scaled[card["card_id"]]})
        )
        for card in cards
    ]
    assert_same_rows(
        predictions, [row | {"best_epoch": best["epoch"]} for row in expected]
    )
    model_mse, baseline_mse = compute_model_and_baseline_mse(predictions, medium)
    assert (
        model_mse == pytest.approx(best["val_loss"], rel=1e-5)
        and model_mse < 0.5 * baseline_mse
    )


def test_fine_tuning_updates_encoder_weights_and_beats_baseline(
    spark, medium, tmp_path
):
    losses = {
        (row["stage"], row["epoch"]): row["val_loss"]
        for row in collect_rows(
            training.encoder_fine_tune(spark, medium, str(tmp_path))
        )
    }
    variance = np.var([row["label"] for row in brute_force.matrix(medium, "test")])
    assert losses["hybrid", 3] < losses["text", 3] < 0.85 * variance
    pretrained, text_tuned, hybrid_tuned = (
        TextEncoder.load(spark, str(model_dir))
        for model_dir in (medium, tmp_path / "text", tmp_path / "hybrid")
    )
    assert pretrained.tokenizer.tokens == hybrid_tuned.tokenizer.tokens
    for key in pretrained.weights:
        assert (pretrained.weights[key] != text_tuned.weights[key]).any()
        assert (text_tuned.weights[key] != hybrid_tuned.weights[key]).any()


def test_output_layer_refit_matches_full_batch_adamw(spark, odd, saved, tmp_path):
    cards = [
        card
        for card in brute_force.scorable(odd)
        if card["price_usd"] is not None and card["price_usd"] >= 0
    ]
    fused = np.array(
        [
            np.append(
                saved.text_vector(card["oracle_text"]), saved.tower(card["scaled"])
            )
            for card in cards
        ]
    )
    hidden = np.column_stack(
        [saved.layer("fusion_2", saved.layer("fusion_1", fused)), np.ones(len(cards))]
    )
    labels = np.log1p([card["price_usd"] for card in cards])
    is_test = np.array([card["held_out"] for card in cards])
    initial_params = np.append(
        saved.layers["output"]["weights"], saved.layers["output"]["bias"]
    )
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    expected = []
    param_history = []
    for epoch in range(11):
        errors = hidden @ params - labels
        losses = {
            "train_loss": float(np.mean(errors[~is_test] ** 2)),
            "val_loss": float(np.mean(errors[is_test] ** 2)),
        }
        expected.append(
            {
                "epoch": epoch,
                **losses,
                "weight_shift": float(np.linalg.norm(params - initial_params)),
            }
        )
        param_history.append(params)
        gradient = 2 * errors[~is_test] @ hidden[~is_test] / (~is_test).sum()
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step = (
            first_moment
            / (1 - 0.9 ** (epoch + 1))
            / (np.sqrt(second_moment / (1 - 0.999 ** (epoch + 1))) + 1e-8)
        )
        params = params * (1 - 0.0001 * 0.01) - 0.0001 * step

    assert_same_rows(training.hybrid_head_refit(spark, odd, str(tmp_path)), expected)
    best_epoch = min(expected, key=lambda row: row["val_loss"])["epoch"]
    refitted = brute_force.SavedModels(str(tmp_path))
    assert refitted.layers["output"]["weights"][0] == pytest.approx(
        param_history[best_epoch][:-1], abs=1e-6
    )
