"""Tests for attributions and ablations against brute-force reference implementations."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from cardworth.models.network import PriceNetwork
from cardworth.operators.network_probes import compute_input_attributions
from cardworth.plans import explanation, valuation
from cardworth.runtime import create_local_df
from cardworth.schema import FEATURES
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

MODEL_INPUTS = [*FEATURES, "oracle_text"]


@pytest.fixture(scope="module")
def exact_tree_values(saved):
    return cache(lambda model, *features: saved.tree_shapley(model, list(features)))


@pytest.fixture(scope="module")
def attributions(spark, odd) -> pd.DataFrame:
    linear_attributions = (
        explanation.linear_shap(spark, odd).toPandas().assign(model="ridge")
    )
    return pd.concat(
        [linear_attributions, explanation.tree_shap(spark, odd).toPandas()]
    )


def rank_features(attributions: pd.DataFrame) -> list[dict]:
    rows = []
    for model, model_rows in attributions.groupby("model"):
        importances = (
            model_rows.groupby("feature")
            .attribution.agg(lambda values: values.abs().mean())
            .to_dict()
        )
        for rank, name in enumerate(
            sorted(importances, key=lambda name: (-round(importances[name], 9), name)),
            1,
        ):
            stats = {
                "importance": importances[name],
                "n_cards": model_rows.card_id.nunique(),
            }
            rows.append({"model": model, "place": rank, "feature": name} | stats)
    return rows


def test_tree_shap_matches_exact_shapley_values(spark, odd, saved, exact_tree_values):
    expected = []
    for model in saved.trees:
        for card in brute_force.scorable(odd, held_out_only=True):
            shap_values, base_value = exact_tree_values(model, *card["features"])
            common_fields = {
                "model": model,
                "card_id": card["card_id"],
                "base_value": base_value,
            }
            for name, value, attribution in zip(
                FEATURES, card["features"], shap_values.tolist(), strict=True
            ):
                expected.append(
                    common_fields
                    | {
                        "feature": name,
                        "feature_value": value,
                        "attribution": attribution,
                    }
                )
    assert_same_rows(explanation.tree_shap(spark, odd), expected, 1e-11)


def test_price_breakdown(spark, odd, exact_tree_values):
    expected = []
    for card in brute_force.scorable(odd):
        shap_values, base_value = exact_tree_values("boosted_trees", *card["features"])
        row = {"card_id": card["card_id"], "name": card["name"]}
        row |= {
            "pred_usd": math.expm1(base_value + shap_values.sum()),
            "base_usd": math.expm1(base_value),
        }
        for direction, signed_values in (
            ("up", shap_values.round(9)),
            ("down", -shap_values.round(9)),
        ):
            top_index = signed_values.argmax()
            has_effect = signed_values.max() > 0
            row[f"{direction}_feature"] = FEATURES[top_index] if has_effect else None
            row[f"{direction}_factor"] = (
                math.exp(shap_values[top_index]) if has_effect else None
            )
        expected.append(row)
    assert_same_rows(explanation.price_breakdown(spark, odd), expected)


def test_importance_report(spark, odd, attributions, tmp_path):
    top_features = [row for row in rank_features(attributions) if row["place"] <= 10]
    placeholder_row = {
        "model": "hybrid",
        "place": 0,
        "feature": None,
        "importance": None,
        "n_cards": 0,
    }
    assert_same_rows(
        explanation.importance_report(spark, odd, str(tmp_path)),
        [*top_features, placeholder_row],
    )
    report = (tmp_path / "feature_importance_report.md").read_text()
    assert all(
        f"| {row['place']} | {row['feature']} | {row['importance']:.4f} |" in report
        for row in top_features
    )
    assert "## hybrid\n\nNo attributions" in report


def test_feature_importance_of_saved_tree_models(spark, odd, attributions):
    assert_same_rows(
        explanation.feature_importance(spark, odd),
        rank_features(attributions.query("model != 'ridge'")),
    )


def test_shap_summary_buckets_by_feature_value(spark, odd, attributions):
    expected = []
    for ranked_feature in rank_features(attributions):
        feature_rows = attributions[
            (attributions.model == ranked_feature["model"])
            & (attributions.feature == ranked_feature["feature"])
        ]
        low, high = feature_rows.feature_value.min(), feature_rows.feature_value.max()
        buckets = [
            min(9, math.floor(10 * (x - low) / (high - low))) if high > low else 0
            for x in feature_rows.feature_value
        ]
        for bucket, rows in feature_rows.groupby(np.array(buckets)):
            attribution_stats = {
                f"{name}_attribution": float(rows.attribution.agg(name))
                for name in ("min", "mean", "max")
            }
            bucket_stats = {
                "bucket": int(bucket),
                "n_cards": len(rows),
                "mean_value": float(rows.feature_value.mean()),
            }
            expected.append(
                {name: ranked_feature[name] for name in ("model", "feature", "place")}
                | bucket_stats
                | attribution_stats
            )
    assert_same_rows(explanation.shap_summary(spark, odd), expected)


def test_attribution_store_overwrites_only_the_resaved_model(
    spark, odd, attributions, tmp_path
):
    def make_summary_row(model: str, feature: str, values: list[float]) -> dict:
        counts = {"found": bool(values), "n_rows": len(values), "n_cards": len(values)}
        attribution_range = {
            "min_attribution": min(values, default=None),
            "max_attribution": max(values, default=None),
        }
        return {"model": model, "feature": feature} | counts | attribution_range

    expected = [
        make_summary_row(*key, group.attribution.tolist())
        for key, group in attributions.groupby(["model", "feature"])
    ]
    assert_same_rows(
        explanation.attribution_store(spark, odd, str(tmp_path)),
        [*expected, make_summary_row("hybrid", "", [])],
    )

    store = explanation.open_attribution_store(spark, str(tmp_path))
    assert all("model=ridge" in path for path in store.load("ridge").inputFiles())
    with pytest.raises(FileNotFoundError, match="hybrid"):
        store.load("hybrid")
    with pytest.raises(ValueError, match="model name"):
        store.save("../ridge", store.load("ridge"))


def test_hybrid_predictions(spark, odd, saved):
    expected = [
        brute_force.prediction_row(card, saved.hybrid_of(card))
        for card in brute_force.scorable(odd)
    ]
    assert_same_rows(valuation.hybrid_batch_predict(spark, odd), expected)


def compute_coalition_values(saved, card: dict, masks: np.ndarray) -> np.ndarray:
    text_vectors = np.where(
        masks[:, -1:], saved.text_vector(card["oracle_text"]), saved.text_vector("")
    )
    return saved.hybrid(text_vectors, masks[:, :-1] * card["scaled"])


def test_modality_ablation(spark, odd, saved):
    settings = {
        "full": (True, True),
        "text_only": (False, True),
        "stats_only": (True, False),
        "neither": (False, False),
    }
    masks = np.array(
        [[use_stats] * 11 + [use_text] for use_stats, use_text in settings.values()]
    )
    cards = brute_force.scorable(odd, held_out_only=True)
    log_preds = np.array(
        [compute_coalition_values(saved, card, masks) for card in cards]
    )
    prices = [card["price_usd"] for card in cards]
    expected = [
        {"setting": name, "n_test": len(cards)}
        | brute_force.compute_metrics(prices, setting_preds)
        for name, setting_preds in zip(settings, log_preds.T, strict=True)
    ]
    assert_same_rows(valuation.modality_ablation(spark, odd), expected)


def test_feature_dropout(spark, odd, saved):
    cards = brute_force.scorable(odd, held_out_only=True)
    full_preds = np.array([saved.hybrid_of(card) for card in cards])
    labels = np.log1p([card["price_usd"] for card in cards])
    ablated_preds = np.array(
        [
            compute_coalition_values(saved, card, ~np.eye(11, 12, dtype=bool))
            for card in cards
        ]
    )
    expected = [
        {
            "feature": name,
            "n_test": len(cards),
            "msle_full": float(np.mean((full_preds - labels) ** 2)),
            "msle_dropped": float(np.mean((preds - labels) ** 2)),
            "mean_shift": float(np.abs(preds - full_preds).mean()),
            "max_shift": float(np.abs(preds - full_preds).max()),
        }
        for name, preds in zip(FEATURES, ablated_preds.T, strict=True)
    ]
    assert_same_rows(valuation.feature_dropout(spark, odd), expected)


def test_token_attributions(spark, odd, saved):
    expected = []
    for card in brute_force.scorable(odd, held_out_only=True):
        tokens, full_pred = saved.subwords(card["oracle_text"])[:126], saved.hybrid_of(
            card
        )
        for token in set(tokens):
            ablated_pred = saved.hybrid(
                saved.token_vector([other for other in tokens if other != token]),
                card["scaled"],
            )
            token_fields = {
                "token": token,
                "n_uses": tokens.count(token),
                "attribution": float(full_pred - ablated_pred),
            }
            expected.append({"card_id": card["card_id"]} | token_fields)
    assert_same_rows(explanation.token_attribution(spark, odd), expected)


def test_hybrid_shapley_estimates_are_close_to_exact_values(spark, odd, saved):
    result_df = explanation.hybrid_shapley_approx(spark, odd)
    rows_by_key = {
        (row["card_id"], row["feature"]): row for row in collect_rows(result_df)
    }
    errors = []
    cards = brute_force.scorable(odd, held_out_only=True)
    assert len(rows_by_key) == 12 * len(cards)
    for card in cards:
        exact_values, base_value = brute_force.exact_shapley_values(
            lambda masks, card=card: compute_coalition_values(saved, card, masks), 12
        )
        estimates = np.array(
            [rows_by_key[card["card_id"], name]["attribution"] for name in MODEL_INPUTS]
        )
        row = rows_by_key[card["card_id"], "cmc"]
        assert [row["base_value"], row["pred_log"]] == pytest.approx(
            [base_value, saved.hybrid_of(card)], abs=2e-5
        )
        assert row["base_value"] + estimates.sum() == pytest.approx(
            row["pred_log"], abs=1e-9
        )
        is_baseline = [
            *(value == 0 for value in card["scaled"]),
            not saved.subwords(card["oracle_text"]),
        ]
        assert not estimates[is_baseline].any()
        errors.extend(np.abs(estimates - exact_values))
    assert (
        math.sqrt(np.mean(np.square(errors))) < 0.0025
        and np.quantile(errors, 0.99) < 0.01
    )
    assert_same_rows(
        explanation.hybrid_shapley_approx(spark, odd), rows_by_key.values(), 0
    )


def test_hybrid_shapley_values_are_exact_with_few_inputs_or_zero_tolerance(
    spark, odd, saved
):
    network = PriceNetwork.load(spark, odd)
    centers = np.array(network.spec.centers)
    scales = np.array(network.spec.spreads)
    cards = [
        {"scaled": (np.arange(11) < count) * 1.0, "oracle_text": "Flying" * (count > 2)}
        for count in (0, 1, 2, 3, 11)
    ]
    rows = [
        (card_id, card["oracle_text"], *(centers + card["scaled"] * scales))
        for card_id, card in enumerate(cards)
    ]
    encoded_df = create_local_df(
        spark,
        rows,
        f"card_id bigint, oracle_text string, {' double, '.join(FEATURES)} double",
    )
    expected = [
        {"card_id": card_id, "feature": name, "attribution": float(value)}
        for card_id, card in enumerate(cards)
        for name, value in zip(
            MODEL_INPUTS,
            brute_force.exact_shapley_values(
                lambda masks, card=card: compute_coalition_values(saved, card, masks),
                12,
            )[0],
            strict=True,
        )
    ]
    assert_same_rows(
        compute_input_attributions(encoded_df, network, tolerance=0).drop(
            "base_value", "pred_log"
        ),
        expected,
        1e-5,
    )
