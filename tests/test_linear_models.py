"""Tests for ridge regression and its attributions against a least-squares fit on the full feature matrix."""

import math
from statistics import fmean

import numpy as np
import pytest

from cardworth.plans import explanation, training
from cardworth.schema import FEATURES
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import make_card


@pytest.mark.parametrize("tables", ["medium", "odd"], indirect=True)
def test_coefficients(spark, tables):
    train_rows = brute_force.matrix(tables, "train")
    weights, intercept = brute_force.fit_ridge_on_rows(train_rows)
    terms = zip([*FEATURES, "intercept"], [*weights.tolist(), intercept], strict=True)
    expected = [
        {"term": term, "coefficient": value, "n_train": len(train_rows)}
        for term, value in terms
    ]
    assert_same_rows(training.ridge_regression(spark, tables), expected, 1e-11)


def test_constant_features_get_zero_weight_and_fit_is_stable_with_extreme_values(
    spark, folder_of
):
    cards = [
        make_card(card_id, f"{card_id % 7}.5", cmc=float(card_id % 7))
        for card_id in range(60)
    ]
    data_dir = folder_of(
        cards=[
            *cards,
            make_card(61, power="2147483647"),
            make_card(62, power="2147483647"),
        ]
    )
    weights, _ = brute_force.fit_ridge_on_rows(brute_force.matrix(data_dir, "train"))
    coefficients = {
        row["term"]: row["coefficient"]
        for row in collect_rows(training.ridge_regression(spark, data_dir))
    }
    assert coefficients["cmc"] == pytest.approx(weights[0], abs=1e-7)
    assert {name for name in FEATURES if coefficients[name] != 0} == {
        "cmc",
        "power_num",
    }


def test_held_out_predictions(spark, odd):
    weights, intercept = brute_force.fit_ridge_on_rows(brute_force.matrix(odd, "train"))
    test_rows = brute_force.matrix(odd, "test")
    expected = [
        brute_force.prediction_row(row, intercept + weights @ row["features"])
        for row in test_rows
    ]
    assert_same_rows(training.batch_predict(spark, odd), expected)


def test_saved_model_scores_every_card_and_overwrites_previous_model(
    spark, odd, small, tmp_path
):
    cards = brute_force.cards(odd).values()
    rarity_by_id = {
        card["card_id"]: "None" if card["rarity"] is None else card["rarity"]
        for card in cards
    }
    rarity_classes = sorted(
        {
            rarity_by_id[card["card_id"]]
            for card in cards
            if card["price_usd"] is not None
        }
    )
    weights, intercept = brute_force.fit_ridge_on_rows(brute_force.matrix(odd, "train"))
    expected = []
    for card in cards:
        rarity_code = (
            rarity_classes.index(rarity_by_id[card["card_id"]])
            if rarity_by_id[card["card_id"]] in rarity_classes
            else None
        )
        features = np.array(
            [(card | {"rarity": rarity_code})[name] for name in FEATURES], float
        )
        if np.isfinite(features).all():
            expected.append(
                brute_force.prediction_row(card, intercept + weights @ features)
            )
        else:
            expected.append(
                brute_force.prediction_row(card, 0)
                | {"pred_log": None, "pred_usd": None}
            )
    training.model_store_predict(spark, small, str(tmp_path))
    assert_same_rows(training.model_store_predict(spark, odd, str(tmp_path)), expected)


def test_cross_validation(spark, odd):
    rows, expected = brute_force.matrix(odd), []
    folds = [brute_force.cards(odd)[row["card_id"]]["lot"] // 2000 for row in rows]
    for alpha in (1, 10, 100, 1000, 10000):
        for fold in range(5):
            test_rows = [
                row
                for row, row_fold in zip(rows, folds, strict=True)
                if row_fold == fold
            ]
            train_rows = [
                row
                for row, row_fold in zip(rows, folds, strict=True)
                if row_fold != fold
            ]
            weights, intercept = brute_force.fit_ridge_on_rows(train_rows, alpha)
            msle = fmean(
                (intercept + weights @ row["features"] - row["label"]) ** 2
                for row in test_rows
            )
            expected.append(
                {
                    "alpha": alpha,
                    "fold": fold,
                    "n_train": len(train_rows),
                    "n_test": len(test_rows),
                    "msle": msle,
                }
            )
    best_row = min(
        expected,
        key=lambda row: fmean(
            other["msle"] for other in expected if other["alpha"] == row["alpha"]
        ),
    )
    expected = [row | {"chosen": row["alpha"] == best_row["alpha"]} for row in expected]
    assert_same_rows(training.ridge_cross_validation(spark, odd), expected)


def test_text_linear_probe(spark, odd, saved):
    priced_cards = [
        card
        for card in brute_force.cards(odd).values()
        if card["price_usd"] is not None and card["price_usd"] >= 0
    ]
    train_cards = [card for card in priced_cards if card["lot"] >= 2000]
    weights, intercept = brute_force.ridge(
        [saved.text_vector(card["oracle_text"]) for card in train_cards],
        [math.log1p(card["price_usd"]) for card in train_cards],
    )
    expected = [
        brute_force.prediction_row(
            card, intercept + weights @ saved.text_vector(card["oracle_text"])
        )
        for card in priced_cards
        if card["lot"] < 2000
    ]
    assert_same_rows(training.text_linear_probe(spark, odd), expected, 1e-7)


def test_linear_attributions(spark, odd):
    weights, intercept = brute_force.fit_ridge_on_rows(brute_force.matrix(odd, "train"))
    test_rows = brute_force.matrix(odd, "test")
    feature_means = np.mean([row["features"] for row in test_rows], axis=0)
    expected = [
        {
            "card_id": row["card_id"],
            "feature": name,
            "feature_value": row[name],
            "attribution": float(weights[index] * (row[name] - feature_means[index])),
            "base_value": float(intercept + weights @ feature_means),
        }
        for row in test_rows
        for index, name in enumerate(FEATURES)
    ]
    assert_same_rows(explanation.linear_shap(spark, odd), expected)
