"""Tests for the byte-level language ID CNN: forward pass, gradients and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardworth.llm import jobs, language_id
from cardworth.llm.language_id import LanguageConfig, fit_language, identify_language
from cardworth.runtime import create_local_df
from tests.comparing import read_stored_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_gradients_match,
    assert_save_load_round_trip,
    collect_by_key,
    make_corpus,
    run_on_edge_cases,
    make_text,
    with_conflicting_columns,
)

# Three synthetic languages, each defined by its alphabet.
ALPHABETS = {"aa": "aeimnst", "bb": "ouklrzw", "cc": "абвгдеж"}


def test_predictions_and_gradients_match_reference_convolution():
    rng = np.random.default_rng(0)
    config = LanguageConfig(embedding_size=3, filters_per_width=4)
    initial_weights = language_id.init_weights(config, 3, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    weights["output"] /= 10
    windows = rng.integers(0, 256, (5, 12), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def reference_predict() -> np.ndarray:
        def conv_max_pool(window: np.ndarray, width: int) -> np.ndarray:
            patches = [
                weights["embedding"][window[i : i + width]].ravel()
                for i in range(len(window) - width + 1)
            ]
            return (patches @ weights[f"filters_{width}"]).max(axis=0)

        pooled = [
            np.concatenate([conv_max_pool(window, width) for width in config.widths])
            for window in windows
        ]
        exp_logits = np.exp(
            np.maximum(pooled + weights["filter_bias"], 0) @ weights["output"]
            + weights["output_bias"]
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    assert language_id.predict(weights, windows, config.widths) == pytest.approx(
        reference_predict()
    )
    gradients = language_id.compute_gradients(weights, windows, labels, config.widths)
    assert_gradients_match(
        lambda: -np.log(reference_predict()[range(5), labels]).mean(),
        weights,
        gradients,
    )


@pytest.mark.parametrize("length", [1, 127, 128, 129, 252, 253, 1000])
def test_windows_cover_entire_text(length):
    text = make_text(1, 300)[:length]
    windows, counts = language_id.extract_windows(
        pa.array(["123", text, "next"]), LanguageConfig()
    )
    assert counts[0] == 0 and counts[2] == 1
    assert (windows[0].tobytes() + windows[1:-1, 4:].tobytes()).rstrip(
        b"\xff"
    ) == text.encode()


@pytest.fixture(scope="module")
def model(spark):
    languages = list(ALPHABETS)
    rows = [
        (key, make_text(key, 40, ALPHABETS[languages[key % 3]]), languages[key % 3])
        for key in range(10, 100)
    ]
    edge_cases = [
        (key, text, None if text else "never") for key, text in EDGE_CASE_ROWS
    ]
    train_df = with_conflicting_columns(
        create_local_df(
            spark,
            rows + rows[:3] + edge_cases,
            "doc_id bigint, text string, lang string",
        )
    )
    return fit_language(
        train_df, LanguageConfig(schedule=replace(LanguageConfig().schedule, steps=80))
    )


def test_predicts_majority_language_regardless_of_position(spark, model):
    mixed_text = (
        f"{make_text(1, 2_000, ALPHABETS['aa'])} {make_text(2, 6_000, ALPHABETS['bb'])}"
    )
    predictions = collect_by_key(
        identify_language(
            make_corpus(
                spark, [(1, mixed_text), (2, "где же беда"), (3, "12 + ٣ = 👍")]
            ),
            model,
        )
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [predictions[key]["lang_pred"] for key in (1, 2, 3)] == ["bb", "cc", "und"]
    assert predictions[1]["score"] == pytest.approx(0.75, abs=0.02)


def test_handles_edge_cases(spark, model):
    for row in run_on_edge_cases(
        spark, lambda docs: identify_language(docs, model), "score"
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (model.languages if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )


def test_model_save_load_round_trip(spark, model, tmp_path):
    assert_save_load_round_trip(spark, model, identify_language, tmp_path)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language(make_corpus(spark, []).withColumn("lang", lit("aa")))
    assert tuple(
        identify_language(make_corpus(spark, [(1, "a")]), untrained_model).first()
    ) == (1, "a", "und", 0.0)


def test_holdout_accuracy(spark, medium):
    predictions = collect_by_key(jobs.languages(spark, medium))
    holdout_rows = [
        row
        for row in read_stored_rows(medium, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        len(holdout_rows) > 200
        and np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in holdout_rows
            ]
        )
        > 0.98
    )
