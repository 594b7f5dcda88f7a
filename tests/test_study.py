"""End-to-end tests for the training entry points and the CLI."""

import hashlib
import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardworth.cli import main
from cardworth.models.store import load_model
from cardworth.operators.ensembles import BoostingConfig, ForestConfig
from cardworth.operators.scoring import score_cards
from cardworth.plans import etl_sql, explanation, exploration_sql, study, training
from cardworth.plans.inputs import load_gold_rows
from cardworth.runtime import create_local_df
from cardworth.schema import FEATURES
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql, read_stored_rows
from tests.odd_tables import make_card

FAST_CONFIG = study.StudyConfig(
    forest=ForestConfig(5, 2), boosting=BoostingConfig(5, max_depth=2)
).for_networks(epochs=1)


def expected_ridge_row(data_dir: str) -> dict:
    train = brute_force.matrix(data_dir, "train")
    test = brute_force.matrix(data_dir, "test")
    (weights, intercept), train_mean = brute_force.fit_ridge_on_rows(train), np.mean(
        [row["label"] for row in train]
    )
    metrics = brute_force.compute_metrics(
        [row["price_usd"] for row in test],
        [intercept + weights @ row["features"] for row in test],
    )
    baseline_msle = float(np.mean([(row["label"] - train_mean) ** 2 for row in test]))
    return {
        "model": "ridge",
        "n_train": len(train),
        "n_test": len(test),
        **metrics,
        "baseline_msle": baseline_msle,
    }


def collect_by_model(metrics_df) -> dict[str, dict]:
    return {row["model"]: row for row in collect_rows(metrics_df)}


def test_all_five_models_beat_mean_baseline(spark, medium):
    metrics = collect_by_model(training.train_all_models(spark, medium))
    expected_ridge = expected_ridge_row(medium)
    del expected_ridge["n_train"]
    assert_same_rows(
        [metrics.pop("ridge")], [expected_ridge | {"stage": "baseline", "epochs": 0}]
    )
    expected = {
        "random_forest": ("baseline", 0, 0.45),
        "boosted_trees": ("baseline", 0, 0.45),
        "text": ("deep", 5, 0.85),
        "hybrid": ("hybrid", 5, 0.55),
    }
    assert metrics.keys() == expected.keys()
    for name, (stage, epochs, max_msle_ratio) in expected.items():
        assert (
            metrics[name]["stage"],
            metrics[name]["epochs"],
            metrics[name]["n_test"],
        ) == (
            stage,
            epochs,
            expected_ridge["n_test"],
        )
        assert metrics[name]["msle"] < max_msle_ratio * expected_ridge["baseline_msle"]


def test_stored_attributions_sum_to_saved_model_predictions(spark, odd, tmp_path):
    metrics = collect_by_model(training.comparative_study(spark, odd, str(tmp_path)))
    assert_same_rows([metrics["ridge"]], [expected_ridge_row(odd)])
    for name in ("ridge", "random_forest", "boosted_trees"):
        attributions_df = explanation.open_attribution_store(spark, str(tmp_path)).load(
            name
        )
        totals_df = attributions_df.groupBy("card_id").agg(
            (F.sum("attribution") + F.max("base_value")).alias("total")
        )
        cards = collect_rows(
            totals_df.join(
                score_cards(
                    load_gold_rows(spark, odd), load_model(spark, str(tmp_path / name))
                ),
                "card_id",
            )
        )
        assert len(cards) == metrics[name]["n_test"]
        assert [row["total"] for row in cards] == pytest.approx(
            [row["pred_log"] for row in cards], abs=1e-9
        )
        expected = brute_force.compute_metrics(
            [row["price_usd"] for row in cards], [row["pred_log"] for row in cards]
        )
        assert {key: metrics[name][key] for key in expected} == pytest.approx(expected)
    assert (
        "| random_forest |"
        in (tmp_path / "comparisons/ridge-random_forest-boosted_trees.md").read_text()
    )


def test_single_baseline(spark, medium):
    (row,) = collect_rows(training.single_baseline(spark, medium))
    assert (row["model"], row["n_rounds"], row["features"]) == (
        "boosted_trees",
        1000,
        ",".join(FEATURES),
    )
    assert (
        row["n_train"] == len(brute_force.matrix(medium, "train"))
        and row["msle"] < 0.45 * row["baseline_msle"]
    )


def test_full_run_is_reproducible_from_its_gold_table(spark, medium, tmp_path):
    metrics = collect_by_model(training.full_run(spark, medium, str(tmp_path)))
    expected_gold = run_sql(
        medium, f"SELECT * FROM ({etl_sql.GOLD_ETL}) WHERE bulk_type = 'oracle_cards'"
    )
    assert len(metrics) == 5 and {row["n_gold"] for row in metrics.values()} == {
        len(expected_gold)
    }
    assert metrics["boosted_trees"]["msle"] < metrics["boosted_trees"]["baseline_msle"]

    gold_path = str(tmp_path / "gold.parquet/bulk_type=oracle_cards")
    config = study.StudyConfig().for_networks(epochs=5)
    rerun_metrics = collect_by_model(
        study.train_models(
            spark, gold_path, str(tmp_path / "models"), medium, ["hybrid"], config
        )
    )
    assert rerun_metrics["hybrid"]["msle"] == pytest.approx(metrics["hybrid"]["msle"])


def test_rerunning_one_stage_leaves_other_stages_unchanged(spark, small, odd, tmp_path):
    def get_other_stage_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/**/*.parquet")
            if "text" not in path.parts
        }

    study.train_stages(
        load_gold_rows(spark, small), str(tmp_path), small, config=FAST_CONFIG
    )
    old_mtimes = get_other_stage_mtimes()
    old_text_layers = read_stored_rows(str(tmp_path / "text"), "net_layers")
    assert collect_by_model(
        study.train_stages(
            load_gold_rows(spark, odd), str(tmp_path), small, ["deep"], FAST_CONFIG
        )
    ).keys() == {"text"}
    assert (
        get_other_stage_mtimes() == old_mtimes
        and read_stored_rows(str(tmp_path / "text"), "net_layers") != old_text_layers
    )


def test_study_trains_on_five_rows_without_key_column(spark, tmp_path):
    rarities = ["common", "uncommon", "rare", "mythic", "common"]
    prices = [0.5, 2.0, 15.0, 120.0, 0.2]
    rows = [
        (
            n,
            rarities[n],
            n,
            n,
            100 * n,
            n % 2,
            *(int(n == colour) for colour in range(5)),
            prices[n],
        )
        for n in range(5)
    ]
    schema = ", ".join(
        f"{name} {'string' if name == 'rarity' else 'bigint'}" for name in FEATURES
    )
    create_local_df(spark, rows, f"{schema}, price_usd double").write.parquet(
        str(tmp_path / "gold.parquet")
    )
    config = replace(FAST_CONFIG, exact_split=True)
    metrics_df = study.train_models(
        spark, str(tmp_path / "gold.parquet"), str(tmp_path), None, ["baseline"], config
    )
    assert [
        (row.n_train, row.n_test, math.isfinite(row.rmse))
        for row in metrics_df.collect()
    ] == [(4, 1, True)] * 3
    assert load_model(spark, str(tmp_path / "boosted_trees")).spec.classes == (
        "common",
        "mythic",
        "rare",
        "uncommon",
    )


def test_design_study_uses_custom_key_target_and_exact_split(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training, "StudyConfig", lambda **overrides: replace(FAST_CONFIG, **overrides)
    )
    representatives = run_sql(
        odd, f"SELECT * FROM ({exploration_sql.ONE_CARD_PER_DESIGN}) WHERE n_priced > 0"
    ).to_pylist()
    designs = [brute_force.cards(odd)[row["card_id"]] | row for row in representatives]
    classes = sorted({str(row["rarity"]) for row in designs})
    for row in designs:
        row["features"] = np.array(
            [
                (row | {"rarity": classes.index(str(row["rarity"]))})[n]
                for n in FEATURES
            ],
            float,
        )
    valid_designs = [
        row
        for row in designs
        if row["median_price"] >= 0 and np.isfinite(row["features"]).all()
    ]
    valid_designs.sort(
        key=lambda row: hashlib.md5(f"42:{row['oracle_id']}".encode()).hexdigest()
    )
    test, train = np.split(valid_designs, [math.ceil(len(valid_designs) / 5)])
    weights, intercept = brute_force.fit_ridge_on_rows(
        [row | {"label": math.log1p(row["median_price"])} for row in train]
    )

    actual = collect_rows(training.design_price_study(spark, odd, str(tmp_path)))
    assert all(
        math.isfinite(row.pop("forest_log") + row.pop("boosted_log")) for row in actual
    )
    expected = [
        {name: row[name] for name in ("oracle_id", "median_price")}
        | {
            "n_train": len(train),
            "ridge_log": float(intercept + weights @ row["features"]),
        }
        for row in test
    ]
    assert_same_rows(actual, expected)
    assert (
        "| 2 | median_price | double | Target Variable |"
        in (tmp_path / "dataset_schema.md").read_text()
    )
    for invalid_overrides in (
        {"key": "absent", "target": "median_price"},
        {"key": "oracle_id", "target": "absent"},
    ):
        config = replace(FAST_CONFIG, **invalid_overrides)
        with pytest.raises(ValueError, match="absent"):
            study.train_models(
                spark,
                str(tmp_path / "designs.parquet"),
                str(tmp_path),
                None,
                ["baseline"],
                config,
            )


def test_invalid_input_raises_and_writes_no_models(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="gold table"):
        study.train_models(
            spark, str(tmp_path / "absent.parquet"), str(tmp_path / "models"), small
        )
    with pytest.raises(ValueError, match="is_creature"):
        study.train_stages(
            load_gold_rows(spark, small).drop("is_creature"),
            str(tmp_path / "models"),
            small,
            config=FAST_CONFIG,
        )
    assert not list(tmp_path.iterdir())


def test_cli_pipeline_from_json_to_scores(spark, small, tmp_path):
    raw_path, gold_path, models_dir = (
        str(tmp_path / name) for name in ("cards.json", "gold.parquet", "models")
    )
    (tmp_path / "cards.json").write_text(
        json.dumps(
            [make_card(card_id, f"{card_id}.50") for card_id in range(40)]
            + [make_card(99, None)]
        )
    )
    assert main(["gold", raw_path, gold_path, "--as-of", "2020-01-31"]) == 0
    assert {
        row["days_since_release"] for row in read_stored_rows(str(tmp_path), "gold")
    } == {30}
    assert (
        main(
            [
                "train",
                gold_path,
                models_dir,
                "--encoder",
                small,
                "--stages",
                "deep",
                "--epochs",
                "1",
            ]
        )
        == 0
    )
    assert main(["boost", gold_path, models_dir, "--rounds", "3"]) == 0
    assert main(["report", models_dir]) == 0
    for name in ("text", "boosted_trees"):
        assert (
            main(
                [
                    "score",
                    raw_path,
                    str(tmp_path / "scores.parquet"),
                    "--model",
                    f"{models_dir}/{name}",
                ]
            )
            == 0
        )
        assert (
            sum(
                row["pred_usd"] is not None
                for row in read_stored_rows(str(tmp_path), "scores")
            )
            == 41
        )
    assert main(["ingest", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
