"""Jobs that train price models on the card catalogue in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardworth.functions.cards import log_price_to_usd
from cardworth.models.encoder import TextEncoder
from cardworth.models.network import PriceNetwork
from cardworth.models.store import load_model
from cardworth.operators import ridge, scoring
from cardworth.operators.catalogue import one_per_design
from cardworth.operators.features import (
    filter_split,
    prepare_training_rows,
    with_label_and_split,
)
from cardworth.operators.head_refit import refit_output_layer
from cardworth.operators.network_training import TrainingState
from cardworth.plans import study
from cardworth.plans.etl import DATA_CARD, document_table, gold_table
from cardworth.plans.inputs import (
    all_cards,
    load_encoded_rows,
    load_gold_rows,
    load_test_cards,
    load_raw_cards,
)
from cardworth.plans.study import StudyConfig
from cardworth.runtime import create_local_df, new_work_dir
from cardworth.schema import FEATURES, TABLE_SCHEMAS, VALUATION_DATE
from cardworth.sources.model_tables import get_current_version
from cardworth.sources.tables import read_table, table_path, write_table


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of the naive mean baselines that every price model should outperform."""
    return scoring.evaluate_mean_baselines(load_encoded_rows(spark, data_dir)[0])


def ridge_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ridge baseline, and return its coefficients."""
    output = output or new_work_dir(spark, "ridge")
    study.train_baseline("ridge", *load_encoded_rows(spark, data_dir), output)
    return read_table(spark, get_current_version(spark, output).folder, "coefficients")


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ridge regularisation strength by five-fold cross-validation."""
    return ridge.cross_validate(*load_encoded_rows(spark, data_dir))


def model_store_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the ridge baseline, then write its predictions for both priced and unpriced cards."""
    output = output or new_work_dir(spark, "ridge")
    study.train_baseline(
        "ridge", *load_encoded_rows(spark, data_dir), f"{output}/ridge"
    )
    scored_df = scoring.score_cards(
        all_cards(spark, data_dir), load_model(spark, f"{output}/ridge")
    )
    return write_table(scored_df, table_path(output, "ridge_scores"))


def text_linear_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-set predictions of a ridge probe on frozen text embeddings, to measure their price signal."""
    labelled_df = with_label_and_split(load_gold_rows(spark, data_dir, spread=True))
    predictions_df = ridge.fit_predict_text_probe(
        labelled_df, TextEncoder.load(spark, data_dir)
    )
    return predictions_df.select(
        "card_id", "price_usd", "pred_log", log_price_to_usd().alias("pred_usd")
    )


def batch_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ridge baseline, and return its test-set predictions."""
    return _predict_test_split(spark, data_dir, "ridge", output)


def random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a random forest of 200 trees, and return its test-set predictions."""
    return _predict_test_split(spark, data_dir, "random_forest", output)


def boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a boosted model of 500 trees, and return its test-set predictions."""
    return _predict_test_split(spark, data_dir, "boosted_trees", output)


def single_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a single boosted model of 1,000 trees, and return the saved model's test metrics."""
    output = output or new_work_dir(spark, "baseline")
    return study.train_single_baseline(
        spark, _write_gold_table(spark, data_dir, output), output
    )


def comparative_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save, explain and compare the ridge, random forest and boosted models on the same split."""
    output = output or new_work_dir(spark, "study")
    comparison_df = study.train_models(
        spark, _write_gold_table(spark, data_dir, output), output, stages=["baseline"]
    )
    return comparison_df.drop("stage", "epochs")


def design_price_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the three baselines on median design prices, and return their log-price predictions for the test set.

    The ``designs`` table holds each priced design's median price across printings and the features of its latest
    priced printing. It is published with a data card and used like any gold table, with an exact 80/20 split.
    """
    output = output or new_work_dir(spark, "designs")
    config = StudyConfig(key="oracle_id", target="median_price", exact_split=True)
    priced_df = one_per_design(load_raw_cards(spark, data_dir)).where(
        col("n_priced") > 0
    )
    enriched_df = priced_df.join(
        all_cards(spark, data_dir).select("card_id", *FEATURES), "card_id"
    )
    path = table_path(output, "designs")
    designs_df = write_table(
        enriched_df.select(config.key, "n_printings", config.target, *FEATURES), path
    )
    document_table(designs_df, f"{output}/{DATA_CARD}", config.key, config.target)
    n_train = (
        study.train_models(spark, path, output, stages=["baseline"], config=config)
        .first()
        .n_train
    )

    prediction_cols = {
        "ridge": "ridge_log",
        "random_forest": "forest_log",
        "boosted_trees": "boosted_log",
    }
    models = {
        column: load_model(spark, f"{output}/{name}")
        for name, column in prediction_cols.items()
    }
    return filter_split(
        config.rows(config.renamed(designs_df), models["ridge_log"].spec), "test"
    ).select(
        config.key,
        config.target,
        lit(n_train).cast("bigint").alias("n_train"),
        *(model.prediction().alias(column) for column, model in models.items()),
    )


def text_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the text-only network for three epochs, save it, and return its test-set predictions."""
    output = output or new_work_dir(spark, "text")
    gold = load_gold_rows(spark, data_dir, spread=True)
    study.train_text(gold, TextEncoder.load(spark, data_dir), output)
    return scoring.predict(
        filter_split(with_label_and_split(gold), "test"),
        PriceNetwork.load(spark, output),
    )


def hybrid_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the hybrid network for ten epochs, and return the test-set predictions from its best epoch."""
    output = output or new_work_dir(spark, "hybrid")
    state = study.train_hybrid(
        load_gold_rows(spark, data_dir, spread=True),
        TextEncoder.load(spark, data_dir),
        output,
    )
    network = PriceNetwork.load(spark, output)
    predictions_df = scoring.predict(
        load_test_cards(spark, data_dir, network.spec), network
    )
    return predictions_df.withColumn("best_epoch", lit(state.kept_epoch))


def hybrid_training_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the hybrid network for five epochs, resume from its checkpoint for five more, and return the history."""
    output = output or new_work_dir(spark, "hybrid")
    gold = load_gold_rows(spark, data_dir, spread=True)
    study.train_hybrid(
        gold,
        TextEncoder.load(spark, data_dir),
        output,
        StudyConfig().for_networks(epochs=5),
    )
    state = study.train_hybrid(
        gold,
        TextEncoder.load(spark, output),
        output,
        StudyConfig().for_networks(epochs=10),
    )
    return _build_history_df(spark, state).drop("rmse", "mape")


def encoder_fine_tune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fine-tune the full text encoder in the text-only network, then in the hybrid, and return both histories.

    Each ``stage`` saves its encoder and tokenizer in the format that the embedding jobs load.
    """
    output = output or new_work_dir(spark, "fine-tuned")
    gold = load_gold_rows(spark, data_dir, spread=True)
    config = StudyConfig().for_networks(
        epochs=3, rate=5e-4, tune_encoder=True, keep_best=True
    )
    text_state = study.train_text(
        gold, TextEncoder.load(spark, data_dir), f"{output}/text", config
    )
    hybrid_state = study.train_hybrid(
        gold, TextEncoder.load(spark, f"{output}/text"), f"{output}/hybrid", config
    )
    text_history_df, hybrid_history_df = (
        _build_history_df(spark, state)
        .select(lit(stage).alias("stage"), "*")
        .drop("attempt")
        for stage, state in (("text", text_state), ("hybrid", hybrid_state))
    )
    return text_history_df.unionByName(hybrid_history_df)


def hybrid_head_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the saved hybrid network's output layer on current prices, saving whenever validation loss improves."""
    output = output or new_work_dir(spark, "refitted")
    saved_network = PriceNetwork.load(spark, data_dir)
    encoded_df = prepare_training_rows(
        load_gold_rows(spark, data_dir, spread=True), saved_network.spec
    )
    history = []
    best_val_loss = float("inf")
    version = None
    for epoch_result, network in refit_output_layer(encoded_df, saved_network):
        history.append(epoch_result)
        if epoch_result.val_loss is not None and epoch_result.val_loss < best_val_loss:
            best_val_loss = epoch_result.val_loss
            version = network.save(spark, output, version)
    return create_local_df(
        spark,
        history,
        "epoch int, train_loss double, val_loss double, weight_shift double",
    )


def train_all_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table, train all five models on it (five epochs per network), and compare them."""
    output = output or new_work_dir(spark, "models")
    config = StudyConfig().for_networks(epochs=5)
    gold_path = _write_gold_table(spark, data_dir, output)
    return study.train_models(spark, gold_path, output, data_dir, config=config).drop(
        "n_train"
    )


def full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: build gold tables from raw downloads, then train, save and compare five models."""
    output = output or new_work_dir(spark, "full-run")
    config = StudyConfig().for_networks(epochs=5)
    downloads_path = table_path(data_dir, "bulk_files")
    comparison_df = study.run_full_pipeline(
        spark, downloads_path, output, data_dir, VALUATION_DATE, config=config
    )
    return comparison_df.select(
        "model", "n_gold", "n_train", "n_test", "rmse", "mape", "msle", "baseline_msle"
    )


def _write_gold_table(spark: SparkSession, data_dir: str, output: str) -> str:
    gold_table(spark, data_dir, output)
    return table_path(output, "gold")


def _predict_test_split(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    encoded_df, spec = load_encoded_rows(spark, data_dir, spread=True)
    model = study.train_baseline(
        name, encoded_df, spec, output or new_work_dir(spark, name)
    )
    return scoring.predict(filter_split(encoded_df, "test"), model)


def _build_history_df(spark: SparkSession, progress: TrainingState) -> DataFrame:
    is_best = (col("epoch") == progress.kept_epoch) & col("val_loss").isNotNull()
    return create_local_df(
        spark, progress.history, TABLE_SCHEMAS["history"]
    ).withColumn("is_best", is_best)
