"""Jobs that batch-score the catalogue with saved models and run diagnostics on those models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, log1p, when

from cardworth.functions.metrics import mape, msle, rmse
from cardworth.models.network import PriceNetwork
from cardworth.models.store import load_model
from cardworth.models.trees import TreeEnsemble
from cardworth.operators import scoring
from cardworth.operators.features import encode_scorable_cards, prepare_training_rows
from cardworth.operators.gold import derive_fields
from cardworth.operators.network_probes import (
    TEXT_INPUT,
    input_names,
    score_at_lengths,
    score_ablations,
)
from cardworth.plans.inputs import all_cards, load_gold_rows, load_test_cards
from cardworth.runtime import repartition_small_scan, create_local_df, new_work_dir
from cardworth.sources.tables import read_catalogue, table_path, write_table


def score_catalogue(
    spark: SparkSession, input_path: str, model_dir: str, output_path: str, as_of: date
) -> DataFrame:
    """Score every card in a raw catalogue with a saved model of any type, and write the predictions."""
    cards_df = derive_fields(
        repartition_small_scan(read_catalogue(spark, input_path)), as_of
    )
    return write_table(
        scoring.score_cards(cards_df, load_model(spark, model_dir), "name"), output_path
    )


def tree_batch_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each saved tree ensemble's predictions for every scorable card."""
    ensembles, spec = TreeEnsemble.load_all(spark, data_dir)
    cards_df = encode_scorable_cards(all_cards(spark, data_dir, spread=True), spec)
    scored_df = scoring.stack_model_predictions(
        cards_df, {name: model.prediction() for name, model in ensembles.items()}
    )
    return write_table(
        scored_df, table_path(output or new_work_dir(spark, "scores"), "tree_scores")
    )


def hybrid_batch_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved hybrid network's predictions for every scorable card."""
    network = PriceNetwork.load(spark, data_dir)
    scored_df = scoring.predict(
        encode_scorable_cards(all_cards(spark, data_dir, spread=True), network.spec),
        network,
    )
    return write_table(
        scored_df, table_path(output or new_work_dir(spark, "scores"), "hybrid_scores")
    )


def mispriced_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most underpriced and ten most overpriced cards per set, according to the boosted model."""
    model = TreeEnsemble.load(spark, data_dir, "boosted_trees")
    return scoring.find_most_mispriced(
        encode_scorable_cards(load_gold_rows(spark, data_dir, spread=True), model.spec),
        model,
    )


def boosting_eval_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's error after each tree, to show when more trees stop reducing it."""
    model = TreeEnsemble.load(spark, data_dir, "boosted_trees")
    return scoring.compute_boosting_curve(
        prepare_training_rows(load_gold_rows(spark, data_dir, spread=True), model.spec),
        model,
    )


def modality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved hybrid network's test error with text only, tabular features only, both and neither."""
    network = PriceNetwork.load(spark, data_dir)
    ablations = {
        "full": (),
        "text_only": network.spec.names,
        "stats_only": (TEXT_INPUT,),
        "neither": input_names(network),
    }
    scored_df = score_ablations(
        load_test_cards(spark, data_dir, network.spec), network, ablations
    )
    return scoring.compute_group_metrics(scored_df, "setting", list(ablations))


def feature_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the saved hybrid network's test-set predictions change when each tabular feature is ablated."""
    network = PriceNetwork.load(spark, data_dir)
    ablations = {name: (name,) for name in network.spec.names}
    scored_df = score_ablations(
        load_test_cards(spark, data_dir, network.spec), network, ablations
    )
    prediction_shift = F.abs(col("pred_log") - col("full_log"))
    return scoring.compute_group_metrics(
        scored_df.withColumnRenamed("setting", "feature"),
        "feature",
        list(ablations),
        avg((col("full_log") - log1p("price_usd")) ** 2).alias("msle_full"),
        msle().alias("msle_dropped"),
        avg(prediction_shift).alias("mean_shift"),
        F.max(prediction_shift).alias("max_shift"),
    )


def sequence_length_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (32, 64, 128)
) -> DataFrame:
    """Report the saved hybrid network's test-set token usage, errors and prediction shift per maximum sequence length.

    A card's shift is the absolute difference between its predicted log price and the prediction at the longest
    length. Each text is tokenized only once.
    """
    network = PriceNetwork.load(spark, data_dir)
    scored_df = score_at_lengths(
        load_test_cards(spark, data_dir, network.spec), network, lengths
    )
    lengths_df = create_local_df(
        spark, [(length,) for length in lengths], "max_length int"
    )
    is_truncated = col("n_pieces") + 2 > col("max_length")
    token_count = when(is_truncated, col("max_length")).otherwise(col("n_pieces") + 2)
    prediction_shift = F.abs(col("pred_log") - col("full_log"))
    return (
        scored_df.unionByName(lengths_df, allowMissingColumns=True)
        .groupBy("max_length")
        .agg(
            count("card_id").alias("n_test"),
            count_if(is_truncated).alias("n_truncated"),
            coalesce(F.sum(token_count), lit(0)).alias("n_tokens"),
            rmse().alias("rmse"),
            mape().alias("mape"),
            msle().alias("msle"),
            avg(prediction_shift).alias("mean_shift"),
            F.max(prediction_shift).alias("max_shift"),
        )
    )
