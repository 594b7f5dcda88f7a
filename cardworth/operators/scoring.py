"""Batch scoring of cards with fitted models, and model evaluation on held-out data."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from cardworth.functions.cards import category_label, log_price_to_usd
from cardworth.functions.metrics import metric_aggregates
from cardworth.models.store import PriceModel
from cardworth.models.trees import TreeEnsemble
from cardworth.operators.features import filter_split
from cardworth.operators.joins import Lookup
from cardworth.operators.ranking import top_n_per_group
from cardworth.runtime import create_local_df
from cardworth.tasks import ship_package, to_matrix


def predict(
    encoded_df: DataFrame, model: PriceModel, *passthrough_cols: str
) -> DataFrame:
    """Return each encoded card's actual price and its predicted price, in log scale and in USD."""
    predictions_df = encoded_df.select(
        "card_id", *passthrough_cols, "price_usd", model.prediction().alias("pred_log")
    )
    return predictions_df.withColumn("pred_usd", log_price_to_usd())


def score_cards(
    cards_df: DataFrame, model: PriceModel, *passthrough_cols: str
) -> DataFrame:
    """Like ``predict``, but for unencoded gold rows. Cards that the model cannot encode get null predictions."""
    if model.spec is None:
        return predict(cards_df, model, *passthrough_cols)
    prediction = when(isnull("problem"), model.prediction()).alias("pred_log")
    return (
        model.spec.encode(cards_df)
        .select("card_id", *passthrough_cols, "price_usd", prediction)
        .withColumn("pred_usd", log_price_to_usd())
    )


def stack_model_predictions(
    cards_df: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Unpivot predictions to one row per ``model`` and card, scanning the cards once."""
    log_predictions = array(*predictions.values()).cast("array<double>")
    predictions_by_model = map_from_arrays(
        lit(list(predictions)).cast("array<string>"), "logs"
    )
    wide_df = cards_df.select("card_id", "price_usd", log_predictions.alias("logs"))
    long_df = wide_df.select(
        "card_id", "price_usd", explode(predictions_by_model).alias("model", "pred_log")
    )
    return long_df.select(
        "model",
        "card_id",
        "price_usd",
        "pred_log",
        log_price_to_usd().alias("pred_usd"),
    )


def compute_group_metrics(
    scored_df: DataFrame, group_col: str, groups: list[str], *metrics: Column
) -> DataFrame:
    """Compute ``n_test`` and the given metrics (all by default) per group, including listed groups with no rows."""
    groups_df = create_local_df(
        scored_df.sparkSession, [(group,) for group in groups], f"{group_col} string"
    )
    padded_df = scored_df.unionByName(groups_df, allowMissingColumns=True)
    return padded_df.groupBy(group_col).agg(
        count("card_id").alias("n_test"), *(metrics or metric_aggregates())
    )


def evaluate_mean_baselines(df: DataFrame) -> DataFrame:
    """Compute test metrics for two baselines: the global and the per-rarity mean of the training labels."""
    rarity_totals_df = (
        filter_split(df, "train")
        .groupBy("rarity")
        .agg(count("*").alias("n"), F.sum("label").alias("total"))
    )
    rarity_lookup = Lookup(rarity_totals_df, ["rarity"])
    n_train, global_mean = rarity_lookup.table.agg(
        F.sum("n"), try_divide(F.sum("total"), F.sum("n"))
    ).first()
    global_mean = lit(global_mean).cast("double")
    predictions = {
        "global_mean": global_mean,
        "rarity_mean": coalesce(col("total") / col("n"), global_mean),
    }
    scored_df = stack_model_predictions(
        rarity_lookup.onto(filter_split(df, "test")), predictions
    )
    metrics_df = compute_group_metrics(scored_df, "model", list(predictions))
    return metrics_df.select(
        "model",
        lit(n_train or 0).cast("bigint").alias("n_train"),
        *metrics_df.columns[1:],
    )


def compute_boosting_curve(df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Compute the log-price RMSE after each tree, for test and non-test rows, in one pass.

    Tasks emit partial sums per tree, which avoids exploding the rows by the number of trees.
    """
    spark = df.sparkSession
    ship_package(spark)
    trees_bc = spark.sparkContext.broadcast(ensemble.trees)
    schema = "tree_no bigint, n_test bigint, n_rest bigint, test_squares double, rest_squares double"

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            errors = -batch["label"].to_numpy()
            sums = []
            is_test = batch["is_test"].to_numpy(zero_copy_only=False)
            n_test = int(is_test.sum())
            split_masks = np.array([is_test, ~is_test], float)
            for tree in trees_bc.value:
                errors += tree.predict(features)
                sums.append(
                    (
                        tree.number,
                        n_test,
                        len(batch) - n_test,
                        *(split_masks @ errors**2),
                    )
                )
            if sums:
                yield pa.record_batch(list(zip(*sums, strict=True)), names=output_cols)

    all_trees_df = create_local_df(
        spark, [(tree.number, 0, 0, 0.0, 0.0) for tree in ensemble.trees], schema
    )
    output_cols = all_trees_df.columns
    inputs_df = df.select(
        ensemble.spec.vector().alias("features"),
        "label",
        (col("split") == "test").alias("is_test"),
    )
    partial_sums_df = inputs_df.mapInArrow(sum_squared_errors, schema).union(
        all_trees_df
    )
    return partial_sums_df.groupBy(col("tree_no").cast("int").alias("tree_no")).agg(
        F.sum("n_test").alias("n_test"),
        F.sum("n_rest").alias("n_rest"),
        sqrt(try_divide(F.sum("test_squares"), F.sum("n_test"))).alias("test_rmse_log"),
        sqrt(try_divide(F.sum("rest_squares"), F.sum("n_rest"))).alias("rest_rmse_log"),
    )


def find_most_mispriced(
    encoded_df: DataFrame, model: PriceModel, top_n: int = 10
) -> DataFrame:
    """Return each set's most underpriced (``cheap``) and overpriced (``dear``) cards relative to the prediction."""
    scored_df = predict(
        encoded_df.where(col("price_usd") >= 0), model, "name", "set_name"
    )
    price_gap = col("pred_usd") - col("price_usd")
    scored_df = scored_df.withColumns(
        {"gap_usd": price_gap, "gap": F.round(price_gap, 6)}
    )
    mispriced_df = scored_df.where(col("gap") != 0).withColumns(
        {
            "set_name": category_label("set_name"),
            "side": when(col("gap") > 0, "cheap").otherwise("dear"),
        }
    )
    top_df = top_n_per_group(
        mispriced_df, ["set_name", "side"], [F.abs("gap").desc(), "card_id"], top_n
    )
    return top_df.select(
        "set_name",
        "side",
        "place",
        "card_id",
        "name",
        "price_usd",
        "pred_usd",
        "gap_usd",
    )
