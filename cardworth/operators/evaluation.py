"""Evaluate training runs from their prediction log.

The log has one row per card, run, model and epoch, but may contain duplicate deliveries. Run sizes
are heavily skewed, so rows are only shuffled on a key that includes the card, or after
aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from cardworth.functions.cards import category_label, contains_flag
from cardworth.functions.metrics import (
    PRICE_BANDS,
    PriceBand,
    metric_aggregates,
    is_valid_prediction,
    log_error,
    mape,
    msle,
    rmse,
)
from cardworth.operators.joins import Lookup
from cardworth.operators.ranking import latest_per_key, top_n_per_group

RUN_MODEL_KEY = ("run_name", "model")
LOG_KEY = ("card_id", *RUN_MODEL_KEY, "epoch")


def get_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Filter the log to valid predictions and deduplicate them."""
    return (
        log_df.where(is_valid_prediction())
        .select(*LOG_KEY, "split", "price_usd", "pred_log")
        .distinct()
    )


def get_final_test_rows(log_df: DataFrame) -> DataFrame:
    """Return each model's valid test predictions from the latest epoch that has any."""
    test_df = log_df.where(is_valid_prediction() & (col("split") == "test"))
    last_epoch_lookup = Lookup(
        test_df.groupBy(*RUN_MODEL_KEY).agg(F.max("epoch").alias("last_epoch")),
        RUN_MODEL_KEY,
    )
    return get_valid_predictions(
        last_epoch_lookup.onto(test_df).where(col("epoch") == col("last_epoch"))
    )


def compute_final_metrics(
    log_df: DataFrame, bands: tuple[PriceBand, ...] = PRICE_BANDS
) -> DataFrame:
    """Compute all test metrics for each model's last epoch in a single scan."""
    test_df = get_valid_predictions(log_df).where(col("split") == "test")
    metrics_df = test_df.groupBy(*RUN_MODEL_KEY, "epoch").agg(
        F.count("*").alias("n_test"), *metric_aggregates(bands)
    )
    return latest_per_key(metrics_df, RUN_MODEL_KEY, ["epoch"])


def compute_band_errors(
    log_df: DataFrame, bands: tuple[PriceBand, ...] = PRICE_BANDS
) -> DataFrame:
    """Compute the card count and MAPE of every price band, including empty bands, per epoch and split."""
    group_cols = [*RUN_MODEL_KEY, "epoch", "split"]

    def band_metrics(band: PriceBand) -> Column:
        count = count_if(band.holds())
        error = mape(band.holds())
        return struct(
            lit(band.name).alias("band"), count.alias("n_cards"), error.alias("mape")
        )

    n_unbanded = count_if(
        ~array_contains(array(*map(PriceBand.holds, bands)), True)
    ).alias("n_unbanded")
    agg_df = (
        get_valid_predictions(log_df)
        .groupBy(*group_cols)
        .agg(n_unbanded, array(*map(band_metrics, bands)).alias("bands"))
    )
    return agg_df.select("*", inline("bands")).select(
        *group_cols, "band", "n_cards", "n_unbanded", "mape"
    )


def compute_learning_curves(log_df: DataFrame) -> DataFrame:
    """Compute train and validation loss, plus test RMSE and MAPE on dollar prices, per network and epoch."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    by_epoch = (
        get_valid_predictions(log_df)
        .where((col("epoch") >= 1) & (is_train | is_test))
        .groupBy(*RUN_MODEL_KEY, "epoch")
    )
    return by_epoch.agg(
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
        msle(is_train).alias("train_loss"),
        msle(is_test).alias("val_loss"),
        rmse(is_test).alias("rmse"),
        mape(is_test).alias("mape"),
    )


def find_best_epochs(log_df: DataFrame) -> DataFrame:
    """Find each network's earliest epoch with the lowest validation loss, and count how often the loss improved."""
    curves_df = compute_learning_curves(
        log_df.where(col("split") == "test")
    ).withColumn("loss", F.round("val_loss", 9))
    prior_epochs = (
        Window.partitionBy(*RUN_MODEL_KEY)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    improved = coalesce(col("loss") < F.min("loss").over(prior_epochs), lit(True))
    sort_key = struct("loss", "epoch")
    return (
        curves_df.withColumn("improved", improved)
        .groupBy(*RUN_MODEL_KEY)
        .agg(
            min_by("epoch", sort_key).alias("best_epoch"),
            min_by("val_loss", sort_key).alias("best_val_loss"),
            min_by("rmse", sort_key).alias("best_rmse"),
            F.max("epoch").alias("last_epoch"),
            max_by("val_loss", "epoch").alias("last_val_loss"),
            count_if("improved").cast("int").alias("n_saves"),
        )
    )


def compute_top_k_overlap(
    df: DataFrame, k_values: Sequence[int] = (10, 100)
) -> DataFrame:
    """Compute the overlap between the top ``k`` cards by actual and by predicted price, per model and ``k``."""
    scores_df = df.select(
        *RUN_MODEL_KEY,
        "card_id",
        posexplode(array("price_usd", "pred_log")).alias("list", "score")
    )
    ranked_df = top_n_per_group(
        scores_df, [*RUN_MODEL_KEY, "list"], [desc("score"), "card_id"], max(k_values)
    )
    top_k_df = ranked_df.withColumn("k", explode(lit(list(k_values)))).where(
        col("place") <= col("k")
    )
    # Each group has at most 2 * k rows; a hit is a card that appears in both rankings.
    overlap_df = top_k_df.groupBy(*RUN_MODEL_KEY, "k").agg(
        F.max("place").alias("n_top"),
        (F.count("*") - size(collect_set("card_id"))).cast("int").alias("n_hits"),
    )
    return overlap_df.withColumn("accuracy", col("n_hits") / col("n_top"))


def compute_segment_errors(df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Compute each model's error and bias by rarity, set and card kind (creature or other)."""
    kind = when(contains_flag("type_line", "Creature") == 1, "creature").otherwise(
        "other"
    )
    joined_df = df.join(
        cards_df.select("card_id", "rarity", "set_name", kind.alias("kind")),
        "card_id",
        "left",
    )
    long_df = joined_df.unpivot(
        [*RUN_MODEL_KEY, "price_usd", "pred_log"],
        ["rarity", "set_name", "kind"],
        "dimension",
        "segment",
    )
    return long_df.groupBy(
        *RUN_MODEL_KEY, "dimension", category_label("segment").alias("segment")
    ).agg(
        F.count("*").alias("n_test"),
        rmse().alias("rmse"),
        msle().alias("msle"),
        avg(log_error()).alias("bias_log"),
    )


def compare_models_pairwise(df: DataFrame, tie_tolerance: float = 1e-12) -> DataFrame:
    """Compare the squared log errors of each pair of models in a run, on the cards that both scored.

    A card has one row per model in its run, so the collected arrays are bounded by the run's model count.
    """
    errors = sort_array(
        collect_list(struct("model", (log_error() ** 2).alias("error")))
    )
    card_errors_df = df.groupBy("run_name", "card_id").agg(errors.alias("errors"))
    exploded_df = card_errors_df.select(
        "run_name", "errors", posexplode("errors").alias("position", "a")
    )
    later_models = F.slice("errors", col("position") + 2, size("errors"))
    pairs_df = exploded_df.select("run_name", "a", explode(later_models).alias("b"))
    error_diff = col("a.error") - col("b.error")
    return pairs_df.groupBy(
        "run_name", col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.count("*").alias("n_cards"),
        count_if(error_diff < -tie_tolerance).alias("a_wins"),
        count_if(error_diff > tie_tolerance).alias("b_wins"),
        avg(error_diff).alias("mean_diff"),
        (stddev_samp(error_diff) / sqrt(F.count("*"))).alias("std_error"),
    )
