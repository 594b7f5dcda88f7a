"""Jobs that evaluate past training runs from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from cardworth.functions.metrics import percentage_error
from cardworth.operators import evaluation
from cardworth.operators.profiling import approximate_quantiles
from cardworth.plans.inputs import prediction_log, load_raw_cards


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE in dollars, MAPE (overall and by price band) and MSLE for each run and model."""
    return evaluation.compute_final_metrics(prediction_log(spark, data_dir))


def binned_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE for the bulk, mid and high-end price bands per epoch and split."""
    return evaluation.compute_band_errors(prediction_log(spark, data_dir))


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curves for each neural network run."""
    return evaluation.compute_learning_curves(prediction_log(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the checkpoint with the lowest validation loss for each neural network run."""
    return evaluation.find_best_epochs(prediction_log(spark, data_dir))


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's overlap between the predicted and actual top 10 and top 100 cards by price."""
    return evaluation.compute_top_k_overlap(_load_final_test_rows(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by rarity, set and card type."""
    return evaluation.compute_segment_errors(
        _load_final_test_rows(spark, data_dir), load_raw_cards(spark, data_dir)
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models within a run using paired per-card errors."""
    return evaluation.compare_models_pairwise(_load_final_test_rows(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's median and tail percentage errors, which are robust to near-zero prices."""
    errors_df = _load_final_test_rows(spark, data_dir).withColumn(
        "pct_error", percentage_error()
    )
    return approximate_quantiles(
        errors_df, evaluation.RUN_MODEL_KEY, "pct_error", (50, 90, 99), "n_test"
    )


def _load_final_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_final_test_rows(prediction_log(spark, data_dir))
