"""Ridge regression from moments computed in one pass, so additional fits never rescan the data."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from cardworth.functions.sampling import assign_fold
from cardworth.functions.text import normalize_for_tokenizer
from cardworth.models.encoder import TextEncoder, EmbeddingTable
from cardworth.models.linear import INTERCEPT, LinearModel
from cardworth.models.spec import FeatureSpec
from cardworth.operators.features import filter_split
from cardworth.operators.moments import compute_moments, pooled
from cardworth.runtime import create_local_df
from cardworth.tasks import apply_model

RIDGE_ALPHAS = (1, 10, 100, 1_000, 10_000)


def fit_ridge(df: DataFrame, spec: FeatureSpec, alpha: float = 1.0) -> LinearModel:
    """Fit ridge regression on the unscaled features of the train split. The intercept is not penalised."""
    (train_moments,) = compute_moments(
        filter_split(df, "train"), [spec.vector()], len(spec.names)
    )
    if train_moments is None:
        return LinearModel(spec, {}, 0)
    weights, intercept = train_moments.ridge(alpha)
    coefficients = dict(zip(spec.names, weights.tolist(), strict=True))
    return LinearModel(spec, coefficients | {INTERCEPT: intercept}, train_moments.count)


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec,
    alphas: Sequence[int] = RIDGE_ALPHAS,
    num_folds: int = 5,
) -> DataFrame:
    """Compute the validation error for every alpha and fold, and flag the best alpha as ``chosen``."""
    fold_filters = [col("fold") == fold for fold in range(num_folds)]
    folds_df = df.withColumn("fold", assign_fold(num_folds))
    fold_moments = compute_moments(
        folds_df, [spec.vector()], len(spec.names), groups=fold_filters
    )
    results = []
    errors = {alpha: [] for alpha in alphas}
    for fold, test in enumerate(fold_moments):
        train = pooled(
            moments for moments in fold_moments if moments and moments is not test
        )
        for alpha in alphas:
            error = test.loss(*train.ridge(alpha)) if train and test else None
            results.append(
                (
                    alpha,
                    fold,
                    train.count if train else 0,
                    test.count if test else 0,
                    error,
                )
            )
            if error is not None:
                errors[alpha].append(error)
    best_alpha = min(
        alphas, key=lambda alpha: (round(fmean(errors[alpha] or [0.0]), 9), alpha)
    )
    schema = "alpha int, fold int, n_train bigint, n_test bigint, msle double, chosen boolean"
    return create_local_df(
        df.sparkSession,
        [(*result, result[0] == best_alpha) for result in results],
        schema,
    )


def fit_predict_text_probe(
    df: DataFrame, encoder: TextEncoder, alpha: float = 1.0
) -> DataFrame:
    """Fit ridge regression on the train split's text embeddings and return the test split with ``pred_log``.

    Reprints with the same text are aggregated into one row with their count and mean label, which gives the same fit.
    """
    embeddings = encoder.table()
    test_df = filter_split(df, "test")
    texts_df = (
        filter_split(df, "train")
        .groupBy("oracle_text")
        .agg(count("*").alias("n"), avg("label").alias("label"))
    )
    (train_moments,) = compute_moments(
        texts_df,
        [normalize_for_tokenizer()],
        encoder.width,
        embeddings.embed,
        count="n",
    )
    if train_moments is None:
        return test_df.where(lit(False)).withColumn(
            "pred_log", lit(None).cast("double")
        )
    token_scores = embeddings.then(*train_moments.ridge(alpha))
    return test_df.withColumn(
        "pred_log",
        apply_model(
            token_scores, EmbeddingTable.embed, "double", normalize_for_tokenizer()
        ),
    )
