"""Training entry points that fit, save, explain and compare models on a gold table.

Each model is saved to its own self-contained subdirectory of the output directory, named after the model,
so rerunning one stage does not affect the others.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cardworth.functions.sampling import TEST_FRACTION
from cardworth.models.encoder import TextEncoder
from cardworth.models.layers import FUSION_HEAD, TEXT_HEAD, TOWER, Layer
from cardworth.models.linear import LinearModel
from cardworth.models.network import PriceNetwork
from cardworth.models.spec import FeatureSpec
from cardworth.models.store import load_model
from cardworth.models.trees import TreeEnsemble
from cardworth.operators import features, scoring
from cardworth.operators.attribution import explain
from cardworth.operators.binning import BinnedRows, bin_rows
from cardworth.operators.ensembles import (
    BoostingConfig,
    ForestConfig,
    grow_boosted_trees,
    grow_forest,
)
from cardworth.operators.network_training import (
    TrainingState,
    TrainingConfig,
    train_network,
)
from cardworth.operators.ridge import fit_ridge
from cardworth.operators.splitting import exact_split
from cardworth.plans.etl import publish_downloads
from cardworth.plans.explanation import open_attribution_store
from cardworth.runtime import (
    checkpoint,
    run_concurrently,
    repartition_small_scan,
    create_local_df,
)
from cardworth.schema import FEATURES, SEED, TARGET
from cardworth.sources.reports import report_rows, write_comparison
from cardworth.sources.tables import load_gold, table_path, write_table

STAGES = {
    "baseline": ("ridge", "random_forest", "boosted_trees"),
    "deep": ("text",),
    "hybrid": ("hybrid",),
}


@dataclass(frozen=True)
class StudyConfig:
    """Column and train/test split settings shared by all models, plus each model's hyperparameters.

    By default, a row's split depends only on the hash of its key. With ``exact_split``, which small tables need,
    the test set is exactly the ceil(n * test_share) rows with the lowest hashes. ``max_length`` overrides the
    networks' maximum sequence length in tokens. The ``units`` and ``dropout`` of network layers are configurable.
    """

    key: str = "card_id"
    target: str = TARGET
    features: tuple[str, ...] = FEATURES
    test_share: float = TEST_FRACTION
    exact_split: bool = False
    split_seed: int = SEED
    max_length: int | None = None
    ridge_alpha: float = 1.0
    forest: ForestConfig = ForestConfig()
    boosting: BoostingConfig = BoostingConfig()
    text: TrainingConfig = TrainingConfig(epochs=3, keep_best=False)
    hybrid: TrainingConfig = TrainingConfig(epochs=10)
    text_head: tuple[Layer, ...] = TEXT_HEAD
    tower: tuple[Layer, ...] = TOWER
    fusion_head: tuple[Layer, ...] = FUSION_HEAD

    def for_networks(self, **overrides: object) -> Self:
        """Return a copy of this config with the given training settings overridden for both networks."""
        return replace(
            self,
            text=replace(self.text, **overrides),
            hybrid=replace(self.hybrid, **overrides),
        )

    def renamed(self, df: DataFrame) -> DataFrame:
        """Map the key and target columns to ``card_id`` and ``price_usd``, the names that all operators expect.

        Non-integer keys are hashed.
        """
        if missing := [
            name for name in (self.key, self.target) if name not in df.columns
        ]:
            raise ValueError(f"The table lacks the columns: {', '.join(missing)}")
        if reserved := {"card_id", TARGET, self.target} & set(self.features):
            raise ValueError(
                f"These names stand for the key or the target, and cannot be features: {sorted(reserved)}"
            )
        is_integer_key = isinstance(df.schema[self.key].dataType, IntegralType)
        key_col = col(self.key).cast("bigint") if is_integer_key else xxhash64(self.key)
        return df.withColumns(
            {"card_id": key_col, TARGET: col(self.target).try_cast("double")}
        )

    def rows(self, gold: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Prepare training rows from the output of ``renamed``, using the configured train/test split."""
        prepared_df = features.prepare_training_rows(
            gold, spec, self.test_share, self.split_seed
        )
        return (
            exact_split(prepared_df, self.test_share, self.split_seed)
            if self.exact_split
            else prepared_df
        )

    def adapted(self, encoder: TextEncoder) -> TextEncoder:
        """Return the encoder with the configured maximum sequence length, if one is set."""
        return encoder.with_max_length(self.max_length) if self.max_length else encoder


def train_baseline(
    model_name: str,
    encoded_df: DataFrame,
    spec: FeatureSpec,
    folder: str,
    config: StudyConfig = StudyConfig(),
    binned: Mapping[int, BinnedRows | None] | None = None,
) -> LinearModel | TreeEnsemble:
    """Fit one baseline model and save it with its encoder. For boosting, also save the test error after each tree.

    ``binned`` optionally provides pre-binned rows, keyed by number of bins.
    """
    if model_name == "ridge":
        model = fit_ridge(encoded_df, spec, config.ridge_alpha)
    else:
        fit_fn, params = {
            "random_forest": (grow_forest, config.forest),
            "boosted_trees": (grow_boosted_trees, config.boosting),
        }[model_name]
        model = fit_fn(
            (
                binned[params.max_bins]
                if binned
                else bin_rows(encoded_df, spec, params.max_bins)
            ),
            spec,
            params,
        )
    model.save(encoded_df.sparkSession, folder)
    if model_name == "boosted_trees":
        curve_df = scoring.compute_boosting_curve(
            features.filter_split(encoded_df, "test"), model
        )
        write_table(
            curve_df.select("tree_no", "n_test", "test_rmse_log"),
            table_path(folder, "test_error"),
        )
    return model


def train_baselines(
    gold: DataFrame, output: str, config: StudyConfig = StudyConfig()
) -> None:
    """Fit and save the three baseline models concurrently, and store their test-set feature attributions."""
    gold = config.renamed(gold)
    spec = features.fit_encoder(gold, config.features)
    encoded_df = config.rows(gold, spec)
    binned = {
        n_bins: bin_rows(encoded_df, spec, n_bins)
        for n_bins in {config.forest.max_bins, config.boosting.max_bins}
    }
    attribution_store = open_attribution_store(gold.sparkSession, output)

    def train_and_explain(model_name: str) -> None:
        model = train_baseline(
            model_name, encoded_df, spec, f"{output}/{model_name}", config, binned
        )
        attribution_store.save(
            model_name, explain(features.filter_split(encoded_df, "test"), model)
        )

    run_concurrently(
        gold.sparkSession,
        *(partial(train_and_explain, name) for name in STAGES["baseline"]),
    )


def train_text(
    gold: DataFrame,
    encoder: TextEncoder,
    folder: str,
    config: StudyConfig = StudyConfig(),
) -> TrainingState:
    """Train and save the text-only network. It needs no tabular features, so it uses every priced card."""
    gold = config.renamed(gold)
    labelled_df = features.with_label_and_split(
        gold, config.test_share, config.split_seed
    )
    if config.exact_split:
        # Rows in the other models' test set must also be in this model's test set.
        shared_df = (
            config.rows(gold, _fit_available_feature_spec(gold, config))
            if "rarity" in gold.columns
            else None
        )
        labelled_df = exact_split(
            labelled_df, config.test_share, config.split_seed, among=shared_df
        )
    network = PriceNetwork.text_only(
        config.adapted(encoder), config.text_head, config.text.seed
    )
    return train_network(labelled_df, network, config.text, folder)


def train_hybrid(
    gold: DataFrame,
    encoder: TextEncoder,
    folder: str,
    config: StudyConfig = StudyConfig(),
) -> TrainingState:
    """Train and save the hybrid network, using the configured features that are present in the table."""
    gold = config.renamed(gold)
    spec = _fit_available_feature_spec(gold, config)
    encoded_df = config.rows(gold, spec)
    spec = features.fit_scaler(encoded_df, spec)
    network = PriceNetwork.hybrid(
        config.adapted(encoder),
        spec,
        config.tower,
        config.fusion_head,
        config.hybrid.seed,
    )
    return train_network(encoded_df, network, config.hybrid, folder)


def _fit_available_feature_spec(gold: DataFrame, config: StudyConfig) -> FeatureSpec:
    return features.fit_encoder(
        gold, features.available_features(gold, config.features)
    )


def compare_models(
    gold: DataFrame,
    output: str,
    model_names: Sequence[str],
    config: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Reload saved models, evaluate them on the same test set, and write a report to ``comparisons``.

    ``baseline_msle`` is the error of a naive baseline that always predicts the mean training label.
    """
    spark, gold = gold.sparkSession, config.renamed(gold)
    spec = _fit_available_feature_spec(gold, config)
    input_cols = [
        name
        for name in gold.columns
        if name in ("card_id", "oracle_text", TARGET, *spec.names)
    ]
    encoded_df = config.rows(gold.withColumn("card", struct(*input_cols)), spec)
    is_train = col("split") == "train"
    train_label = when(is_train, col("label"))
    test_label = when(~is_train, col("label"))
    baseline_msle_expr = var_pop(test_label) + (avg(test_label) - avg(train_label)) ** 2
    (n_train, baseline_msle), test_df, *models = run_concurrently(
        spark,
        encoded_df.agg(count_if(is_train), baseline_msle_expr).first,
        partial(checkpoint, encoded_df.where(~is_train).select("card.*")),
        *(partial(load_model, spark, f"{output}/{name}") for name in model_names),
    )
    scored_dfs = [
        scoring.score_cards(test_df, model).withColumn("model", lit(name))
        for name, model in zip(model_names, models, strict=True)
    ]
    metrics_df = scoring.compute_group_metrics(
        reduce(DataFrame.unionByName, scored_dfs), "model", list(model_names)
    )
    metrics_df = metrics_df.select(
        "model",
        lit(n_train).cast("bigint").alias("n_train"),
        *metrics_df.columns[1:],
        lit(baseline_msle).cast("double").alias("baseline_msle"),
    )
    report = report_rows(metrics_df)
    write_comparison(spark, f"{output}/comparisons/{'-'.join(model_names)}.md", report)
    return create_local_df(
        spark, [tuple(row.values()) for row in report], metrics_df.schema.toDDL()
    )


def train_stages(
    gold: DataFrame,
    output: str,
    encoder_dir: str | None = None,
    stages: Sequence[str] = tuple(STAGES),
    config: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Run the given training stages on one gold table and compare the saved models.

    The network stages require ``encoder_dir``, a directory containing the pretrained ``wordpieces`` table.
    """
    if unknown_stages := sorted(set(stages) - set(STAGES)):
        raise ValueError(
            f"Unknown stages {unknown_stages}; choose from {list(STAGES)}."
        )
    spark = gold.sparkSession
    needs_encoder = set(stages) != {"baseline"}
    if needs_encoder and not encoder_dir:
        raise ValueError(
            "The stages 'deep' and 'hybrid' need the folder of a pretrained encoder."
        )
    features.require_features(
        config.renamed(gold), config.features if "baseline" in stages else ()
    )
    encoder = (
        TextEncoder.load(spark, encoder_dir).with_added_tokens()
        if needs_encoder
        else None
    )
    jobs = {
        "baseline": partial(train_baselines, gold, output, config),
        "deep": partial(train_text, gold, encoder, f"{output}/text", config),
        "hybrid": partial(train_hybrid, gold, encoder, f"{output}/hybrid", config),
    }
    run_concurrently(spark, *(jobs[stage] for stage in stages))
    epochs_by_stage = {
        "baseline": 0,
        "deep": config.text.epochs,
        "hybrid": config.hybrid.epochs,
    }
    model_metadata = [
        (name, stage, epochs_by_stage[stage])
        for stage in stages
        for name in STAGES[stage]
    ]
    comparison_df = compare_models(
        gold, output, [name for name, *_ in model_metadata], config
    )
    return create_local_df(
        spark, model_metadata, "model string, stage string, epochs int"
    ).join(comparison_df, "model")


def train_models(
    spark: SparkSession,
    gold_path: str,
    output: str,
    encoder_dir: str | None = None,
    stages: Sequence[str] = tuple(STAGES),
    config: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Run ``train_stages`` on a stored gold table. If the table is missing, nothing is trained or written."""
    return train_stages(
        _read_gold(spark, gold_path, config), output, encoder_dir, stages, config
    )


def _read_gold(spark: SparkSession, path: str, config: StudyConfig) -> DataFrame:
    return repartition_small_scan(config.renamed(load_gold(spark, path, config.key)))


def train_single_baseline(
    spark: SparkSession,
    gold_path: str,
    output: str,
    rounds: int = 1_000,
    config: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Fit one boosted model for ``rounds`` rounds, save it as ``boosted_trees`` under ``output``, and evaluate it."""
    gold = _read_gold(spark, gold_path, config)
    config = replace(config, boosting=replace(config.boosting, rounds=rounds))
    spec = features.fit_encoder(gold, config.features)
    model = train_baseline(
        "boosted_trees",
        config.rows(gold, spec),
        spec,
        f"{output}/boosted_trees",
        config,
    )
    return compare_models(gold, output, ["boosted_trees"], config).select(
        "model",
        lit(len(model.trees[1:])).alias("n_rounds"),
        "n_train",
        "n_test",
        lit(",".join(spec.names)).alias("features"),
        "rmse",
        "mape",
        "msle",
        "baseline_msle",
    )


def run_full_pipeline(
    spark: SparkSession,
    downloads_path: str,
    output: str,
    encoder_dir: str,
    as_of: date,
    bulk_type: str = "oracle_cards",
    config: StudyConfig = StudyConfig(),
    id_field: str | None = None,
) -> DataFrame:
    """Publish gold tables for all downloads, then train every model on the table for ``bulk_type``.

    The gold tables are written first, so an interrupted run can be resumed from them with ``train_models``.
    """
    published_df = publish_downloads(spark, downloads_path, output, as_of, id_field)
    gold = published_df.where(col("bulk_type") == bulk_type)
    comparison_df = train_stages(
        repartition_small_scan(gold), f"{output}/models", encoder_dir, config=config
    )
    return comparison_df.withColumn("n_gold", lit(gold.count()).cast("bigint"))
