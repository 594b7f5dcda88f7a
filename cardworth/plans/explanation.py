"""Jobs that compute, store and summarise feature attributions for model predictions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardworth.models.network import PriceNetwork
from cardworth.models.trees import TreeEnsemble
from cardworth.operators import attribution, network_probes
from cardworth.operators.features import filter_split, encode_scorable_cards
from cardworth.operators.ridge import fit_ridge
from cardworth.plans.inputs import all_cards, load_encoded_rows, load_test_cards
from cardworth.runtime import run_concurrently, create_local_df, new_work_dir
from cardworth.sources.attribution_store import AttributionStore
from cardworth.sources.reports import report_rows, write_importance_report
from cardworth.sources.tables import table_path, write_table

REPORTED_MODELS = ("ridge", "random_forest", "boosted_trees", "hybrid")


def open_attribution_store(spark: SparkSession, models_dir: str) -> AttributionStore:
    """Open the attribution store under ``models_dir``."""
    return AttributionStore(spark, f"{models_dir}/attributions")


def report_importance(
    spark: SparkSession, models_dir: str, models: Sequence[str] = REPORTED_MODELS
) -> DataFrame:
    """Write ``feature_importance_report.md`` from the stored attributions, and return its rows."""
    top_df = attribution.top_features(
        open_attribution_store(spark, models_dir).load_available(models), models
    )
    rows = report_rows(top_df)
    write_importance_report(
        spark, f"{models_dir}/feature_importance_report.md", models, rows
    )
    return create_local_df(
        spark, [tuple(row.values()) for row in rows], top_df.schema.toDDL()
    )


def write_shap_summary(
    spark: SparkSession, models_dir: str, models: Sequence[str] = REPORTED_MODELS
) -> DataFrame:
    """Write the ``shap_summary`` table from the stored attributions, and return it."""
    summary_df = attribution.dependence(
        open_attribution_store(spark, models_dir).load_available(models)
    )
    return write_table(summary_df, table_path(models_dir, "shap_summary"))


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model and compute per-feature SHAP values for each test prediction."""
    encoded_df, spec = load_encoded_rows(spark, data_dir)
    return attribution.explain(
        filter_split(encoded_df, "test"), fit_ridge(encoded_df, spec)
    )


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each test prediction of the saved tree ensembles."""
    attributions = _explain_saved_trees(spark, data_dir)
    model_dfs = [
        df.select(lit(name).alias("model"), "*") for name, df in attributions.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features of the saved ensembles by mean absolute SHAP value, without storing the attributions."""
    return attribution.importance(tree_shap(spark, data_dir)).drop("low", "high")


def attribution_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store attributions for three models, rewrite the ridge attributions, and return the store's inventory."""
    store = open_attribution_store(spark, output or new_work_dir(spark, "explanations"))
    store.save("ridge", _store_attributions(spark, data_dir, store)["ridge"])
    return attribution.inventory(store.load_available(REPORTED_MODELS), REPORTED_MODELS)


def importance_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store attributions for the ridge and tree models, and report each model's top ten features."""
    output = output or new_work_dir(spark, "explanations")
    _store_attributions(spark, data_dir, open_attribution_store(spark, output))
    return report_importance(spark, output)


def shap_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SHAP summary plot data: attribution by feature value for each top feature."""
    output = output or new_work_dir(spark, "explanations")
    attributions = _store_attributions(
        spark, data_dir, open_attribution_store(spark, output)
    )
    return write_shap_summary(spark, output, list(attributions))


def price_breakdown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dashboard table of each card's boosted-tree prediction and top positive and negative contributors."""
    model = TreeEnsemble.load(spark, data_dir, "boosted_trees")
    breakdown_df = attribution.breakdown(
        encode_scorable_cards(all_cards(spark, data_dir, spread=True), model.spec),
        model,
    )
    return write_table(
        breakdown_df,
        table_path(output or new_work_dir(spark, "explanations"), "price_breakdown"),
    )


def token_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out token attributions for each test prediction of the saved hybrid model."""
    network = PriceNetwork.load(spark, data_dir)
    return network_probes.compute_token_attributions(
        load_test_cards(spark, data_dir, network.spec), network
    )


def hybrid_shapley_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each test prediction of the saved hybrid model to its text and tabular features."""
    network = PriceNetwork.load(spark, data_dir)
    return network_probes.compute_input_attributions(
        load_test_cards(spark, data_dir, network.spec), network
    )


def _explain_saved_trees(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ensembles, spec = TreeEnsemble.load_all(spark, data_dir)
    test_df = load_test_cards(spark, data_dir, spec)
    return {
        name: attribution.explain(test_df, model) for name, model in ensembles.items()
    }


def _store_attributions(
    spark: SparkSession, data_dir: str, store: AttributionStore
) -> dict[str, DataFrame]:
    ridge_df, tree_attributions = run_concurrently(
        spark,
        partial(linear_shap, spark, data_dir),
        partial(_explain_saved_trees, spark, data_dir),
    )
    attributions = {"ridge": ridge_df, **tree_attributions}
    run_concurrently(
        spark, *(partial(store.save, name, df) for name, df in attributions.items())
    )
    return attributions
