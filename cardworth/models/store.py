"""Load a saved model of any supported type."""

from pyspark.sql import SparkSession

from cardworth.models.linear import LinearModel
from cardworth.models.network import PriceNetwork
from cardworth.models.trees import TreeEnsemble
from cardworth.sources.model_tables import get_current_version, has_model_table

PriceModel = LinearModel | TreeEnsemble | PriceNetwork

# Maps each model type to its class and the table that identifies it in an unversioned folder.
_MODEL_TYPES = {
    "linear": (LinearModel, "coefficients"),
    "network": (PriceNetwork, "net_layers"),
    "trees": (TreeEnsemble, "tree_nodes"),
}


def load_model(spark: SparkSession, folder: str) -> PriceModel:
    """Load the most recently saved model in a folder, together with its preprocessing."""
    version = get_current_version(spark, folder)
    for model_type, (model_class, table_name) in _MODEL_TYPES.items():
        if model_type == version.kind or (
            version.kind is None and has_model_table(spark, folder, table_name)
        ):
            return model_class.load(spark, version.folder)
    raise FileNotFoundError(f"No saved model at {folder}")
