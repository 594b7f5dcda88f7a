"""Dense layers: definitions, weight serialization and the inference forward pass."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cardworth.sources.model_tables import load_model_table, save_model_table
from cardworth.tasks import to_arrow, to_matrix

# Arrays keyed by (layer name, parameter name). Parameter names are columns of the ``net_layers`` table.
Weights = dict[tuple[str, str], np.ndarray]

NORM_EPSILON = 1e-5
_BATCH_NORM_DEFAULTS = {
    "norm_mean": 0.0,
    "norm_var": 1.0,
    "norm_gain": 1.0,
    "norm_shift": 0.0,
}


class Layer(NamedTuple):
    """A linear layer followed by optional ReLU, batch normalisation and dropout (training only)."""

    name: str
    units: int
    relu: bool = False
    normalized: bool = False
    dropout: float = 0.0


TOWER = (
    Layer("tower_1", 128, relu=True, normalized=True, dropout=0.2),
    Layer("tower_2", 128, relu=True, normalized=True, dropout=0.2),
    Layer("tower_3", 64),
)
FUSION_HEAD = (
    Layer("fusion_1", 256, relu=True, normalized=True, dropout=0.3),
    Layer("fusion_2", 128, relu=True, dropout=0.3),
    Layer("output", 1),
)
TEXT_HEAD = (Layer("text_1", 256, relu=True, dropout=0.2), Layer("output", 1))


def init_weights(
    layers: Sequence[Layer], input_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialise each layer's weights and bias uniformly within +/- 1 / sqrt(fan-in)."""
    weights = {}
    for layer in layers:
        bound = input_dim**-0.5
        weights[layer.name, "weights"] = rng.uniform(
            -bound, bound, (layer.units, input_dim)
        )
        weights[layer.name, "bias"] = rng.uniform(-bound, bound, layer.units)
        if layer.normalized:
            weights |= {
                (layer.name, param): np.full(layer.units, value)
                for param, value in _BATCH_NORM_DEFAULTS.items()
            }
        input_dim = layer.units
    return as_type(weights, np.float32)


def as_type(weights: Weights, dtype: type) -> Weights:
    """Return a copy of the weights cast to ``dtype``."""
    return {key: array.astype(dtype) for key, array in weights.items()}


def select_layer_weights(layers: Sequence[Layer], weights: Weights) -> Weights:
    """Return only the weights used by the given layers."""
    keys = [
        (layer.name, param)
        for layer in layers
        for param in (
            "weights",
            "bias",
            *(_BATCH_NORM_DEFAULTS if layer.normalized else ()),
        )
    ]
    return {key: weights[key] for key in keys}


def activate(layer: Layer, weights: Weights, pre_activations: np.ndarray) -> np.ndarray:
    """Add the layer's bias to its weighted inputs, then apply ReLU and batch normalisation if enabled."""
    activations = pre_activations + weights[layer.name, "bias"]
    if layer.relu:
        np.maximum(activations, 0, out=activations)
    if layer.normalized:
        scale = weights[layer.name, "norm_gain"] / np.sqrt(
            weights[layer.name, "norm_var"] + NORM_EPSILON
        )
        activations *= scale
        activations += (
            weights[layer.name, "norm_shift"] - weights[layer.name, "norm_mean"] * scale
        )
    return activations


def forward(
    layers: Sequence[Layer], weights: Weights, activations: np.ndarray
) -> np.ndarray:
    """Run a forward pass in inference mode, where each row is independent of the rest of the batch."""
    for layer in layers:
        activations = activate(
            layer, weights, activations @ weights[layer.name, "weights"].T
        )
    return activations


def load_layers(spark: SparkSession, folder: str) -> Weights:
    """Read the ``net_layers`` table of a model folder."""
    table = load_model_table(spark, folder, "net_layers").sort_by("unit_no")
    weights = {}
    for name in pc.unique(table["layer"]).to_pylist():
        layer_rows = table.filter(pc.equal(table["layer"], name))
        weights[name, "weights"] = to_matrix(layer_rows["weights"].combine_chunks())
        weights |= {
            (name, param): layer_rows[param].to_numpy()
            for param in ("bias", *_BATCH_NORM_DEFAULTS)
        }
    return weights


def save_layers(spark: SparkSession, folder: str, weights: Weights) -> None:
    """Write the ``net_layers`` table of a model folder, one row per output unit."""
    tables = []
    for name in sorted(name for name, param in weights if param == "weights"):
        num_units = len(weights[name, "bias"])
        columns = {
            "layer": [name] * num_units,
            "unit_no": range(num_units),
            "weights": to_arrow(weights[name, "weights"]),
            "bias": weights[name, "bias"],
        }
        for param, default in _BATCH_NORM_DEFAULTS.items():
            columns[param] = weights.get(
                (name, param), np.full(num_units, default, np.float32)
            )
        tables.append(pa.table(columns))
    save_model_table(spark, folder, "net_layers", pa.concat_tables(tables))
