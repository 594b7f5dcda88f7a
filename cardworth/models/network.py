"""Neural price models: text-only, or late fusion of rules text and tabular features."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardworth.functions.text import normalize_for_tokenizer
from cardworth.models import layers
from cardworth.models.encoder import (
    TextEncoder,
    EmbeddingTable,
    load_encoder_and_layers,
)
from cardworth.models.layers import FUSION_HEAD, TEXT_HEAD, TOWER, Layer, Weights
from cardworth.models.spec import FeatureSpec
from cardworth.schema import SEED
from cardworth.sources.model_tables import get_current_version, new_version
from cardworth.tasks import apply_model, apply_in_chunks, to_matrix

_CHUNK_ROWS = 512


@dataclass(frozen=True)
class PriceNetwork:
    """A regression head over the text embedding, concatenated with the tabular tower's output if ``spec`` is set."""

    encoder: TextEncoder
    spec: FeatureSpec | None
    tower: tuple[Layer, ...]
    head: tuple[Layer, ...]
    weights: Weights

    @classmethod
    def text_only(
        cls, encoder: TextEncoder, head: tuple[Layer, ...] = TEXT_HEAD, seed: int = SEED
    ) -> Self:
        """Create an untrained network that uses only rules text."""
        return cls(
            encoder,
            None,
            (),
            head,
            layers.init_weights(head, encoder.width, np.random.default_rng(seed)),
        )

    @classmethod
    def hybrid(
        cls,
        encoder: TextEncoder,
        spec: FeatureSpec,
        tower: tuple[Layer, ...] = TOWER,
        head: tuple[Layer, ...] = FUSION_HEAD,
        seed: int = SEED,
    ) -> Self:
        """Create an untrained network that uses rules text and tabular features."""
        rng = np.random.default_rng(seed)
        weights = layers.init_weights(tower, len(spec.names), rng)
        weights |= layers.init_weights(head, encoder.width + tower[-1].units, rng)
        return cls(encoder, spec, tower, head, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a text-only or hybrid network, with its tokenizer, encoder and scaler, from a model folder."""
        folder = get_current_version(spark, folder).folder
        encoder, weights = load_encoder_and_layers(spark, folder)
        is_hybrid = (TOWER[0].name, "weights") in weights
        tower, head = (
            tuple(
                layer._replace(units=len(weights[layer.name, "bias"]))
                for layer in layer_stack
            )
            for layer_stack in ((TOWER, FUSION_HEAD) if is_hybrid else ((), TEXT_HEAD))
        )
        spec = FeatureSpec.load(spark, folder) if is_hybrid else None
        return cls(
            encoder,
            spec,
            tower,
            head,
            layers.select_layer_weights(tower + head, weights),
        )

    def save(
        self, spark: SparkSession, folder: str, base_version: str | None = None
    ) -> str:
        """Save the network and its preprocessing, replacing any existing model, and return the new version.

        To reuse saved token embeddings, set ``base_version`` to a version in this folder with identical embeddings.
        """
        with new_version(spark, folder, "network") as version:
            self.encoder.write_tables(spark, version, self.weights, base_version)
            if self.spec:
                self.spec.save(spark, version)
        return version

    def with_weights(self, updates: Weights) -> Self:
        """Return a copy with the matching network and encoder weights replaced by ``updates``."""
        encoder_weights = {
            key: updates.get(key, array) for key, array in self.encoder.weights.items()
        }
        network_weights = {
            key: updates.get(key, array) for key, array in self.weights.items()
        }
        return replace(
            self,
            encoder=replace(self.encoder, weights=encoder_weights),
            weights=network_weights,
        )

    def scaled_inputs(self) -> Column:
        """Return the tower's input column for encoded cards, or an empty array for a text-only network."""
        return (
            self.spec.scaled_vector() if self.spec else F.array().cast("array<double>")
        )

    def inputs(self) -> tuple[Column, Column]:
        """Return the normalised text and scaled feature columns for encoded cards."""
        return normalize_for_tokenizer(), self.scaled_inputs()

    def scorer(self, dtype: type = np.float64) -> "Scorer":
        """Build the compact, inference-only model that is sent to executors."""
        first_layer_key = (self.head[0].name, "weights")
        text_weights, tabular_weights = np.hsplit(
            self.weights[first_layer_key], [self.encoder.width]
        )
        weights = layers.as_type(
            self.weights | {first_layer_key: tabular_weights}, dtype
        )
        return Scorer(
            self.encoder.table().then(text_weights).as_type(dtype),
            self.tower,
            self.head,
            weights,
        )

    def prediction(self) -> Column:
        """Return the predicted log price column for encoded cards."""
        return apply_model(self.scorer(), Scorer.predict, "double", *self.inputs())


@dataclass(frozen=True)
class Scorer:
    """An inference-only network, split at the fusion of the text and tabular branches.

    Each branch contributes additively to the pre-activations of the head's first layer. The text
    contribution comes directly from a projected embedding table, so the full-width text embedding is
    never materialised, and either contribution can be replaced without recomputing the other.
    """

    text: EmbeddingTable
    tower: tuple[Layer, ...]
    head: tuple[Layer, ...]
    weights: Weights

    def statistics_share(self, scaled_features: np.ndarray) -> np.ndarray:
        """Compute the tabular contribution to the pre-activations of the head's first layer."""
        matrix = self.weights[self.head[0].name, "weights"]
        return (
            layers.forward(
                self.tower,
                self.weights,
                scaled_features.astype(matrix.dtype, copy=False),
            )
            @ matrix.T
        )

    def last_hidden(self, pre_activations: np.ndarray) -> np.ndarray:
        """Compute the last hidden layer's output from the pre-activations of the head's first layer."""
        return layers.forward(
            self.head[1:-1],
            self.weights,
            layers.activate(self.head[0], self.weights, pre_activations),
        )

    def finish(self, pre_activations: np.ndarray) -> np.ndarray:
        """Compute the log price from the pre-activations of the head's first layer."""
        return layers.forward(
            self.head[-1:], self.weights, self.last_hidden(pre_activations)
        )[:, 0]

    def predict(self, texts: pa.Array, scaled_features: pa.ListArray) -> np.ndarray:
        """Predict log prices for a batch of ``normalize_for_tokenizer`` output and scaled features."""
        return apply_in_chunks(
            self._predict,
            _CHUNK_ROWS,
            self.text.embed(texts),
            to_matrix(scaled_features),
        )

    def predict_tokenized(
        self, token_indices: pa.ListArray, scaled_features: pa.ListArray
    ) -> np.ndarray:
        """Predict log prices for a batch of token indices and scaled features."""
        return apply_in_chunks(
            self._predict,
            _CHUNK_ROWS,
            self.text.mean(token_indices),
            to_matrix(scaled_features),
        )

    def _predict(
        self, text_contribution: np.ndarray, scaled_features: np.ndarray
    ) -> np.ndarray:
        return self.finish(text_contribution + self.statistics_share(scaled_features))
