"""Pretrained text encoder: mean-pooled token embeddings followed by a linear projection."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from cardworth.functions.text import normalize_for_tokenizer
from cardworth.models.layers import (
    Layer,
    Weights,
    init_weights,
    load_layers,
    save_layers,
    select_layer_weights,
)
from cardworth.models.tokenizer import DOMAIN_TOKENS, Tokenizer, load_max_length
from cardworth.runtime import run_concurrently
from cardworth.schema import SEED
from cardworth.sources.model_tables import (
    get_current_version,
    has_model_table,
    load_model_table,
    new_version,
    reuse_model_table,
    save_model_table,
)
from cardworth.tasks import apply_model, apply_in_chunks, to_arrow, to_matrix

TOKEN_VECTORS = ("tokens", "vectors")


def token_frequencies(token_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token indices in a batch and a text-by-token matrix of their relative frequencies."""
    token_indices = token_lists.flatten().to_numpy()
    is_used = np.bincount(token_indices) > 0
    used_tokens = np.flatnonzero(is_used)
    column_indices = (is_used.cumsum() - 1)[token_indices]
    lengths = np.diff(token_lists.offsets.to_numpy())
    flat_indices = (
        np.repeat(np.arange(len(token_lists)) * len(used_tokens), lengths)
        + column_indices
    )
    counts = np.bincount(
        flat_indices, minlength=len(token_lists) * len(used_tokens)
    ).reshape(len(token_lists), -1)
    return used_tokens, counts / lengths[:, None]


@dataclass(frozen=True)
class EmbeddingTable:
    """Token embeddings that are mean-pooled to embed a text.

    A linear map commutes with mean pooling, so it is applied once to the table instead of to every text.
    """

    tokenizer: Tokenizer
    vectors: np.ndarray

    def then(self, matrix: np.ndarray, bias: np.ndarray | float = 0.0) -> Self:
        """Return a table with the linear map applied to every embedding."""
        return EmbeddingTable(
            self.tokenizer, self.vectors.astype(np.float64) @ matrix.T + bias
        )

    def as_type(self, dtype: type) -> Self:
        """Return a copy with the embeddings cast to ``dtype``."""
        return EmbeddingTable(self.tokenizer, self.vectors.astype(dtype))

    def mean(self, token_lists: pa.ListArray, chunk_size: int = 128) -> np.ndarray:
        """Mean-pool each list of token indices, using one matrix multiplication per ``chunk_size`` lists."""

        def pool_chunk(chunk: pa.ListArray) -> np.ndarray:
            used_tokens, frequencies = token_frequencies(chunk)
            return (
                frequencies.astype(self.vectors.dtype, copy=False)
                @ self.vectors[used_tokens]
            )

        return apply_in_chunks(pool_chunk, chunk_size, token_lists)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed ``normalize_for_tokenizer`` output, including special tokens. Duplicate texts are embedded once."""
        encoded = texts.dictionary_encode()
        return self.mean(self.tokenizer.model_input(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer, its token embeddings, and the ``projection`` layer."""

    tokenizer: Tokenizer
    weights: Weights

    @classmethod
    def of(cls, wordpieces: pa.Table, layers: Weights, seed: int = SEED) -> Self:
        """Build an encoder from a ``wordpieces`` table, initializing the projection if ``layers`` has none."""
        wordpieces = wordpieces.sort_by("token_id")
        vectors = to_matrix(wordpieces["embedding"].combine_chunks())
        projection = [Layer("projection", vectors.shape[1])]
        if ("projection", "weights") not in layers:
            layers = init_weights(
                projection, vectors.shape[1], np.random.default_rng(seed)
            )
        return cls(
            Tokenizer.of(wordpieces),
            {TOKEN_VECTORS: vectors, **select_layer_weights(projection, layers)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the encoder from a model folder."""
        return load_encoder_and_layers(spark, folder)[0]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save only the encoder, replacing any previous model."""
        with new_version(spark, folder, "encoder") as version:
            self.write_tables(spark, version, {})

    def write_tables(
        self,
        spark: SparkSession,
        version: str,
        layers: Weights,
        previous_version: str | None = None,
    ) -> None:
        """Write the vocabulary, and ``net_layers`` with the projection and any additional ``layers``.

        ``previous_version`` names a version with the same token embeddings, which are reused instead of rewritten.
        """
        save_layers(spark, version, self.weights | layers)
        save_model_table(
            spark,
            version,
            "tokenizer_settings",
            pa.table({"max_length": [self.tokenizer.max_length]}),
        )
        if previous_version:
            reuse_model_table(spark, version, "wordpieces", previous_version)
            return
        added_tokens = set(self.tokenizer.added)
        columns = {
            "token_id": self.tokenizer.ids,
            "token": self.tokenizer.tokens,
            "added": [token in added_tokens for token in self.tokenizer.tokens],
            "embedding": to_arrow(self.weights[TOKEN_VECTORS]),
        }
        save_model_table(spark, version, "wordpieces", pa.table(columns))

    def with_max_length(self, max_length: int) -> Self:
        """Return an encoder that truncates each text to ``max_length`` tokens, including special tokens."""
        return TextEncoder(self.tokenizer.with_max_length(max_length), self.weights)

    def with_added_tokens(self, tokens: Iterable[str] = DOMAIN_TOKENS) -> Self:
        """Return an encoder that never splits ``tokens``. New embeddings are initialized to their subword mean."""
        old_tokenizer = self.tokenizer
        vectors = self.weights[TOKEN_VECTORS]
        added_tokens = list(
            dict.fromkeys([*old_tokenizer.added, *(token.lower() for token in tokens)])
        )
        new_tokens = [
            token for token in added_tokens if token not in old_tokenizer.places
        ]
        if new_tokens:
            subword_indices = old_tokenizer.pieces(pa.array(new_tokens))
            vectors = np.vstack(
                [vectors, EmbeddingTable(old_tokenizer, vectors).mean(subword_indices)]
            )
        ids = np.append(
            old_tokenizer.ids, old_tokenizer.ids.max() + 1 + np.arange(len(new_tokens))
        )
        tokenizer = Tokenizer(
            [*old_tokenizer.tokens, *new_tokens],
            ids,
            added_tokens,
            old_tokenizer.max_length,
        )
        return TextEncoder(tokenizer, self.weights | {TOKEN_VECTORS: vectors})

    @property
    def width(self) -> int:
        """The dimension of a text embedding."""
        return len(self.weights["projection", "bias"])

    def table(self) -> EmbeddingTable:
        """Return the projected token embeddings."""
        unprojected = EmbeddingTable(self.tokenizer, self.weights[TOKEN_VECTORS])
        return unprojected.then(
            self.weights["projection", "weights"], self.weights["projection", "bias"]
        )

    def embedding(self, text: Column | str = "oracle_text") -> Column:
        """Return a column of text embeddings. Null text is treated as empty."""
        table = self.table().as_type(np.float32)
        return apply_model(
            table, EmbeddingTable.embed, "array<float>", normalize_for_tokenizer(text)
        )


def load_encoder_and_layers(
    spark: SparkSession, folder: str
) -> tuple[TextEncoder, Weights]:
    """Load the encoder and any saved layer weights from a model folder."""
    folder = get_current_version(spark, folder).folder
    wordpieces, layers, max_length = run_concurrently(
        spark,
        lambda: load_model_table(spark, folder, "wordpieces"),
        lambda: (
            load_layers(spark, folder)
            if has_model_table(spark, folder, "net_layers")
            else {}
        ),
        lambda: load_max_length(spark, folder),
    )
    return TextEncoder.of(wordpieces, layers).with_max_length(max_length), layers
