"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. The bytes are embedded, convolved with filters of several widths,
max-pooled and passed to a softmax over the languages. A document's prediction is the mean over all its windows,
weighted by their unpadded length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardworth.llm import batches, fitting
from cardworth.llm.fitting import Schedule, Weights
from cardworth.llm.frames import map_batches
from cardworth.runtime import collect_bounded
from cardworth.tasks import apply_in_chunks

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 128


@dataclass(frozen=True)
class LanguageConfig:
    """Architecture and training settings for the language classifier.

    Training uses at most ``max_examples`` documents, balanced across languages, and at most
    ``windows_per_example`` evenly spaced windows from each document. Prediction uses every window.
    """

    max_examples: int = 12_000
    windows_per_example: int = 8
    window_bytes: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    schedule: Schedule = Schedule(
        steps=1_000, batch_size=64, learning_rate=0.02, weight_decay=0.01
    )
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and the language of each output class, in alphabetical order."""

    weights: Weights
    languages: tuple[str, ...]
    config: LanguageConfig


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and ``score``, its probability.

    Texts of any length are processed without truncation or a shuffle. Ties are broken alphabetically.
    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    return map_batches(docs, text, "lang_pred string, score double", _identify, model)


def _identify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    windows, counts = extract_windows(texts, model.config)
    if model.languages and len(windows):
        probs = apply_in_chunks(
            lambda chunk: predict(model.weights, chunk, model.config.widths),
            _WINDOWS_PER_BATCH,
            windows,
        )
        unpadded_lengths = np.count_nonzero(windows != _PADDING, axis=1, keepdims=True)
        totals = np.add.reduceat(
            probs * unpadded_lengths, batches.sizes_to_offsets(counts[counts > 0])[:-1]
        )
        predictions[counts > 0] = np.array(model.languages, object)[
            totals.argmax(axis=1)
        ]
        scores[counts > 0] = totals.max(axis=1) / totals.sum(axis=1)
    return predictions, scores


def extract_windows(
    texts: pa.Array, config: LanguageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded, ASCII-lowercased windows of all texts that contain a letter, and the window count per text.

    Windows overlap so that every span as long as the widest filter fits entirely within one window.
    """
    data, offsets = batches.to_byte_buffer(pc.ascii_lower(texts))
    window_size = config.window_bytes
    lengths = np.diff(offsets)
    stride = window_size - max(config.widths) + 1
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    counts = np.where(
        has_letter, 1 + (np.maximum(lengths - window_size, 0) + stride - 1) // stride, 0
    )
    text_idx, window_idx = batches.group_indices(counts)
    padded = np.concatenate([data, np.full(window_size, _PADDING, np.uint8)])
    windows = sliding_window_view(padded, window_size)[
        offsets[text_idx] + window_idx * stride
    ]
    windows[
        np.arange(window_size) >= (lengths[text_idx] - window_idx * stride)[:, None]
    ] = _PADDING
    return windows, counts


def _conv_feature_maps(
    weights: Weights, windows: np.ndarray, widths: tuple[int, ...]
) -> list[np.ndarray]:
    """Return one feature map per filter width, with shape (position, filter, window)."""
    # With position as the outermost axis, each receptive field is contiguous in memory, which avoids copies.
    embedded = np.ascontiguousarray(
        weights["embedding"].take(windows.T, axis=0).transpose(0, 2, 1)
    )
    dim = embedded.shape[1]
    rows = embedded.reshape(-1, len(windows))
    views = (
        sliding_window_view(rows, width * dim, axis=0)[::dim].transpose(0, 2, 1)
        for width in widths
    )
    return [weights[f"filters_{width}"].T @ view for width, view in zip(widths, views)]


def _classify(
    weights: Weights, feature_maps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(
        np.concatenate([fmap.max(axis=0) for fmap in feature_maps]).T
        + weights["filter_bias"],
        0,
    )
    logits = pooled @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict(
    weights: Weights, windows: np.ndarray, widths: tuple[int, ...]
) -> np.ndarray:
    """Return the probability of each language for each window."""
    return _classify(weights, _conv_feature_maps(weights, windows, widths))[1]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray, widths: tuple[int, ...]
) -> Weights:
    """Return the gradients of the mean cross-entropy loss. They flow only to the bytes selected by max pooling."""
    feature_maps = _conv_feature_maps(weights, windows, widths)
    pooled, d_logits = _classify(weights, feature_maps)
    rows = np.arange(len(windows))
    embedding = weights["embedding"]
    d_logits[rows, labels] -= 1
    d_logits /= len(windows)
    d_pooled = (d_logits @ weights["output"].T) * (pooled > 0)
    grads = {
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(axis=0),
        "filter_bias": d_pooled.sum(axis=0),
    }
    grads["embedding"] = np.zeros_like(embedding)
    for width, fmap, d_filters in zip(
        widths, feature_maps, np.split(d_pooled, len(widths), axis=1)
    ):
        argmax_bytes = windows[
            rows[:, None, None], fmap.argmax(axis=0).T[:, :, None] + np.arange(width)
        ]
        inputs = embedding[argmax_bytes].reshape(*d_filters.shape, -1)
        grads[f"filters_{width}"] = np.einsum("nfk,nf->kf", inputs, d_filters)
        d_inputs = d_filters[:, :, None] * weights[f"filters_{width}"].T
        flat_idx = np.arange(embedding.size).reshape(embedding.shape)[argmax_bytes]
        grads["embedding"] += np.bincount(
            flat_idx.ravel(), d_inputs.ravel(), embedding.size
        ).reshape(embedding.shape)
    return grads


def init_weights(
    config: LanguageConfig, n_languages: int, rng: np.random.Generator
) -> Weights:
    """Return randomly initialized network weights."""
    dim = config.embedding_size
    n_filters = config.filters_per_width * len(config.widths)
    return {
        "embedding": fitting.init_layer_weights(rng, dim, 256).T.copy(),
        **{
            f"filters_{w}": fitting.init_layer_weights(
                rng, w * dim, config.filters_per_width
            )
            for w in config.widths
        },
        "filter_bias": np.zeros(n_filters, np.float32),
        "output": fitting.init_layer_weights(rng, n_filters, n_languages),
        "output_bias": np.zeros(n_languages, np.float32),
    }


def fit_language(
    docs: DataFrame,
    config: LanguageConfig = LanguageConfig(),
    *,
    label: str = "lang",
    key: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Train a classifier on the languages in the ``label`` column.

    Windows are extracted from the sample on the executors, and only those are collected to the driver. Rows with
    a null key, a null label or no letters are ignored, and duplicate keys count once.
    """
    labels = docs.select(
        col(key).alias("key"), col(label).cast("string").alias("label")
    )
    examples = fitting.join_sample_texts(
        fitting.sample_labels(labels, config.max_examples, balanced=True),
        docs,
        key,
        text,
    )
    windowed = map_batches(
        examples, "text", "windows binary", _spread_windows, config
    ).where("length(windows) > 0")
    per_example = windowed.groupBy("draw", "label").agg(
        F.max("windows").alias("windows")
    )
    table = collect_bounded(per_example, config.max_examples, "examples").sort_by(
        "draw"
    )

    data, offsets = batches.to_byte_buffer(table["windows"].combine_chunks())
    languages, codes = np.unique(table["label"].to_numpy(), return_inverse=True)
    windows = data.reshape(-1, config.window_bytes)
    targets = np.repeat(codes, np.diff(offsets) // config.window_bytes)
    rng = np.random.default_rng(config.seed)

    def compute_batch_gradients(weights: Weights, batch: np.ndarray) -> Weights:
        # Randomly truncate about half of the windows, so that the network also learns to classify short texts.
        ends = rng.integers(
            config.window_bytes // 16 + 1, 2 * config.window_bytes, (len(batch), 1)
        )
        truncated = np.where(
            np.arange(config.window_bytes) < ends, windows[batch], _PADDING
        )
        return compute_gradients(weights, truncated, targets[batch], config.widths)

    initial_weights = init_weights(config, len(languages), rng)
    weights = config.schedule.minimise(
        initial_weights, compute_batch_gradients, len(targets), rng
    )
    return LanguageModel(weights, tuple(languages), config)


def _spread_windows(config: LanguageConfig, texts: pa.Array) -> tuple[pa.Array]:
    windows, counts = extract_windows(texts, config)
    n_samples = np.minimum(counts, config.windows_per_example)
    text_idx, sample_idx = batches.group_indices(n_samples)
    selected = batches.sizes_to_offsets(counts)[text_idx] + (
        2 * sample_idx + 1
    ) * counts[text_idx] // (2 * n_samples[text_idx])
    return (
        batches.from_byte_buffer(
            windows[selected].ravel(),
            batches.sizes_to_offsets(n_samples) * config.window_bytes,
        ),
    )
