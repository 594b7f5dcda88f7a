"""Document quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage, computes its
gated attention weight, and scores the attention-weighted mean of the encodings. The attention weights show which
passages contributed most to the score.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cardworth.llm import batches, fitting
from cardworth.llm.fitting import Schedule, Weights, sigmoid
from cardworth.llm.frames import map_batches
from cardworth.runtime import checkpoint, collect_bounded

# Byte classes, with whitespace first. Two extra classes cover the remaining ASCII bytes and all non-ASCII bytes.
_BYTE_CLASSES = (
    " \t\v\f",
    "\n\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_N_KINDS = len(_BYTE_CLASSES) + 2
_N_BLANK_KINDS = 2
_BYTE_CLASS_TABLE = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            len(_BYTE_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_BUCKETS = 64
N_FEATURES = _N_KINDS**2 + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class QualityConfig:
    """Architecture and training settings for the quality model.

    Training uses at most ``max_examples`` whole documents, with at most ``max_passages`` passages in total.
    Documents that would use more than an eighth of that passage budget are excluded. Scoring has no such limits.
    """

    max_examples: int = 12_000
    max_passages: int = 200_000
    passage_bytes: int = 256
    encoding_size: int = 32
    attention_size: int = 16
    schedule: Schedule = Schedule(
        steps=1_500, batch_size=32, learning_rate=0.01, weight_decay=0.02
    )
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the passage size they were trained with."""

    weights: Weights
    passage_bytes: int


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and the per-passage ``attention`` weights.

    Each text is split evenly into passages of at most ``passage_bytes``, with no truncation and no shuffle.
    Null or empty text has no passages and scores 0.
    """
    return map_batches(
        docs, text, "score double, attention array<float>", _score, model
    )


def _score(model: QualityModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    features, bag_sizes = extract_passage_features(texts, model.passage_bytes)
    activations = forward(
        model.weights, _scale_features(features), bag_sizes[bag_sizes > 0]
    )
    scores = np.zeros(len(texts))
    scores[bag_sizes > 0] = sigmoid(activations.logits.astype(np.float64))
    return scores, pa.LargeListArray.from_arrays(
        batches.sizes_to_offsets(bag_sizes), activations.attention
    )


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint8 feature matrix with one row per passage, and the passage count of each text.

    The features are the relative frequencies of byte-class bigrams and hashed word buckets, three measures of how
    much the passage repeats earlier text, and the passage length.
    """
    data, offsets = batches.to_byte_buffer(texts)
    lengths = np.diff(offsets)
    bag_sizes = -(-lengths // passage_bytes)
    doc_idx, positions = batches.group_indices(bag_sizes)
    passage_lengths = np.diff(
        offsets[doc_idx] + positions * lengths[doc_idx] // bag_sizes[doc_idx],
        append=len(data),
    )
    passage_idx = np.repeat(np.arange(len(doc_idx)), passage_lengths)

    classes = _BYTE_CLASS_TABLE[data]
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][lengths > 0]] = _BYTE_CLASS_TABLE[ord("\n")]
    bigram_freqs = _relative_frequencies(
        passage_idx, prev_classes * _N_KINDS + classes, len(doc_idx), _N_KINDS**2
    )

    in_word = classes >= _N_BLANK_KINDS
    is_word_start = in_word & (prev_classes < _N_BLANK_KINDS)
    word_hashes = batches.hash_words(
        batches.from_byte_buffer(
            data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
        )
    )
    word_passage_idx = passage_idx[is_word_start]
    bucket_freqs = _relative_frequencies(
        word_passage_idx,
        (word_hashes % _WORD_BUCKETS).astype(np.int64),
        len(doc_idx),
        _WORD_BUCKETS,
    )
    repeat_rates = [
        _relative_frequencies(word_passage_idx, flags, len(doc_idx), 2)[:, 1]
        for flags in _repetition_flags(word_hashes, doc_idx[word_passage_idx])
    ]
    features = np.column_stack(
        [
            np.sqrt(bigram_freqs),
            bucket_freqs,
            *repeat_rates,
            passage_lengths / passage_bytes,
        ]
    )
    return np.rint(255 * features).astype(np.uint8), bag_sizes


def _relative_frequencies(
    passage_idx: np.ndarray, values: np.ndarray, n_passages: int, n_values: int
) -> np.ndarray:
    counts = np.bincount(
        passage_idx * n_values + values, minlength=n_passages * n_values
    ).reshape(-1, n_values)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_flags(word_hashes: np.ndarray, doc_idx: np.ndarray) -> list[np.ndarray]:
    """Flag words that, within their document, repeat the previous word, appeared earlier, or end a repeated trigram."""
    word_keys = word_hashes + doc_idx.astype(np.uint64)
    lag1, lag2 = (
        np.where(_lag(doc_idx + 1, n) == doc_idx + 1, _lag(word_keys, n), 0)
        for n in (1, 2)
    )
    return [
        word_keys == lag1,
        _seen_before(word_keys),
        _seen_before(word_keys + lag1 * np.uint64(31) + lag2 * np.uint64(961)),
    ]


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, values.dtype), values])[: len(values)]


def _seen_before(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy() + 1
    return codes <= _lag(np.maximum.accumulate(codes), 1)


def _scale_features(features: np.ndarray) -> np.ndarray:
    return features * np.float32(4 / 255)


class Activations(NamedTuple):
    """Forward-pass values. ``pooled`` and ``logits`` have one row per bag; the other fields have one per passage."""

    bag: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def forward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on contiguous, non-empty bags of passages."""
    starts, (bag_idx, _) = batches.sizes_to_offsets(bag_sizes)[
        :-1
    ], batches.group_indices(bag_sizes)
    encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    logits = pooled @ weights["output"] + weights["output_bias"]
    return Activations(bag_idx, encoded, content, gate, attention, pooled, logits)


def compute_gradients(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    bag_idx, encoded, content, gate, attention, pooled, logits = forward(
        weights, passages, bag_sizes
    )
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_pooled = np.outer(d_logits, weights["output"])[bag_idx]
    d_attention_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(
        axis=1
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": passages.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attention_logits @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def init_weights(config: QualityConfig, rng: np.random.Generator) -> Weights:
    """Initialize the network weights. The untrained network scores every bag 0.5."""
    return {
        "encoder": fitting.init_layer_weights(rng, N_FEATURES, config.encoding_size),
        "encoder_bias": np.zeros(config.encoding_size, np.float32),
        "content": fitting.init_layer_weights(
            rng, config.encoding_size, config.attention_size
        ),
        "gate": fitting.init_layer_weights(
            rng, config.encoding_size, config.attention_size
        ),
        "attention": fitting.init_layer_weights(rng, config.attention_size),
        "output": np.zeros(config.encoding_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityConfig = QualityConfig(),
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    Features are extracted from the sample on the executors, and only this bounded feature set is collected to the
    driver. Null keys, null labels and empty texts are ignored, and duplicate keys count once. If there are no
    examples, the returned model is untrained.
    """
    sample = fitting.sample_labels(
        fitting.select_binary_labels(docs, labels, label, key), config.max_examples
    )
    has_valid_length = octet_length("text").between(
        1, config.max_passages // 8 * config.passage_bytes
    )
    examples = fitting.join_sample_texts(sample, docs, key, text).where(
        has_valid_length
    )
    featurized = map_batches(
        examples, "text", "features binary", _describe, config.passage_bytes
    )
    bags = _collect_bags(
        checkpoint(
            featurized.groupBy("draw", "label").agg(F.max("features").alias("features"))
        ),
        config,
    )

    data, offsets = batches.to_byte_buffer(bags["features"].combine_chunks())
    features, offsets = data.reshape(-1, N_FEATURES), offsets // N_FEATURES
    targets = bags["label"].to_numpy().astype(np.float32)

    def compute_batch_gradients(weights: Weights, batch: np.ndarray) -> Weights:
        bag_sizes = offsets[batch + 1] - offsets[batch]
        bag_idx, positions = batches.group_indices(bag_sizes)
        return compute_gradients(
            weights,
            _scale_features(features[offsets[batch][bag_idx] + positions]),
            bag_sizes,
            targets[batch],
        )

    rng = np.random.default_rng(config.seed)
    weights = config.schedule.minimise(
        init_weights(config, rng), compute_batch_gradients, len(targets), rng
    )
    return QualityModel(weights, config.passage_bytes)


def _describe(passage_bytes: int, texts: pa.Array) -> tuple[pa.Array]:
    features, bag_sizes = extract_passage_features(texts, passage_bytes)
    return (
        batches.from_byte_buffer(
            features.ravel(), batches.sizes_to_offsets(bag_sizes) * N_FEATURES
        ),
    )


def _collect_bags(bags: DataFrame, config: QualityConfig) -> pa.Table:
    """Collect whole bags to the driver in ``draw`` order, up to a total of ``max_passages`` passages."""
    sizes = bags.select("draw", octet_length("features").alias("size"))
    sizes = collect_bounded(sizes, config.max_examples, "examples").sort_by("draw")
    excluded = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > config.max_passages * N_FEATURES
    ]
    return (
        (bags.where(col("draw") < int(excluded[0])) if len(excluded) else bags)
        .toArrow()
        .sort_by("draw")
    )
