"""Explain the hybrid network's predictions by masking inputs and rescoring.

Masking sets a scaled tabular feature to 0 and the text to an empty string. All variants of a card are
scored within the same task, so the input rows are never replicated or shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, get, inline, lit, map_from_arrays

from cardworth.models.network import PriceNetwork, Scorer
from cardworth.schema import SEED
from cardworth.tasks import apply_model, apply_in_chunks, to_matrix

TEXT_INPUT = "oracle_text"

_VARIANTS_PER_CHUNK = 1024


def input_names(network: PriceNetwork) -> tuple[str, ...]:
    """Return the tabular feature names in index order, followed by the text input name."""
    return (*network.spec.names, TEXT_INPUT)


def score_ablations(
    cards_df: DataFrame, network: PriceNetwork, ablations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per card and ablation ``setting``, with ``pred_log`` scored with that setting's inputs masked.

    ``full_log`` is the card's prediction with no inputs masked.
    """
    keep_masks = np.array(
        [
            [name not in ablated for name in input_names(network)]
            for ablated in [(), *ablations.values()]
        ]
    )

    def predict_ablated(
        scorer: Scorer, texts: pa.Array, scaled: pa.ListArray
    ) -> np.ndarray:
        return _predict_coalitions(
            scorer, keep_masks, scorer.text.embed(texts), to_matrix(scaled)
        )

    predictions = apply_model(
        network.scorer(), predict_ablated, "array<double>", *network.inputs()
    )
    by_setting = map_from_arrays(
        lit(list(ablations)), F.slice("predictions", 2, len(ablations))
    )
    scored_df = cards_df.select(
        "card_id", "price_usd", predictions.alias("predictions")
    )
    full_pred = get("predictions", 0).alias("full_log")
    return scored_df.select(
        "card_id",
        "price_usd",
        full_pred,
        explode(by_setting).alias("setting", "pred_log"),
    )


def score_at_lengths(
    cards_df: DataFrame, network: PriceNetwork, max_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per card and ``max_length``, with ``pred_log`` scored on text truncated to that many tokens.

    ``n_pieces`` is the token count before truncation, and ``full_log`` is the prediction at the largest length.
    """
    max_lengths = sorted(max_lengths)

    def predict_truncated(
        scorer: Scorer, texts: pa.Array, scaled: pa.ListArray
    ) -> np.ndarray:
        tokenizer = scorer.text.tokenizer
        tokens = tokenizer.pieces(texts)
        token_counts = tokens.value_lengths().to_numpy()
        full_preds = scorer.predict_tokenized(
            tokenizer.framed(tokens, max_lengths[-1]), scaled
        )
        results = np.column_stack([token_counts, *[full_preds] * len(max_lengths)])
        for col_index, max_length in enumerate(max_lengths[:-1], 1):
            if len(overlong_rows := np.flatnonzero(token_counts > max_length - 2)):
                truncated = tokenizer.framed(tokens.take(overlong_rows), max_length)
                results[overlong_rows, col_index] = scorer.predict_tokenized(
                    truncated, scaled.take(overlong_rows)
                )
        return results

    results = apply_model(
        network.scorer(), predict_truncated, "array<double>", *network.inputs()
    )
    by_length = map_from_arrays(
        lit(max_lengths), F.slice("results", 2, len(max_lengths))
    )
    return cards_df.select("card_id", "price_usd", results.alias("results")).select(
        "card_id",
        "price_usd",
        get("results", 0).cast("bigint").alias("n_pieces"),
        get("results", len(max_lengths)).alias("full_log"),
        explode(by_length).alias("max_length", "pred_log"),
    )


def compute_token_attributions(cards_df: DataFrame, network: PriceNetwork) -> DataFrame:
    """Compute the drop in each card's prediction when each distinct token is removed from the model input."""
    return_type = "array<struct<token: string, n_uses: int, attribution: double>>"
    attributions = apply_model(
        network.scorer(), _leave_tokens_out, return_type, *network.inputs()
    )
    return cards_df.select("card_id", attributions.alias("tokens")).select(
        "card_id", inline("tokens")
    )


def compute_input_attributions(
    cards_df: DataFrame,
    network: PriceNetwork,
    pairs: int = 48,
    tolerance: float = 0.004,
) -> DataFrame:
    """Estimate the Shapley value of each tabular feature and of the text.

    Uses weighted regression on ``pairs`` fixed coalitions and their complements (Covert and Lee, 2021).
    The values and ``base_value`` sum to the prediction, and an input already at its masked value gets 0.
    While a card's estimated standard error exceeds ``tolerance``, it is re-estimated with twice as many
    pairs, up to the exact solution.
    """
    feature_names = input_names(network)

    def estimate_batch(
        scorer: Scorer, texts: pa.Array, scaled: pa.ListArray
    ) -> np.ndarray:
        return _estimate_shapley(scorer, texts, scaled, pairs, tolerance)

    estimates = apply_model(
        network.scorer(np.float32), estimate_batch, "array<double>", *network.inputs()
    )
    by_feature = map_from_arrays(
        lit(list(feature_names)), F.slice("values", 3, len(feature_names))
    )
    return cards_df.select("card_id", estimates.alias("values")).select(
        "card_id",
        explode(by_feature).alias("feature", "attribution"),
        get("values", 0).alias("base_value"),
        get("values", 1).alias("pred_log"),
    )


def _predict_coalitions(
    scorer: Scorer, keep_masks: np.ndarray, embeddings: np.ndarray, scaled: np.ndarray
) -> np.ndarray:
    """Score each card under each row of ``keep_masks``, where True marks an input that is left unmasked."""
    empty_embedding = scorer.text.embed(pa.array([""]))[0]

    def predict_chunk(
        chunk_embeddings: np.ndarray, chunk_scaled: np.ndarray
    ) -> np.ndarray:
        masked_features = (chunk_scaled[:, None] * keep_masks[:, :-1]).reshape(
            -1, chunk_scaled.shape[1]
        )
        preactivations = scorer.statistics_share(masked_features)
        preactivations += np.where(
            keep_masks[:, -1:], chunk_embeddings[:, None], empty_embedding
        ).reshape(preactivations.shape)
        return scorer.finish(preactivations).reshape(-1, len(keep_masks))

    return apply_in_chunks(
        predict_chunk,
        max(1, _VARIANTS_PER_CHUNK // len(keep_masks)),
        embeddings,
        scaled,
    )


def _leave_tokens_out(
    scorer: Scorer, texts: pa.Array, scaled: pa.ListArray
) -> pa.ListArray:
    tokenizer = scorer.text.tokenizer
    vectors = scorer.text.vectors
    input_ids = tokenizer.model_input(texts)
    offsets = input_ids.offsets.to_numpy()
    lengths = np.diff(offsets)
    embeddings = scorer.text.mean(input_ids)
    tabular_term = scorer.statistics_share(to_matrix(scaled))

    row_token_keys = (
        np.repeat(np.arange(len(input_ids)) * len(vectors), lengths)
        + input_ids.values.to_numpy()
    )
    unique_keys, counts = np.unique(
        np.delete(row_token_keys, np.append(offsets[:-1], offsets[1:] - 1)),
        return_counts=True,
    )
    row_indices, token_ids = np.divmod(unique_keys, len(vectors))

    def predict_without_token(
        row: np.ndarray, token: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        delta = (embeddings[row] - vectors[token]) * (count / (lengths[row] - count))[
            :, None
        ]
        return scorer.finish(embeddings[row] + tabular_term[row] + delta)

    ablated_preds = (
        apply_in_chunks(
            predict_without_token, _VARIANTS_PER_CHUNK, row_indices, token_ids, counts
        )
        if len(row_indices)
        else np.zeros(0)
    )
    attributions = scorer.finish(embeddings + tabular_term)[row_indices] - ablated_preds
    fields = [
        pa.array(tokenizer.tokens).take(token_ids),
        counts.astype(np.int32),
        attributions,
    ]
    result_offsets = np.searchsorted(row_indices, np.arange(len(input_ids) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        result_offsets,
        pa.StructArray.from_arrays(fields, ["token", "n_uses", "attribution"]),
    )


def _estimate_shapley(
    scorer: Scorer, texts: pa.Array, scaled: pa.ListArray, pairs: int, tolerance: float
) -> np.ndarray:
    """Return one row per card: the base value, the full prediction, then each input's Shapley value."""
    input_ids = scorer.text.tokenizer.model_input(texts)
    scaled = to_matrix(scaled)
    embeddings = scorer.text.mean(input_ids)
    is_present = np.column_stack(
        [scaled != 0, np.diff(input_ids.offsets.to_numpy()) > 2]
    )
    result = np.zeros((len(is_present), 2 + is_present.shape[1]))
    patterns, pattern_ids = np.unique(is_present, axis=0, return_inverse=True)
    for pattern_id, pattern in enumerate(patterns):
        pending_rows = np.flatnonzero(pattern_ids == pattern_id)
        players = np.flatnonzero(pattern)
        n_pairs = pairs
        while len(pending_rows):
            coalitions, value_matrix, error_matrix = _build_shapley_regression(
                len(players), n_pairs
            )
            keep_masks = np.zeros((len(coalitions), len(pattern)), bool)
            keep_masks[:, players] = coalitions
            preds = _predict_coalitions(
                scorer, keep_masks, embeddings[pending_rows], scaled[pending_rows]
            ).astype(np.float64)
            preds, complement_preds = np.hsplit(preds, 2)
            result[pending_rows, 0] = complement_preds[:, 0]
            result[pending_rows, 1] = preds[:, 0]
            result[np.ix_(pending_rows, 2 + players)] = (
                preds - complement_preds
            ) @ value_matrix.T
            standard_errors = np.linalg.norm(
                (preds - complement_preds) @ error_matrix.T, axis=1
            )
            pending_rows = pending_rows[standard_errors > tolerance]
            n_pairs = 2 * n_pairs
    return result


@cache
def _build_shapley_regression(
    players: int, pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the coalition masks, value matrix and error matrix for the paired Shapley regression.

    The masks list the coalitions, starting with the grand coalition, followed by their complements.
    Applied to the prediction differences between coalitions and complements, the value matrix gives
    the Shapley values and the error matrix gives a vector whose norm is their standard error.
    """
    subsets = (np.arange(2**players)[:, None] >> np.arange(players) & 1).astype(bool)
    if players < 2:
        return subsets[[-1, 0]], np.ones((players, 1)), np.zeros((0, 1))
    rng = np.random.default_rng(SEED)
    sizes = range(1, players // 2 + 1)
    size_weights = [
        (0.5 if 2 * size == players else 1) / (size * (players - size))
        for size in sizes
    ]
    coalitions = [subsets[-1]]
    weights = []
    unsampled_fractions = []
    for size, size_weight in zip(sizes, size_weights, strict=True):
        candidates = subsets[
            (subsets.sum(axis=1) == size) & (subsets[:, 0] | (2 * size < players))
        ]
        target_count = (
            (pairs - len(weights)) * size_weight / sum(size_weights[size - 1 :])
        )
        count = min(len(candidates), max(players, round(target_count)))
        coalitions.extend(rng.permutation(candidates)[:count])
        weights += [size_weight / count] * count
        unsampled_fractions += [1 - count / len(candidates)] * count

    coalitions = np.array(coalitions)
    # Each Shapley value is an equal share of the total plus a deviation; the deviations sum to zero.
    player_fractions = coalitions[1:].mean(axis=1, keepdims=True)
    design = 2 * (coalitions[1:] - player_fractions)
    targets = np.hstack([1 - 2 * player_fractions, np.eye(len(weights))])
    weighted_design = design.T * weights
    estimator = np.linalg.solve(weighted_design @ design + 1, weighted_design)
    influence = np.sqrt(np.mean(estimator**2, axis=0) * unsampled_fractions)
    error_matrix = influence[:, None] * (targets - design @ (estimator @ targets))
    return (
        np.vstack([coalitions, ~coalitions]),
        estimator @ targets + np.eye(1, len(coalitions)) / players,
        error_matrix[influence > 0],
    )
