"""Naive reference implementations of the library's computations, one card at a time and without Spark."""

import math
import string
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import regex

from cardworth.plans.etl_sql import ALL_CARDS
from cardworth.plans.preparation_sql import FEATURE_MATRIX, SCORING_INPUTS, SPLIT_HASH
from cardworth.schema import FEATURES
from tests.comparing import run_sql, read_stored_rows


@cache
def cards(folder: str) -> dict[int, dict]:
    """Return the gold fields and split hash bucket (``lot``) of every card, keyed by ``card_id``."""
    rows = run_sql(
        folder, f"SELECT *, {SPLIT_HASH} % 10000 AS lot FROM ({ALL_CARDS})"
    ).to_pylist()
    return {row["card_id"]: row for row in rows}


@cache
def matrix(folder: str, split: str | None = None) -> list[dict]:
    """Return the feature matrix rows, each with an added ``features`` list, optionally filtered by split."""
    rows = run_sql(folder, FEATURE_MATRIX).to_pylist()
    return [
        row | {"features": [row[name] for name in FEATURES]}
        for row in rows
        if split in (None, row["split"])
    ]


@cache
def scorable(folder: str, held_out_only: bool = False) -> list[dict]:
    """Return the cards that the saved models can score, with their model inputs."""
    rows = run_sql(folder, SCORING_INPUTS).to_pylist()
    return [
        cards(folder)[row["card_id"]] | row
        for row in rows
        if row["held_out"] or not held_out_only
    ]


def fold_case_and_accents(text: str | None) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", (text or "").lower())
        if unicodedata.category(c) != "Mn"
    )


def normalize(text: str | None) -> str:
    return regex.sub(r"\p{White_Space}+", " ", fold_case_and_accents(text)).strip(" ")


def _is_word_character(char: str) -> bool:
    return char.isalpha() or char.isdecimal()


def _is_standalone_token(char: str) -> bool:
    is_ideograph = unicodedata.name(char, "").startswith(
        ("CJK UNIFIED", "CJK COMPATIBILITY IDEOGRAPH")
    )
    return (
        char in string.punctuation
        or unicodedata.category(char)[0] == "P"
        or is_ideograph
    )


def ridge(inputs: list, labels: list, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Fit ridge regression as ordinary least squares, augmented with one extra row per weight."""
    x, y = np.array(inputs), np.array(labels)
    augmented_x = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    return weights, float(y.mean() - x.mean(axis=0) @ weights)


def fit_ridge_on_rows(rows: list[dict], alpha: float = 1.0) -> tuple[np.ndarray, float]:
    return ridge(
        [row["features"] for row in rows], [row["label"] for row in rows], alpha
    )


def compute_metrics(
    prices: list[float], predictions: list[float]
) -> dict[str, float | None]:
    y = np.array(prices)
    log_preds = np.array(predictions)
    relative_errors = np.abs(y - np.expm1(log_preds)) / np.maximum(
        y, 2.220446049250313e-16
    )
    band_masks = {
        "mape": y >= 0,
        "mape_bulk": y < 1,
        "mape_mid": (y >= 1) & (y <= 50),
        "mape_high_end": y > 100,
    }
    return {
        "rmse": math.sqrt(np.mean((y - np.expm1(log_preds)) ** 2)),
        **{
            name: float(relative_errors[mask].mean()) if mask.any() else None
            for name, mask in band_masks.items()
        },
        "msle": float(np.mean((log_preds - np.log1p(y)) ** 2)),
    }


def prediction_row(card: dict, pred_log: float) -> dict:
    card_fields = {"card_id": card["card_id"], "price_usd": card["price_usd"]}
    return card_fields | {"pred_log": float(pred_log), "pred_usd": math.expm1(pred_log)}


def exact_shapley_values(
    value_fn: Callable[[np.ndarray], np.ndarray], n_players: int
) -> tuple[np.ndarray, float]:
    """Return exact Shapley values and the empty coalition's value. ``value_fn`` takes one mask row per coalition."""
    subsets = np.arange(2**n_players)
    masks = (subsets[:, None] >> np.arange(n_players) & 1).astype(bool)
    coalition_values = value_fn(masks)
    shapley_values = []
    weights = np.array(
        [1 / (n_players * math.comb(n_players - 1, size)) for size in range(n_players)]
    )
    for player in range(n_players):
        without_player = subsets[~masks[:, player]]
        shapley_values.append(
            weights[masks[without_player].sum(axis=1)]
            @ (
                coalition_values[without_player + 2**player]
                - coalition_values[without_player]
            )
        )
    return np.array(shapley_values), float(coalition_values[0])


class SavedModels:
    """Reference tokenization and inference using the model tables in a directory, read row by row."""

    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def vocabulary(self) -> dict[str, dict]:
        rows = read_stored_rows(self.folder, "wordpieces")
        return {
            row["token"]: row | {"embedding": np.array(row["embedding"])}
            for row in rows
        }

    @cached_property
    def added(self) -> list[str]:
        return sorted(
            (token for token, row in self.vocabulary.items() if row["added"]),
            key=len,
            reverse=True,
        )

    @cached_property
    def layers(self) -> dict[str, dict[str, np.ndarray]]:
        rows = sorted(
            read_stored_rows(self.folder, "net_layers"), key=lambda row: row["unit_no"]
        )
        return {
            name: {
                column: np.array([row[column] for row in rows if row["layer"] == name])
                for column in rows[0]
            }
            for name in {row["layer"] for row in rows}
        }

    @cached_property
    def trees(self) -> dict[str, dict[int, dict[int, dict]]]:
        trees = {}
        for row in read_stored_rows(self.folder, "tree_nodes"):
            trees.setdefault(row["model"], {}).setdefault(row["tree_no"], {})[
                row["node_no"]
            ] = row
        return trees

    def words(self, raw_text: str | None) -> list[str]:
        text, tokens, pos = normalize(raw_text) + " ", [], 0
        while pos < len(text):
            prefix_matches = [
                token for token in self.added if text.startswith(token, pos)
            ]
            whole_word_matches = [
                token
                for token in prefix_matches
                if not (
                    token[-1].isalpha() and _is_word_character(text[pos + len(token)])
                )
            ]
            word_end = next(
                i for i in range(pos, len(text)) if not _is_word_character(text[i])
            )
            end = pos + len(whole_word_matches[0]) if whole_word_matches else word_end
            if end > pos:
                tokens.append(text[pos:end])
            pos = max(end, pos + 1)
        return tokens

    def subwords(self, raw_text: str | None) -> list[str]:
        normalized = regex.sub(r"\p{White_Space}", " ", fold_case_and_accents(raw_text))
        text = (
            "".join(
                char
                for char in normalized
                if unicodedata.category(char) not in ("Cc", "Cf")
            )
            + " "
        )
        tokens, word, pos = [], "", 0
        while pos < len(text):
            segment = next(
                (token for token in self.added if text.startswith(token, pos)),
                text[pos],
            )
            if segment in self.added or segment == " " or _is_standalone_token(segment):
                tokens += self._pieces(word) + (
                    [segment]
                    if segment in self.added
                    else self._pieces(segment.strip(" "))
                )
                word = ""
            else:
                word += segment
            pos += len(segment)
        return tokens

    def _pieces(self, word: str) -> list[str]:
        if len(word) > 100:
            return ["[UNK]"]
        pieces, pos = [], 0
        while pos < len(word):
            candidates = [
                ("##" if pos else "") + word[pos:end]
                for end in range(len(word), pos, -1)
            ]
            if not (
                matches := [piece for piece in candidates if piece in self.vocabulary]
            ):
                return ["[UNK]"]
            pieces.append(matches[0])
            pos += len(matches[0]) - (2 if pos else 0)
        return pieces

    def ids(self, tokens: list[str]) -> list[int]:
        return [self.vocabulary[token]["token_id"] for token in tokens]

    def layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        params = self.layers[name]
        pre_activations = inputs @ params["weights"].T + params["bias"]
        if name in ("tower_1", "tower_2", "fusion_1"):
            normalized = (
                np.maximum(pre_activations, 0) - params["norm_mean"]
            ) / np.sqrt(params["norm_var"] + 0.00001)
            return normalized * params["norm_gain"] + params["norm_shift"]
        return (
            np.maximum(pre_activations, 0)
            if name in ("fusion_2", "text_1")
            else pre_activations
        )

    def token_vector(self, tokens: list[str]) -> np.ndarray:
        embeddings = [
            self.vocabulary[token]["embedding"] for token in ["[CLS]", *tokens, "[SEP]"]
        ]
        return self.layer("projection", np.mean(embeddings, axis=0))

    def text_vector(self, text: str | None) -> np.ndarray:
        return self.token_vector(self.subwords(text)[:126])

    def tower(self, scaled_features: np.ndarray | list) -> np.ndarray:
        return self.layer(
            "tower_3",
            self.layer("tower_2", self.layer("tower_1", np.asarray(scaled_features))),
        )

    def hybrid(
        self, text_vector: np.ndarray, scaled_features: np.ndarray | list
    ) -> np.ndarray:
        fused = np.concatenate([text_vector, self.tower(scaled_features)], axis=-1)
        return self.layer(
            "output", self.layer("fusion_2", self.layer("fusion_1", fused))
        )[..., 0]

    def hybrid_of(self, card: dict) -> float:
        return float(self.hybrid(self.text_vector(card["oracle_text"]), card["scaled"]))

    def tree_worth(
        self, model: str, features: list[float], feature_masks: np.ndarray
    ) -> np.ndarray:
        """Return the expected prediction for each row of ``feature_masks``, which marks the observed features."""

        def expected_value(nodes: dict[int, dict], node: dict) -> np.ndarray | float:
            if node["left_no"] == -1:
                return node["leaf_value"]
            feature_idx = FEATURES.index(node["feature"])
            children = [nodes[node["left_no"]], nodes[node["right_no"]]]
            left, right = (expected_value(nodes, child) for child in children)
            weighted_mean = (
                left * children[0]["cover"] + right * children[1]["cover"]
            ) / node["cover"]
            return np.where(
                feature_masks[:, feature_idx],
                left if features[feature_idx] <= node["threshold"] else right,
                weighted_mean,
            )

        trees = self.trees[model].values()
        return sum(
            (
                nodes[0]["tree_weight"] * expected_value(nodes, nodes[0])
                for nodes in trees
            ),
            np.zeros(len(feature_masks)),
        )

    def tree_shapley(
        self, model: str, features: list[float]
    ) -> tuple[np.ndarray, float]:
        return exact_shapley_values(
            lambda feature_masks: self.tree_worth(model, features, feature_masks),
            len(FEATURES),
        )

    def tree_prediction(self, model: str, features: list[float]) -> float:
        total = 0.0
        for nodes in self.trees[model].values():
            node = nodes[0]
            while node["left_no"] != -1:
                goes_left = (
                    features[FEATURES.index(node["feature"])] <= node["threshold"]
                )
                node = nodes[node["left_no" if goes_left else "right_no"]]
            total += node["tree_weight"] * node["leaf_value"]
        return total
