"""Tests for text normalization, tokenization and embedding against character-by-character reference implementations."""

import math
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cardworth.functions.text import tokenize_with_domain_terms, normalize
from cardworth.models.encoder import TextEncoder
from cardworth.models.tokenizer import DOMAIN_TOKENS, Tokenizer
from cardworth.operators.tokens import vocabulary, with_fixed_length_input
from cardworth.plans import exploration, valuation
from cardworth.plans.inputs import load_raw_cards
from cardworth.plans.preparation_sql import STANDARD_SCALE
from cardworth.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_TEXTS


def build_expected_rows(data_dir: str, compute_columns) -> list[dict]:
    return [
        {"card_id": card_id, **compute_columns(card)}
        for card_id, card in brute_force.cards(data_dir).items()
    ]


def to_class_label(value: str | None) -> str:
    return "None" if value is None else value


FRAGMENTS = sorted(
    {
        *DOMAIN_TOKENS,
        "first",
        "strike",
        "drover",
        "ing",
        *"".join(filter(None, EDGE_CASE_TEXTS)),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=200,
        max_size=200,
    )
)
def test_tokenization_matches_reference_on_edge_case_characters(
    spark, odd, saved, texts
):
    tokenizer = Tokenizer.load(spark, odd)
    columns = (
        normalize("t"),
        tokenize_with_domain_terms("t", tokenizer.added),
        tokenizer.subwords("t")["tokens"],
    )
    for raw_text, *results in (
        create_local_df(spark, [(text,) for text in texts], "t string")
        .select("t", *columns)
        .collect()
    ):
        assert results == [
            brute_force.normalize(raw_text),
            saved.words(raw_text),
            saved.subwords(raw_text),
        ], ascii(raw_text)


def expected_fixed_length_input(saved_models, card: dict) -> dict:
    tokens = ["[CLS]", *saved_models.subwords(card["oracle_text"])[:126], "[SEP]"]
    padding = 128 - len(tokens)
    return {
        "input_ids": saved_models.ids(tokens + ["[PAD]"] * padding),
        "attention_mask": [1] * len(tokens) + [0] * padding,
    }


def test_input_length_is_configurable(spark, odd):
    encoded = collect_rows(
        with_fixed_length_input(
            load_raw_cards(spark, odd), Tokenizer.load(spark, odd), length=64
        )
    )
    assert {(len(row["input_ids"]), len(row["attention_mask"])) for row in encoded} == {
        (64, 64)
    }


def test_keyword_lift(spark, odd, saved):
    cards = [
        (
            math.log1p(card["price_usd"]),
            to_class_label(card["rarity"]),
            set(saved.words(card["oracle_text"])),
        )
        for card in brute_force.cards(odd).values()
        if card["price_usd"] is not None and card["price_usd"] >= 0
    ]
    mean_by_rarity = {
        rarity: fmean(label for label, card_rarity, _ in cards if card_rarity == rarity)
        for _, rarity, _ in cards
    }

    def mean_or_none(values: list[float]) -> float | None:
        return fmean(values) if values else None

    expected = [
        {
            "token": token,
            "n_cards": sum(token in words for *_, words in cards),
            "mean_with": mean_or_none(
                [label for label, _, words in cards if token in words]
            ),
            "mean_without": mean_or_none(
                [label for label, _, words in cards if token not in words]
            ),
            "net_lift": mean_or_none(
                [
                    label - mean_by_rarity[rarity]
                    for label, rarity, words in cards
                    if token in words
                ]
            ),
        }
        for token in saved.added
    ]
    assert_same_rows(exploration.keyword_price_lift(spark, odd), expected)


def test_base_vocabulary_is_extended_with_domain_tokens(spark, small, tmp_path):
    base_vocab = pq.read_table(f"{small}/wordpieces.parquet").filter(~pc.field("added"))
    base_encoder = TextEncoder.of(base_vocab, {})
    base_encoder.with_added_tokens().save(spark, str(tmp_path))
    extended_encoder = TextEncoder.load(spark, str(tmp_path))

    card_df = create_local_df(spark, [("{W}: Lifelink.",)], "oracle_text string")
    assert card_df.select(extended_encoder.tokenizer.subwords()["tokens"]).first()[
        0
    ] == ["{w}", ":", "lifelink", "."]
    assert card_df.select(base_encoder.tokenizer.subwords()["tokens"]).first()[0][
        :3
    ] == ["{", "w", "}"]
    assert len(set(extended_encoder.tokenizer.ids)) == len(base_vocab) + len(
        DOMAIN_TOKENS
    )
    subword_indices = pa.array(
        [[base_encoder.tokenizer.places[subword] for subword in "{w}"]]
    )
    new_vector = extended_encoder.table().vectors[
        extended_encoder.tokenizer.places["{w}"]
    ]
    assert new_vector == pytest.approx(
        base_encoder.table().mean(subword_indices)[0], abs=1e-6
    )


def test_sequence_length_sweep_reports_errors_and_prediction_shifts(
    spark, odd, empty, saved
):
    cards = brute_force.scorable(odd, held_out_only=True)
    token_lists = [saved.subwords(card["oracle_text"]) for card in cards]

    def predict(length: int) -> np.ndarray:
        vectors = np.array(
            [saved.token_vector(tokens[: length - 2]) for tokens in token_lists]
        )
        return saved.hybrid(vectors, [card["scaled"] for card in cards])

    def expected_row(length: int) -> dict:
        metrics = brute_force.compute_metrics(
            [card["price_usd"] for card in cards], predict(length)
        )
        shifts = abs(predict(length) - predict(128))
        return {
            "max_length": length,
            "n_test": len(cards),
            "n_truncated": sum(len(tokens) + 2 > length for tokens in token_lists),
            "n_tokens": sum(min(len(tokens) + 2, length) for tokens in token_lists),
            **{name: metrics[name] for name in ("rmse", "mape", "msle")},
            "mean_shift": float(shifts.mean()),
            "max_shift": float(shifts.max()),
        }

    assert expected_row(32)["max_shift"] > 0
    assert_same_rows(
        valuation.sequence_length_sweep(spark, odd), map(expected_row, (32, 64, 128))
    )
    empty_input_rows = sorted(valuation.sequence_length_sweep(spark, empty).collect())
    assert empty_input_rows == [
        (length, 0, 0, 0, *[None] * 5) for length in (32, 64, 128)
    ]
