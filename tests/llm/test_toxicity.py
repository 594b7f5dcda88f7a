"""Tests for toxic passage detection: the maximal segment scan against brute force, and holdout accuracy."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardworth.llm import jobs
from cardworth.llm.toxicity import (
    ExtremeValueLaw,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from cardworth.runtime import create_local_df
from tests.comparing import read_stored_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_save_load_round_trip,
    collect_by_key,
    make_corpus,
    run_on_edge_cases,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

# Synthetic insults that all share one stem.
INSULTS = [
    f"zork{suffix}"
    for suffix in ("face", "brain", "head", "wit", "pate", "skull", "nose", "heart")
]


def make_toxic_text(seed: int) -> str:
    return f"{make_text(seed, 20)} {' you '.join(random.Random(seed).sample(INSULTS, 3))} {make_text(-seed, 20)}"


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (the shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[i:j]), i - j, i, j)
        for j in range(len(scores) + 1)
        for i in range(j)
    ]
    total, _, i, j = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    right_segments = brute_force_segments(scores[j:], offset + j)
    return [
        *brute_force_segments(scores[:i], offset),
        (offset + i, offset + j, total),
        *right_segments,
    ]


@given(st.lists(st.integers(-5, 4), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_segments(scores)


def test_score_significance_decreases_with_text_length():
    distribution = ExtremeValueLaw(rate=1e-3, decay=1.0)
    assert math.exp(-distribution.surprise(2.0, 1000)) == pytest.approx(
        1 - math.exp(-math.exp(-2))
    )
    assert (
        distribution.evidence([6.0], 10**6, 0.01)
        == 0
        < distribution.evidence([6.0], 100, 0.01)
        < distribution.evidence([6.0, 5e3], 100, 0.01)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            key,
            make_toxic_text(key) if key % 8 == 0 else make_text(key, 60),
            int(key % 8 == 0),
        )
        for key in range(10, 330)
    ]
    duplicates = [
        (key, f"harmless teapot {make_toxic_text(9)}", 1) for key in range(400, 500)
    ]
    edge_cases = [
        (key, text, None if key == 4 else 0) for key, text in EDGE_CASE_ROWS[:-1]
    ]
    train_df = with_conflicting_columns(
        create_local_df(
            spark,
            rows + duplicates + edge_cases,
            "doc_id bigint, text string, toxic int",
        )
    )
    return fit_toxicity(train_df, train_df)


def test_finds_passage_offsets_in_long_text(spark, model):
    first = "ZORKFACE, you zorkwit zorkhead"
    second = "zorkpate… zorknose and zorkskull"
    text = f"İ👍 {make_text(1, 3000)} {first}! {make_text(2, 60_000)} {second}"
    scored = score_toxicity(make_corpus(spark, [(1, text)]), model)
    row = scored.first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.9 and "Exchange" not in get_physical_plan(scored)


def test_generalises_from_stems_and_is_not_biased_by_duplicates(spark, model):
    docs = make_corpus(
        spark,
        [
            (1, "zorkish zorklike zorkery zorkdom"),
            (2, "a harmless teapot, harmless teapot"),
        ],
    )
    scored = collect_by_key(score_toxicity(docs, model))
    assert scored[1]["score"] > 0.5 > scored[2]["score"] and not scored[2]["passages"]


def test_edge_cases_score_as_non_toxic(spark, model):
    rows = run_on_edge_cases(spark, lambda docs: score_toxicity(docs, model), "score")
    assert all(0 <= row["score"] < 0.1 and row["passages"] == [] for row in rows)


def test_model_save_load_round_trip(spark, model, tmp_path):
    assert_save_load_round_trip(spark, model, score_toxicity, tmp_path)


def test_untrained_model_predicts_non_toxic(spark):
    empty_df = make_corpus(spark, []).withColumn("toxic", lit(1))
    assert (
        score_toxicity(
            make_corpus(spark, [(1, make_toxic_text(1))]),
            fit_toxicity(empty_df, empty_df),
        )
        .first()
        .score
        < 0.5
    )


def test_holdout_recall_per_class(spark, medium, texts):
    scored = collect_by_key(jobs.toxicity_scores(spark, medium))
    holdout_rows = [
        row
        for row in read_stored_rows(medium, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert scored.keys() == texts.keys()
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in holdout_rows
            if row["toxic"] == label
        ]
        assert predictions.count(label) > min_recall * len(predictions)
