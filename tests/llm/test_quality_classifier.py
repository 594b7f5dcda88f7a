"""Tests for the attention-based quality classifier: gradients, attention weights and holdout accuracy."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from cardworth.llm import fitting, jobs
from cardworth.llm import quality_classifier as quality
from cardworth.runtime import create_local_df
from tests.comparing import read_stored_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_gradients_match,
    assert_save_load_round_trip,
    collect_by_key,
    make_corpus,
    run_on_edge_cases,
    make_text,
    with_conflicting_columns,
)

# Synthetic spam text.
SPAM = "BUY!!! $$$ NOW!!! " * 20


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality.init_weights(
        quality.QualityConfig(encoding_size=5, attention_size=3), rng
    )
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    passages = rng.random((9, quality.N_FEATURES))
    passage_counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        logits = quality.forward(weights, passages, passage_counts).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradients_match(
        compute_loss,
        weights,
        quality.compute_gradients(weights, passages, passage_counts, labels),
    )


def test_features_are_independent_of_batching():
    texts = ["a a", "a", "", " ", make_text(1, 200), make_text(1, 200), "é\n\nb a"]
    batch_features, passage_counts = quality.extract_passage_features(
        pa.array(texts), 64
    )
    per_text_features = [
        quality.extract_passage_features(pa.array([text]), 64)[0] for text in texts
    ]
    assert (batch_features == np.concatenate(per_text_features)).all()
    assert passage_counts.tolist() == [-(-len(text.encode()) // 64) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            key,
            f"{make_text(key, key)} {SPAM * (key % 2)} {make_text(-key, 99)}",
            1 - key % 2,
        )
        for key in range(10, 250)
    ]
    edge_cases = [(key, text, None if key == 4 else 1) for key, text in EDGE_CASE_ROWS]
    train_df = with_conflicting_columns(
        create_local_df(
            spark, rows + edge_cases, "doc_id bigint, text string, quality int"
        )
    )
    config = quality.QualityConfig(max_passages=1_500)
    return quality.fit_quality(
        train_df,
        train_df,
        replace(config, schedule=replace(config.schedule, steps=400)),
    )


def test_attention_focuses_on_trailing_spam_passage(spark, model):
    scored = collect_by_key(
        quality.score_quality(
            make_corpus(
                spark, [(1, make_text(5, 600)), (2, f"{make_text(5, 600)} {SPAM}")]
            ),
            model,
        )
    )
    assert scored[1]["score"] > 0.9 and scored[2]["score"] < 0.1
    assert (
        sum(scored[2]["attention"]) == pytest.approx(1, abs=1e-5)
        and sum(scored[2]["attention"][-2:]) > 0.5
    )


def test_handles_edge_cases(spark, model):
    for row in run_on_edge_cases(
        spark, lambda docs: quality.score_quality(docs, model), "score"
    ):
        assert len(row["attention"]) == -(
            -len((row["text"] or "").encode()) // model.passage_bytes
        )
        assert 0 <= row["score"] <= bool(row["text"])


def test_model_save_load_round_trip(spark, model, tmp_path):
    assert_save_load_round_trip(spark, model, quality.score_quality, tmp_path)


def test_untrained_model_returns_neutral_score(spark):
    empty_df = make_corpus(spark, []).withColumn("quality", lit(1))
    assert (
        quality.score_quality(
            make_corpus(spark, [(1, "a")]), quality.fit_quality(empty_df, empty_df)
        )
        .first()
        .score
        == 0.5
    )


def test_sampling_is_bounded_deterministic_and_optionally_balanced(spark):
    labels = spark.range(20_000).select(
        col("id").alias("key"), (col("id") % 50 == 0).cast("int").alias("label")
    )
    sample = set(fitting.sample_labels(labels, 400).collect())
    assert 350 <= len(sample) <= 400 and sample == set(
        fitting.sample_labels(labels.repartition(3), 400).collect()
    )
    assert (
        160
        <= fitting.sample_labels(labels, 400, balanced=True).where("label = 1").count()
        <= 240
    )


def test_holdout_accuracy_without_label_leakage(spark, medium, texts, tmp_path):
    scored = collect_by_key(jobs.quality_scores(spark, medium))
    assert all(
        scored[key]["held_out"] == (zlib.crc32(str(key).encode()) % 4 == 2)
        for key in texts
    )
    holdout_rows = [
        row
        for row in read_stored_rows(medium, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scored[row["doc_id"]]["predicted"] == row["quality"]
                for row in holdout_rows
            ]
        )
        > 0.97
    )

    flipped_label = when(jobs.held_out(4, 2), 1 - col("quality")).otherwise(
        col("quality")
    )
    jobs.read(spark, medium, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert collect_by_key(jobs.quality_scores(spark, str(tmp_path))) == scored
