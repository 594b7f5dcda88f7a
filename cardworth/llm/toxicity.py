"""Toxic passage detection using maximum-scoring segments of word log-odds.

1. Each word's log-odds of occurring in toxic versus clean text are estimated from labelled documents. The
   estimate uses a Dirichlet prior from the word's stem, and the stem's estimate uses one from the whole sample.
2. A linear scan (Ruzzo and Tompa, 1999) finds all maximal-scoring segments of words in a text.
3. The top segment score of a clean text follows an extreme value distribution (Karlin and Altschul, 1990).
   Fitted on clean documents, it gives each segment a p-value adjusted for text length.
4. Evidence is summed over all significant segments, and logistic regression converts it to a probability.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    size,
    sqrt,
    struct,
    substring,
)

from cardworth.llm import batches, fitting
from cardworth.llm.frames import map_batches
from cardworth.operators.joins import Lookup
from cardworth.runtime import checkpoint, collect_bounded

_RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
_DEDUP_MIN_HASHES = 3
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for fitting a toxicity model.

    At most ``max_examples`` labelled documents are read, and the model keeps at most ``max_lexicon`` words and
    as many stems. A word gets its own score if the lower confidence bound of its log-odds reaches
    ``min_log_odds``; all other words are pooled. ``prior_strength`` is the weight of each prior in
    pseudo-observations, and a passage is reported if its p-value is at most ``significance``.
    """

    max_examples: int = 200_000
    max_lexicon: int = 200_000
    prior_strength: float = 5.0
    stem_length: int = 4
    min_log_odds: float = 1.0
    significance: float = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Word and stem log-odds keyed by ``token``, with a negative background score for all other words."""

    words: pa.Table
    stems: pa.Table
    stem_length: int
    background: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-odds, falling back to its stem's and then to the background score."""
        encoded = words.dictionary_encode()
        stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, self.stem_length)
        word_scores = _lookup_log_odds(self.words, encoded.dictionary)
        stem_scores = _lookup_log_odds(self.stems, stems)
        return pc.coalesce(word_scores, stem_scores, self.background).to_numpy()[
            encoded.indices.to_numpy()
        ]

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Yield the word count and maximal segments of each text."""
        words, offsets = batches.split_words(texts)
        scores = self.log_odds(words)
        return (
            (int(end - start), maximal_segments(scores[start:end]))
            for start, end in zip(offsets, offsets[1:])
        )


def _lookup_log_odds(table: pa.Table, tokens: pa.Array) -> pa.ChunkedArray:
    return table["log_odds"].take(pc.index_in(tokens, table["token"].cast(tokens.type)))


@dataclass(frozen=True)
class ExtremeValueLaw:
    """A clean text of n words has on average ``rate * n * exp(-decay * s)`` segments that score s or more."""

    rate: float
    decay: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log probability that a clean text of this length has a segment reaching ``score``."""
        log_expected = math.log(self.rate * n_words) - self.decay * score
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def evidence(
        self, scores: Sequence[float], n_words: int, significance: float
    ) -> float:
        """Sum each segment's surprisal in excess of the significance threshold."""
        return sum(
            max(self.surprise(score, n_words) + math.log(significance), 0.0)
            for score in scores
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on clean text, and a logistic regression on document evidence."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    significance: float
    slope: float
    intercept: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, sum) for every maximal-scoring segment of ``scores``, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry is (start, end, prefix sum before, prefix sum after, nearest earlier segment with a lower start sum).
    segments: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, lower_idx = i, len(segments) - 1
        while lower_idx >= 0 and segments[lower_idx][2] >= low:
            lower_idx = segments[lower_idx][4]
        while lower_idx >= 0 and segments[lower_idx][3] < high:
            start, _, low, _, next_lower_idx = segments[lower_idx]
            del segments[lower_idx:]
            lower_idx = next_lower_idx
        segments.append((start, i + 1, low, high, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Passages are zero-based code point spans with an exclusive ``end``. Texts are never truncated, and no shuffle
    is required. Null or empty text has no passages and gets the same score as any other text without passages.
    """
    return map_batches(docs, text, _RESULT_SCHEMA, _score, model)


def _score(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, list]:
    evidence, passages = [], []
    for i, (n_words, segments) in enumerate(model.lexicon.scan(texts)):
        evidence.append(
            model.law.evidence(
                [score for _, _, score in segments], n_words, model.significance
            )
        )
        with_p_values = [
            (*segment, math.exp(-model.law.surprise(segment[2], n_words)))
            for segment in segments
        ]
        significant = [
            segment for segment in with_p_values if segment[3] <= model.significance
        ]
        spans = _word_spans(texts[i : i + 1]) if significant else []
        passages.append(
            [
                (spans[start][0], spans[end - 1][1], *rest)
                for start, end, *rest in significant
            ]
        )
    return fitting.sigmoid(model.slope * np.array(evidence) + model.intercept), passages


def _word_spans(text: pa.Array) -> list[tuple[int, int]]:
    return [
        word.span()
        for word in re.finditer("[^ ]+", batches.replace_separators(text)[0].as_py())
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    *,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``. Null keys and labels are ignored.

    Exact and near duplicates count once; otherwise every word of a heavily duplicated toxic document would look
    toxic. Unless both classes are present, the lexicon is empty and every text scores roughly the fraction of
    toxic examples. The corpus text is scanned once; all later passes read only the sample.
    """
    sample_df = fitting.sample_labels(
        fitting.select_binary_labels(docs, labels, label, key), config.max_examples
    )
    with fitting.set_aside(
        fitting.join_sample_texts(sample_df, docs, key, text)
    ) as examples_df:
        return _fit_model(
            fitting.join_sample_texts(
                _deduplicate_examples(examples_df), examples_df, "key", "text"
            ),
            config,
        )


def _fit_model(examples_df: DataFrame, config: ToxicityConfig) -> ToxicityModel:
    lexicon = _fit_lexicon(examples_df, config)

    scores_df = map_batches(
        examples_df,
        "text",
        "n_words int, scores array<double>",
        _segment_scores,
        lexicon,
    )
    scores_df = checkpoint(scores_df.drop("text"))
    score_sum = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    clean_totals_df = scores_df.where("label = 0").agg(
        *map(_weighted_sum, (col("n_words"), size("scores"), score_sum))
    )
    n_words, n_segments, total_score = clean_totals_df.first()
    # Exact log-odds have a decay rate of 1, which is used as the prior.
    decay = (n_segments + config.prior_strength) / (total_score + config.prior_strength)
    distribution = ExtremeValueLaw((n_segments + 1) / (n_words + 1), decay)

    segments = struct("scores", "n_words")
    fitted = (distribution, config.significance)
    evidence_df = map_batches(
        scores_df, segments, "evidence double", _weigh, fitted, split=batches.whole
    )
    per_example_df = evidence_df.groupBy("draw", "label").agg(
        F.max("evidence").alias("evidence")
    )
    table = collect_bounded(per_example_df, config.max_examples, "examples").sort_by(
        "draw"
    )
    coefficients = _fit_logistic_curve(
        table["evidence"].to_numpy(), table["label"].to_numpy()
    )
    return ToxicityModel(lexicon, distribution, config.significance, *coefficients)


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep examples that share no MinHash value with an earlier one of the same class, and add a row ``weight``."""
    sketches_df = map_batches(
        examples_df,
        "text",
        "sketch array<bigint>",
        _sketch,
        batches.permutation_multipliers(_DEDUP_MIN_HASHES),
    )
    weight = (1 / count("*")).alias("weight")
    per_key_df = sketches_df.groupBy("key", "label", "draw").agg(
        F.min("sketch").alias("sketch"), weight
    )
    example = struct("draw", "key", "label", "weight").alias("example")
    buckets = per_key_df.select(example, "label", posexplode("sketch")).groupBy(
        "label", "pos", "col"
    )
    first_in_bucket_df = (
        buckets.agg(F.min("example").alias("example")).groupBy("example").count()
    )
    return checkpoint(
        first_in_bucket_df.where(col("count") == _DEDUP_MIN_HASHES).select("example.*")
    )


def _sketch(factors: np.ndarray, texts: pa.Array) -> tuple[list]:
    hashes, counts = batches.hash_shingles(*batches.split_words(texts), 3)
    return (
        [
            batches.min_hashes(doc_hashes, factors).tolist()
            for doc_hashes in np.split(hashes, batches.sizes_to_offsets(counts)[1:-1])
        ],
    )


def _fit_lexicon(examples_df: DataFrame, config: ToxicityConfig) -> Lexicon:
    """Compute each word's document frequency per class and keep the discriminative words."""
    doc_words_df = map_batches(
        examples_df, "text", "words array<string>", _distinct_words, None
    )
    by_token = doc_words_df.select(
        "label", "weight", explode("words").alias("token")
    ).groupBy("token")
    counts_df = by_token.agg(
        _weighted_sum(col("label")).alias("toxic"), _weighted_sum(lit(1)).alias("seen")
    )
    counts_df = checkpoint(counts_df).withColumn(
        "stem", substring("token", 1, config.stem_length)
    )
    toxic_count, total_count = (
        total or 0.0 for total in counts_df.agg(F.sum("toxic"), F.sum("seen")).first()
    )
    base_rate = (toxic_count + 0.5) / (total_count + 1)

    # Weight words equally within a stem, so that one frequent word cannot bias the others that share it.
    stem_counts_df = counts_df.groupBy("stem").agg(
        F.sum(col("toxic") / col("seen")).alias("toxic"), count("*").alias("seen")
    )
    stem_lookup = Lookup(
        stem_counts_df.select(
            "stem", *_estimate_token_stats(lit(base_rate), base_rate, config, "stem_")
        ),
        ["stem"],
    )
    word_stats_df = stem_lookup.onto(counts_df, "token").select(
        "*", *_estimate_token_stats(col("stem_share"), base_rate, config)
    )
    # Also keep non-toxic words with a toxic stem, so that they do not fall back to the stem's score.
    top_words_df = (
        word_stats_df.where("telling or stem_telling")
        .orderBy(desc("seen"), "token")
        .limit(config.max_lexicon)
    )
    table = top_words_df.select(
        "token", "log_odds", "telling", "toxic", "seen"
    ).toArrow()
    top_stems_df = (
        stem_lookup.table.where("stem_telling")
        .orderBy(desc("stem_log_odds"), "stem")
        .limit(config.max_lexicon)
    )

    toxic_words = table.filter(table["telling"])
    other_toxic = toxic_count - toxic_words["toxic"].to_numpy().sum()
    other_total = total_count - toxic_words["seen"].to_numpy().sum()
    background = min(
        _logit((other_toxic + base_rate) / (other_total + 1)) - _logit(base_rate), -1e-3
    )
    return Lexicon(
        pa.table(
            {
                "token": table["token"],
                "log_odds": pc.if_else(table["telling"], table["log_odds"], background),
            }
        ),
        top_stems_df.select(
            col("stem").alias("token"), col("stem_log_odds").alias("log_odds")
        ).toArrow(),
        config.stem_length,
        background,
    )


def _estimate_token_stats(
    prior: Column, base_rate: float, config: ToxicityConfig, prefix: str = ""
) -> list[Column]:
    """Return a token's posterior toxic rate (``share``), ``log_odds`` and Wilson lower bound test (``telling``)."""
    sample_size = col("seen") + config.prior_strength
    rate = (col("toxic") + config.prior_strength * prior) / sample_size
    z2_over_n = _WILSON_Z_SCORE**2 / sample_size
    lower_bound = (
        rate
        + z2_over_n / 2
        - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)
    threshold = 1 / (1 + math.exp(-_logit(base_rate) - config.min_log_odds))
    log_odds = log(rate / greatest(1 - rate, lit(1e-12))) - _logit(base_rate)
    columns = {"share": rate, "log_odds": log_odds, "telling": lower_bound >= threshold}
    return [column.alias(prefix + name) for name, column in columns.items()]


def _weighted_sum(value: Column) -> Column:
    return coalesce(F.sum(col("weight") * value), lit(0.0))


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def _distinct_words(_: None, texts: pa.Array) -> tuple[pa.Array]:
    words, offsets = batches.split_words(texts)
    encoded, (doc_indices, _) = words.dictionary_encode(), batches.group_indices(
        np.diff(offsets)
    )
    pairs = np.sort(doc_indices << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    list_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    return (
        pa.LargeListArray.from_arrays(
            list_offsets, encoded.dictionary.take(pairs & 0xFFFFFFFF)
        ),
    )


def _segment_scores(lexicon: Lexicon, texts: pa.Array) -> list[tuple]:
    return list(
        zip(
            *(
                (n_words, [score for _, _, score in segments])
                for n_words, segments in lexicon.scan(texts)
            )
        )
    )


def _weigh(
    fitted: tuple[ExtremeValueLaw, float], rows: pa.StructArray
) -> tuple[list[float]]:
    distribution, significance = fitted
    return (
        [
            distribution.evidence(row["scores"], row["n_words"], significance)
            for row in rows.to_pylist()
        ],
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a weakly L2-regularized logistic regression by Newton's method and return its slope and intercept.

    One clean pseudo-example with zero evidence makes the model predict "clean" when there is no training data.
    """
    features = np.column_stack([np.append(evidence, 0.0), np.ones(len(evidence) + 1)])
    labels = np.append(labels, 0)
    penalty = np.diag([1.0, 0.01])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = fitting.sigmoid(features @ weights)
        hessian = (
            features.T @ (features * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return float(weights[0]), float(weights[1])
