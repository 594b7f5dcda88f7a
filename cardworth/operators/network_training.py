"""Data-parallel training of price networks.

Each epoch reshuffles all training rows into shards. Every shard runs mini-batch gradient descent from
the same initial state, and the results are averaged, weighted by row count (McMahan et al., 2017). Text is
shuffled as token indices, a few dozen integers per row, and is only embedded inside a task.

Shards, batches and dropout depend only on the seed and the data, so task retries, different
clusters and resumed runs all produce the same weights.
"""

import hashlib
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, field, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    xxhash64,
)

from cardworth.functions.metrics import mape, msle, rmse
from cardworth.functions.sampling import shuffle_key
from cardworth.models.encoder import EmbeddingTable
from cardworth.models.layers import Weights
from cardworth.models.network import PriceNetwork, Scorer
from cardworth.models.spec import FeatureSpec
from cardworth.operators.features import filter_split
from cardworth.operators.gradients import AdamW, Descent, MiniBatch, loss_gradients
from cardworth.operators.summaries import summarise
from cardworth.runtime import (
    checkpoint,
    run_concurrently,
    release_unused,
    scratch_folder,
)
from cardworth.schema import SEED
from cardworth.sources import files
from cardworth.sources.checkpoints import latest_checkpoint, save_checkpoint
from cardworth.sources.model_tables import save_model_table
from cardworth.tasks import apply_model, broadcasting, to_matrix

log = logging.getLogger(__name__)

# Each task emits a full optimizer state, so past _AMPLE_TASKS, tasks train several shards each before more are added.
_AMPLE_TASKS, _MAX_SHARDS_PER_TASK = 24, 16

# Mini-batches are embedded in one matrix multiplication while row count * vocabulary size stays below this limit.
_TEXT_CELLS = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and parallelism settings for network training.

    Training rows are partitioned into at least ``shards`` shards that run in parallel. Every shard uses mini-batches
    of ``batch_size`` rows regardless of table size, and the shards are averaged about every ``max_local_steps``
    steps. A table that would need more than ``max_stretches`` averaging rounds per epoch gets more shards instead.
    With ``keep_best``, the epoch with the lowest validation loss is kept, otherwise the last.
    """

    epochs: int = 10
    rate: float = 1e-3
    batch_size: int = 32
    shards: int = 4
    max_local_steps: int = 512
    weight_decay: float = 0.01
    keep_best: bool = True
    tune_encoder: bool = False
    seed: int = SEED
    max_stretches: int = 4

    def stretches(self, num_rows: int) -> int:
        """Return the number of averaging rounds per epoch for ``num_rows`` rows."""
        return min(
            math.ceil(
                num_rows / (self.shards * self.batch_size * self.max_local_steps)
            ),
            self.max_stretches,
        )

    def tasks_and_shards(self, num_rows: int) -> tuple[int, int]:
        """Return the number of tasks and the total number of shards per averaging round for ``num_rows`` rows."""
        min_shards = max(
            self.shards,
            math.ceil(
                num_rows / (self.max_stretches * self.batch_size * self.max_local_steps)
            ),
        )
        num_tasks = max(
            self.shards,
            min(min_shards, _AMPLE_TASKS),
            math.ceil(min_shards / _MAX_SHARDS_PER_TASK),
        )
        return num_tasks, num_tasks * math.ceil(min_shards / num_tasks)


class EpochMetrics(NamedTuple):
    """Metrics after an epoch, evaluated without dropout. ``attempt`` starts at 1 and increments on each resume."""

    epoch: int
    attempt: int
    n_train: int
    n_test: int
    train_loss: float | None
    val_loss: float | None
    rmse: float | None
    mape: float | None


@dataclass
class TrainingState:
    """State needed to resume training: the scaler, the optimizer, the selected weights and the metrics history."""

    spec: FeatureSpec | None
    optimizer: AdamW
    kept_weights: Weights
    kept_epoch: int = 0
    history: list[EpochMetrics] = field(default_factory=list)

    @classmethod
    def resume(cls, spark: SparkSession, folder: str, last_epoch: int) -> Self | None:
        """Restore the state from the latest complete checkpoint, or return None if there is none."""
        if not (latest := latest_checkpoint(spark, folder, last_epoch)):
            return None
        arrays, metadata = latest
        return cls(
            spec=(
                FeatureSpec(*map(tuple, metadata["spec"])) if metadata["spec"] else None
            ),
            optimizer=AdamW(
                arrays["weights"], arrays["first"], arrays["second"], metadata["steps"]
            ),
            kept_weights=arrays.get("kept", arrays["weights"]),
            kept_epoch=metadata["kept_epoch"],
            history=[EpochMetrics(*epoch) for epoch in metadata["history"]],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a checkpoint for the most recent epoch."""
        epoch = len(self.history)
        arrays = dict(
            zip(("weights", "first", "second"), self.optimizer.parts(), strict=True)
        )
        if self.kept_epoch != epoch:
            arrays["kept"] = self.kept_weights
        metadata = {
            "spec": astuple(self.spec) if self.spec else None,
            "steps": self.optimizer.steps,
            "kept_epoch": self.kept_epoch,
            "history": self.history,
        }
        save_checkpoint(spark, folder, epoch, arrays, metadata)

    def record(self, metrics: EpochMetrics, keep_best: bool) -> bool:
        """Append an epoch's metrics to the history and return whether its weights became the selected weights."""
        best_loss = (
            self.history[self.kept_epoch - 1].val_loss
            if keep_best and self.history
            else None
        )
        self.history.append(metrics)
        if best_loss is None or metrics.val_loss < best_loss:
            self.kept_weights = self.optimizer.weights
            self.kept_epoch = metrics.epoch
        return self.kept_epoch == metrics.epoch


def train_network(
    df: DataFrame, network: PriceNetwork, config: TrainingConfig, folder: str
) -> TrainingState:
    """Train on the train split, validate on the test split, and save the network to ``folder``.

    The network is saved whenever an epoch's weights are selected (see ``config.keep_best``); the ``history``
    table and a checkpoint are saved after every epoch. A rerun with the same data, network and config
    resumes from that checkpoint, even if ``config.epochs`` has been increased.
    """
    spark = df.sparkSession
    token_indices = network.encoder.tokenizer.input_places().alias("places")
    feature_cols = network.spec.names if network.spec else ()
    examples_df = checkpoint(
        df.select(
            "card_id", "split", "price_usd", "label", token_indices, *feature_cols
        )
    )
    data_stats = examples_df.agg(
        count_if(col("split") == "train"), count("*"), bit_xor(xxhash64("*"))
    ).first()
    saved_version = None

    def save_network(weights: Weights) -> None:
        nonlocal saved_version
        frozen_version = None if config.tune_encoder else saved_version
        saved_version = network.with_weights(weights).save(
            spark, folder, frozen_version
        )

    checkpoint_dir = (
        f"{folder}/checkpoints/{_run_fingerprint(tuple(data_stats), network, config)}"
    )
    if state := TrainingState.resume(spark, checkpoint_dir, config.epochs):
        attempt = state.history[-1].attempt + 1
        network = replace(network, spec=state.spec)
        save_network(state.kept_weights)
    else:
        initial_weights = network.weights | (
            network.encoder.weights if config.tune_encoder else {}
        )
        attempt = 1
        state = TrainingState(
            network.spec, AdamW.start(initial_weights), initial_weights
        )

    def finalize_epoch(epoch: int, optimizer: AdamW) -> None:
        state.optimizer = optimizer
        metrics = EpochMetrics(
            epoch,
            attempt,
            *_evaluate_network(examples_df, network.with_weights(optimizer.weights)),
        )
        log.info("%s: %s", folder, metrics)
        if state.record(metrics, config.keep_best):
            save_network(optimizer.weights)
        history = pa.Table.from_pylist([entry._asdict() for entry in state.history])
        save_model_table(spark, folder, "history", history)
        state.save(spark, checkpoint_dir)

    # Evaluate and save each epoch concurrently with training the next one.
    optimizer = state.optimizer
    pending_jobs = []
    with broadcasting(
        spark,
        None if config.tune_encoder else network.encoder.table().as_type(np.float32),
    ) as embeddings_bc:
        trainer = _Trainer(
            filter_split(examples_df, "train"),
            data_stats[0],
            network,
            config,
            embeddings_bc,
        )
        for epoch in range(len(state.history) + 1, config.epochs + 1):
            optimizer, *_ = run_concurrently(
                spark, partial(trainer.run_epoch, epoch, optimizer), *pending_jobs
            )
            pending_jobs = [partial(finalize_epoch, epoch, optimizer)]
    run_concurrently(spark, *pending_jobs)
    return state


class _WeightedShardState(NamedTuple):
    """One weight array stacked with its two AdamW moments, weighted by row count and summed across shards."""

    rows: int
    steps: int
    total: np.ndarray

    def plus(self, other: Self) -> Self:
        return _WeightedShardState(
            self.rows + other.rows,
            max(self.steps, other.steps),
            self.total + other.total,
        )


class _Trainer:
    """Runs training epochs over the tokenized train split."""

    def __init__(
        self,
        train_df: DataFrame,
        num_rows: int,
        network: PriceNetwork,
        config: TrainingConfig,
        text: Broadcast,
    ):
        self.train = train_df
        self.network = network
        self.config = config
        self.stretches = config.stretches(num_rows)
        self.tasks, self.shards = config.tasks_and_shards(num_rows)
        self.frozen_text = text

    def run_epoch(self, epoch: int, optimizer: AdamW) -> AdamW:
        """Assign all rows to shards and averaging rounds in one scan, then train the rounds sequentially."""
        spark = self.train.sparkSession
        num_shards = self.shards
        sort_key = shuffle_key(epoch, "card_id", self.config.seed)
        bucket = pmod(sort_key, lit(num_shards * max(self.stretches, 1)))
        sharded_df = self.train.select(
            "card_id",
            "places",
            self.network.scaled_inputs().cast("array<float>").alias("scaled"),
            col("label").cast("float"),
            sort_key.alias("order"),
            (bucket % num_shards).cast("int").alias("shard"),
        )
        if self.stretches <= 1:
            return self._train_shards(sharded_df, optimizer)
        with scratch_folder(spark, "epoch") as folder:
            rounds_df = sharded_df.withColumn(
                "stretch", floor(bucket / num_shards)
            ).hint("rebalance", "stretch")
            rounds_df.write.partitionBy("stretch").parquet(folder)
            for name in files.list_names(spark, folder):
                if name.startswith("stretch="):
                    round_df = spark.read.schema(sharded_df.schema).parquet(
                        f"{folder}/{name}"
                    )
                    optimizer = self._train_shards(round_df, optimizer)
        release_unused(spark)
        return optimizer

    def _train_shards(self, sharded_df: DataFrame, start: AdamW) -> AdamW:
        """Train every shard from the ``start`` state, then average their weights and moments."""
        tower = self.network.tower
        head = self.network.head
        config = self.config
        embeddings_bc = self.frozen_text
        weight_names = list(start.weights)

        def train_shard(
            shard_id: int, batches: Iterator[pa.RecordBatch]
        ) -> list[_WeightedShardState]:
            descent, embeddings, num_rows = (
                Descent(optimizer_bc.value),
                embeddings_bc.value,
                0,
            )
            optimizer = descent.state
            rng = np.random.default_rng([config.seed, optimizer.steps, shard_id])
            for batch in iter_mini_batches(batches, config.batch_size, embeddings):
                _, gradients = loss_gradients(
                    tower,
                    head,
                    optimizer.weights,
                    embeddings,
                    batch,
                    rng,
                    factored=True,
                )
                descent.step(gradients, config.rate, config.weight_decay)
                num_rows += len(batch.labels)
            stacks = (
                np.stack([part[name] for part in optimizer.parts()])
                for name in weight_names
            )
            return [
                _WeightedShardState(num_rows, optimizer.steps, num_rows * stack)
                for stack in stacks
            ]

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, _WeightedShardState]]:
            totals = []
            for shard_id, shard_batches in _group_by_shard(batches):
                shard_states = train_shard(shard_id, shard_batches)
                totals = (
                    list(map(_WeightedShardState.plus, totals, shard_states))
                    if totals
                    else shard_states
                )
            return enumerate(totals)

        partitioned_df = sharded_df.repartitionById(
            self.tasks, col("shard") % self.tasks
        )
        partitioned_df = partitioned_df.sortWithinPartitions(
            "shard", "order", "card_id"
        )
        with broadcasting(sharded_df.sparkSession, start) as optimizer_bc:
            averages = summarise(
                partitioned_df.select("shard", "places", "scaled", "label"),
                train_partition,
                combine=partial(reduce, _WeightedShardState.plus),
                max_bytes=sum(
                    array.nbytes for part in start.parts() for array in part.values()
                ),
                finish=lambda index, state: (state.steps, state.total / state.rows),
                partitions=self.tasks,
                in_loop=True,
            )
        if not averages:
            return start
        steps, stacks = zip(
            *(averages[index] for index in range(len(weight_names))), strict=True
        )
        weights, moment1, moment2 = (
            dict(zip(weight_names, part, strict=True))
            for part in zip(*stacks, strict=True)
        )
        return AdamW(weights, moment1, moment2, max(steps))


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each shard's ID and record batches. The input must be sorted by ``shard``."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(boundaries.tolist()))

    return groupby(
        (chunk for batch in batches for chunk in split_batch(batch)),
        lambda chunk: chunk["shard"][0].as_py(),
    )


def iter_mini_batches(
    batches: Iterator[pa.RecordBatch], size: int, text: EmbeddingTable | None = None
) -> Iterator[MiniBatch]:
    """Split a shard into mini-batches of ``size`` rows, regardless of Arrow batch boundaries.

    Embeddings are included if ``text`` is given. The last two mini-batches are split evenly,
    because a very small batch would destabilise normalisation.
    """
    buffered = []
    chunk_size = (
        size * max(1, _TEXT_CELLS // (size * len(text.vectors))) if text else size
    )
    for batch in batches:
        rows = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()[0]
        )
        while len(rows) >= chunk_size + size:
            yield from _cut(rows[:chunk_size], range(0, chunk_size, size), text)
            rows = rows[chunk_size:]
        buffered = [rows]
    for rows in buffered:
        offsets = [*range(0, max(len(rows) - size, 0) + 1, size)]
        if len(rows) - offsets[-1] > size:
            offsets.append((offsets[-1] + len(rows)) // 2)
        yield from _cut(rows, offsets, text)


def _cut(
    rows: pa.RecordBatch, offsets: Iterable[int], text: EmbeddingTable | None
) -> Iterator[MiniBatch]:
    columns = [rows["places"], to_matrix(rows["scaled"]), rows["label"].to_numpy()]
    if text:
        columns.append(text.mean(rows["places"], len(rows)))
    return (
        MiniBatch(*(column[start:end] for column in columns))
        for start, end in pairwise([*offsets, len(rows)])
    )


def _evaluate_network(examples_df: DataFrame, network: PriceNetwork) -> Row:
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    with broadcasting(
        examples_df.sparkSession, network.scorer(np.float32)
    ) as scorer_bc:
        prediction = apply_model(
            scorer_bc,
            Scorer.predict_tokenized,
            "float",
            col("places"),
            network.scaled_inputs(),
        )
        scored_df = examples_df.withColumn("pred_log", prediction.cast("double"))
        return scored_df.agg(
            count_if(is_train),
            count_if(is_test),
            msle(is_train),
            msle(is_test),
            rmse(is_test),
            mape(is_test),
        ).first()


def _run_fingerprint(
    data_stats: tuple, network: PriceNetwork, config: TrainingConfig
) -> str:
    """Return a hash that two runs share only if their checkpoints are compatible."""
    digest = hashlib.sha256(
        repr(
            (replace(config, epochs=0), network.tower, network.head, data_stats)
        ).encode()
    )
    for _, array in sorted((network.weights | network.encoder.weights).items()):
        digest.update(array.tobytes())
    return digest.hexdigest()[:16]
