"""Detect benchmark contamination in documents with MinHash containment search.

A document is contaminated by an item if it contains most of the item's word shingles. MinHash estimates Jaccard
similarity, which is near zero between a short item and a long document. So, as in LSH Ensemble (Zhu et al.,
2016), items are partitioned by size, and each partition is compared with document spans that are as long as its
largest item.

If a document contains a fraction t of an item's shingles, in any order and position, then under each permutation
some span has the item's min-hash with probability above t / 3. This determines the number of permutations needed
for a given miss rate. Candidates are verified against the actual words, so there are no false positives.

If the benchmark's measured size fits in one block, the search runs in the same scan that returns the documents,
with no shuffle. A larger benchmark takes one scan per block, and the matches are joined back.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from cardworth.llm import batches
from cardworth.llm.frames import (
    join_results,
    map_batches,
    row_identity,
    unique_column_name,
)
from cardworth.runtime import checkpoint

# A candidate must match an item under this many permutations; fewer often means chance or a common phrase.
_MIN_HASH_MATCHES = 3
_SHORT_SPAN_LENGTH = 32


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A document matches an item if it contains ``min_containment`` of the item's distinct shingles.

    ``miss_rate`` bounds the false negative probability for a match right at the threshold. The benchmark is
    broadcast in blocks of at most ``block_bytes`` plus one item, and each block takes one pass over the documents.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need at least one word; containment and miss rate must be shares above 0."
            )

    @property
    def n_permutations(self) -> int:
        """The minimum number of permutations that satisfies ``miss_rate``."""
        p = self.min_containment / 3

        def miss_rate(n: int) -> float:
            return sum(
                math.comb(n, k) * p**k * (1 - p) ** (n - k)
                for k in range(_MIN_HASH_MATCHES)
            )

        return next(
            n for n in count(_MIN_HASH_MATCHES) if miss_rate(n) <= self.miss_rate
        )


class _SizePartition:
    """Min-hash index of the items with more than ``size / 2`` and at most ``size`` distinct shingles."""

    def __init__(self, size: int, items: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures.T, axis=1)
        self.size = size
        self.items = items.astype(np.int32)[order]
        self.min_hashes = np.take_along_axis(signatures.T, order, axis=1)
        # Nearly all probes miss, so prefilter on the low bits to skip the binary search.
        self.low_bits = np.zeros(
            1 << min((32 * signatures.size).bit_length(), 22), bool
        )
        self.low_bits[signatures & (len(self.low_bits) - 1)] = True

    def probe(
        self, permutation: int, min_hashes: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Return the distinct ``document << 32 | item`` pairs where a document span has the item's min-hash."""
        hits = np.flatnonzero(self.low_bits.take(min_hashes & (len(self.low_bits) - 1)))
        probes = np.unique(docs[hits] << 32 | min_hashes[hits])
        probe_hashes = probes.astype(np.uint32)
        item_hashes = self.min_hashes[permutation]
        starts = np.searchsorted(item_hashes, probe_hashes)
        probe_idx, match_idx = batches.group_indices(
            np.searchsorted(item_hashes, probe_hashes, side="right") - starts
        )
        return (
            probes[probe_idx] >> 32 << 32
            | self.items[permutation, starts[probe_idx] + match_idx]
        )


class _DocumentSpans:
    """Splits each document's values into spans of ``length``, given the number of values per document."""

    def __init__(self, counts: np.ndarray, length: int):
        offsets = batches.sizes_to_offsets(counts)
        self.counts = -(-counts // length)
        self.docs, span_idx = batches.group_indices(self.counts)
        self.starts = offsets[self.docs] + span_idx * length
        self.grid = None
        if length <= _SHORT_SPAN_LENGTH:
            self.grid = np.minimum(
                self.starts + np.arange(length)[:, None], offsets[self.docs + 1] - 1
            )

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of each span. For short spans, a 2-D reduction is faster than ``reduceat``."""
        return (
            np.minimum.reduceat(values, self.starts)
            if self.grid is None
            else values.take(self.grid).min(axis=0)
        )


class _BenchmarkIndex:
    """Search index over one block of the benchmark."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self.config = config
        self.factors = batches.permutation_multipliers(config.n_permutations)
        self.ids = items["item"].to_pylist()
        self.copies = items["copies"].to_pylist()
        self.words = items["words"].combine_chunks()
        signatures = batches.to_byte_buffer(items["signature"].combine_chunks())[
            0
        ].view(np.uint32)
        signatures, sizes = (
            signatures.reshape(-1, len(self.factors)),
            items["size"].to_numpy(),
        )
        indices_by_size = {
            int(size): np.flatnonzero(sizes == size) for size in np.unique(sizes)
        }
        self.partitions = [
            _SizePartition(size, idx, signatures[idx])
            for size, idx in indices_by_size.items()
        ]

    def candidates(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sorted ``document << 32 | item`` pairs whose min-hashes match under enough permutations."""
        # Each size is a multiple of the previous one, so its spans can be built from the previous level's spans.
        levels, previous_size = [], 1
        for partition in self.partitions:
            levels.append(_DocumentSpans(counts, partition.size // previous_size))
            counts = levels[-1].counts
            previous_size = partition.size
        hits = [np.empty(0, np.int64)]
        for permutation, multiplier in enumerate(self.factors):
            min_hashes = hashes * multiplier
            for partition, spans in zip(self.partitions, levels):
                min_hashes = spans.minima(min_hashes)
                hits.append(partition.probe(permutation, min_hashes, spans.docs))
        pairs, hit_counts = np.unique(np.concatenate(hits), return_counts=True)
        return pairs[hit_counts >= _MIN_HASH_MATCHES]


def _shingle_set(words: list[str], length: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(min(length, len(words))))))


def _search(index: _BenchmarkIndex, texts: pa.Array) -> tuple[list]:
    words, offsets = batches.split_words(texts)
    length = index.config.shingle_words
    matches = [[] for _ in range(len(texts))]
    pairs = index.candidates(*batches.hash_shingles(words, offsets, length))
    docs, starts = np.unique(pairs >> 32, return_index=True)
    for doc, items in zip(docs, np.split(pairs & 0xFFFFFFFF, starts[1:])):
        doc_shingles = _shingle_set(
            words[offsets[doc] : offsets[doc + 1]]
            .to_numpy(zero_copy_only=False)
            .tolist(),
            length,
        )
        for item in items.tolist():
            item_shingles = _shingle_set(index.words[item].as_py().split(" "), length)
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= index.config.min_containment:
                matches[doc].append((index.ids[item], index.copies[item], containment))
    return (matches,)


def _sign(config: ContainmentConfig, texts: pa.Array) -> list[tuple]:
    words, offsets = batches.split_words(texts)
    hashes, counts = batches.hash_shingles(words, offsets, config.shingle_words)
    multipliers = batches.permutation_multipliers(config.n_permutations)
    rows = []
    for item, item_hashes in enumerate(
        map(np.unique, np.split(hashes, batches.sizes_to_offsets(counts)[1:-1]))
    ):
        normalized = " ".join(words[offsets[item] : offsets[item + 1]].to_pylist())
        rows.append(
            (
                normalized,
                1 << (len(item_hashes) - 1).bit_length(),
                batches.min_hashes(item_hashes, multipliers).tobytes(),
            )
        )
    return list(zip(*rows))


def _build_benchmark_blocks(
    items: DataFrame, config: ContainmentConfig, *, merge_copies: bool
) -> list[DataFrame]:
    """Compute MinHash signatures on the executors and split the items into blocks that fit the size limit.

    With ``merge_copies``, items with identical words are deduplicated and searched for once, under their smallest id.
    """
    items = items.select(struct("item_id").alias("id"), "text")
    signatures = map_batches(
        items, "text", "words string, size bigint, signature binary", _sign, config
    )
    signatures = signatures.where("words != ''").drop("text").distinct()
    grouped = signatures.groupBy(
        "words", "size", "signature", *([] if merge_copies else ["id"])
    )
    signatures = checkpoint(
        grouped.agg(
            F.min("id")["item_id"].alias("item"), F.count("*").alias("copies")
        ).drop("id")
    )
    item_bytes = octet_length("words") + 2 * octet_length("signature")
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item", "words"), lit(n_blocks))
        block_sizes = signatures.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("weight")
        )
        max_block_size = block_sizes.agg(F.max("weight")).first()[0] or 0
        if max_block_size <= config.block_bytes:
            return [signatures.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_block_size / config.block_bytes)


def _with_block_matches(
    docs: DataFrame, block: DataFrame, config: ContainmentConfig, text: str
) -> tuple[DataFrame, str]:
    """Add an array column of each text's matches in one block. Return the DataFrame and the column name."""
    matches_col = unique_column_name(docs, "matches")
    id_type = block.schema["item"].dataType.simpleString()
    schema = f"{matches_col} array<struct<item: {id_type}, copies: bigint, containment: double>>"
    return (
        map_batches(
            docs, text, schema, _search, _BenchmarkIndex(block.toArrow(), config)
        ),
        matches_col,
    )


def _find_matches(
    docs: DataFrame,
    blocks: list[DataFrame],
    config: ContainmentConfig,
    key: str,
    text: str,
) -> DataFrame:
    """Return the ``row_identity`` and ``matches`` of rows with any match, once per block and distinct row."""
    rows = docs.select(*row_identity(key, text), col(text).alias("text"))
    per_block = (
        _with_block_matches(rows, block, config, "text")[0].where("size(matches) > 0")
        for block in blocks
    )
    return reduce(
        DataFrame.union,
        (df.drop("text").dropDuplicates(["key", "text_hash"]) for df in per_block),
    )


def _summarize_matches(matches: Column) -> Column:
    """Return a struct of the item count (including copies) and the ``best`` match, or null if there are no matches.

    Matches are ranked by negated containment, so the best one is the minimum.
    """
    n_items = aggregate(
        matches["copies"], lit(0).cast("bigint"), lambda total, copies: total + copies
    )
    ranked = transform(
        matches,
        lambda match: struct(
            (-match["containment"]).alias("order"), match.alias("match")
        ),
    )
    return when(
        F.size(matches) > 0,
        struct(n_items.alias("n_items"), array_min(ranked).alias("best")),
    )


def _with_match_summary(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig, key: str, text: str
) -> tuple[DataFrame, str]:
    """Add a ``_summarize_matches`` struct over the whole benchmark. Return the DataFrame and the column name."""
    blocks = _build_benchmark_blocks(items, config, merge_copies=True)
    if len(blocks) == 1:
        with_matches, matches_col = _with_block_matches(docs, blocks[0], config, text)
        return (
            with_matches.withColumn(matches_col, _summarize_matches(col(matches_col))),
            matches_col,
        )
    per_block = _find_matches(docs, blocks, config, key, text).withColumn(
        "found", _summarize_matches(col("matches"))
    )
    aggregates = F.sum("found.n_items").alias("n_items"), F.min("found.best").alias(
        "best"
    )
    return join_results(
        docs, per_block.groupBy("key", "text_hash").agg(*aggregates), key, text
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the distinct (key, ``item_id``, ``containment``) rows where a document contains a benchmark item.

    ``items`` has the columns item_id and text. Words are runs of letters and digits, and matching ignores case
    and punctuation. A text shorter than a shingle is treated as one shingle, so it only matches the same words.
    Null texts and texts without words match nothing. Documents are neither truncated nor shuffled.
    """
    matches = _find_matches(
        docs,
        _build_benchmark_blocks(items, config, merge_copies=False),
        config,
        key,
        text,
    )
    matches = matches.select("key", inline("matches"))
    return matches.select(
        col("key").alias(key), col("item").alias("item_id"), "containment"
    ).distinct()


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the best match.

    Matches are defined as in ``find_contamination``, and ties go to the smallest id. A clean document has 0 items,
    a null ``item_id`` and containment 0. Items with the same id and words count once. Duplicates under other ids
    are all counted, but are never joined to the documents.
    """
    with_summary, summary_col = _with_match_summary(docs, items, config, key, text)
    best_match = col(summary_col)["best"]["match"]
    columns = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": coalesce(col(summary_col)["n_items"], lit(0)),
        "item_id": best_match["item"],
        "containment": coalesce(best_match["containment"], lit(0.0)),
    }
    return with_summary.withColumns(columns).drop(summary_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, keeping all columns."""
    with_summary, summary_col = _with_match_summary(docs, items, config, key, text)
    return with_summary.where(col(summary_col).isNull()).drop(summary_col)
