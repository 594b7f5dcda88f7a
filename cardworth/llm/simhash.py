"""Near-duplicate document detection using SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The algorithm indexes fingerprints
by (position, byte), counts the matching bytes for each pair, keeps pairs with at least 8 - d as candidates, and
verifies their distance.

With a single index, each posting list would hold 1/256 of all fingerprints. The index is therefore sharded by the
bytes at a few positions, using several layouts chosen so that every close pair shares a shard in at least one.
Each shard indexes the remaining positions, so unrelated fingerprints rarely collide. Any posting lists that are
still long come from large clusters of near-duplicates. These are never expanded into pairs; their members are
linked by an exact, linear-time method instead.
"""

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from cardworth.llm.components import connected_components
from cardworth.llm.frames import join_results, map_batches, row_identity
from cardworth.llm.skew import salted_join
from cardworth.runtime import checkpoint

_SHINGLES_PER_CHUNK = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash deduplication settings.

    Fingerprints are built from shingles of ``shingle_words`` words and match if they differ in at most
    ``max_distance`` bits. ``max_list_size`` is the longest posting list that is expanded into pairs; it affects
    performance but not results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_list_size: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "Shingles need at least one word, and the distance must be from 0 to 4 bits."
            )


def add_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text: str = "text"
) -> DataFrame:
    """Add a 64-bit ``fingerprint``, with each bit set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted.
    Text shorter than a shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return map_batches(docs, text, "fingerprint bigint", _fingerprints, config)


def _fingerprints(config: SimHashConfig, texts: pa.Array) -> tuple[np.ndarray]:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, content in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[i:] for i in range(min(config.shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), "<u8"
        )
        shingle_counts[row] = len(hashes)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8),
                bitorder="little",
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts, bitorder="little").view("<i8"),
    )


def build_similarity_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all close pairs. Input ``fingerprint`` values must be distinct."""
    # Fingerprints in a posting list are distinct and share several bytes, which bounds the window partition size.
    window = Window.partitionBy("layout", "position", "bytes")
    postings = _build_postings(fingerprints, config.max_distance)
    collisions = checkpoint(
        postings.withColumn("length", count("*").over(window)).where("length > 1")
    )
    is_short = col("length") <= config.max_list_size
    long_list_members = collisions.where(~is_short).select("fingerprint").distinct()
    return _find_close_pairs(collisions.where(is_short), config.max_distance).union(
        _link_via_midpoints(long_list_members, config.max_distance)
    )


def _index_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return equal-sized sets of byte positions such that any ``max_distance`` differing bytes miss at least one."""
    blocks = (
        [(i, i + 1) for i in range(0, 8, 2)]
        if max_distance <= 2
        else [(i,) for i in range(8)]
    )
    blocks_per_layout = 2 if max_distance <= 2 else 7 - max_distance
    return [
        sum(layout, ())
        for layout in combinations(
            blocks[: blocks_per_layout + max_distance], blocks_per_layout
        )
    ]


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint, layout and indexed position; ``bytes`` holds the shard key and indexed byte."""
    entries = [
        struct(
            lit(layout_id).cast("tinyint").alias("layout"),
            lit(position).cast("tinyint").alias("position"),
            col("fingerprint")
            .bitwiseAND(
                _to_signed_int64(sum(0xFF << 8 * i for i in (*layout, position)))
            )
            .alias("bytes"),
        )
        for layout_id, layout in enumerate(_index_layouts(max_distance))
        for position in range(8)
        if position not in layout
    ]
    return fingerprints.select("fingerprint", inline(array(*entries)))


def _find_close_pairs(postings: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate pairs with at least ``8 - max_distance`` matching bytes, then verify their Hamming distance."""
    members = sort_array(collect_list("fingerprint")).alias("members")
    posting_lists = postings.groupBy("layout", "position", "bytes").agg(members)
    exploded = posting_lists.select(
        "layout", "members", posexplode("members").alias("place", "b")
    )
    pairs = exploded.select(
        "layout", "b", explode(F.slice("members", 1, col("place"))).alias("a")
    )
    shared_bytes = count("*") + len(_index_layouts(max_distance)[0])
    match_counts = pairs.groupBy("layout", "a", "b").agg(
        shared_bytes.alias("shared_bytes")
    )
    candidates = match_counts.where(col("shared_bytes") >= 8 - max_distance)
    return candidates.where(
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    ).select("a", "b")


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect close fingerprints without enumerating all pairs.

    Any two close fingerprints have a midpoint within ``max_distance / 2`` bits of both, rounded down for one (the
    inner radius) and up for the other (the outer radius). Every fingerprint within the outer radius of a midpoint
    is linked to the smallest fingerprint within its inner radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for n in range(outer_radius + 1)
        for bits in combinations(range(64), n)
    ]
    exploded = fingerprints.select(
        "fingerprint", explode(lit(np.array(flip_masks, np.int64))).alias("flip")
    )
    representative = F.min(when(bit_count("flip") <= inner_radius, col("fingerprint")))
    representative = representative.over(
        Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    )
    return exploded.select(
        representative.alias("a"), col("fingerprint").alias("b")
    ).where("a != b")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_duplicate_groups(
    docs: DataFrame, config: SimHashConfig, key: str, text: str
) -> DataFrame:
    """Return each row's identity and fingerprint, with the identity of its group's canonical row in ``first``."""
    rows = docs.select(*row_identity(key, text), col(text).alias("text"))
    fingerprints = checkpoint(add_fingerprints(rows, config).drop("text"))
    canonical = F.min(struct(isnull("key"), "key", "text_hash")).alias("first")
    size = count("*").alias("size")
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(canonical, size)
    )
    components = connected_components(
        build_similarity_edges(distinct_fingerprints, config)
    ).toDF("fingerprint", "component")
    component_members = components.join(
        distinct_fingerprints.hint("merge"), "fingerprint"
    )
    canonical_by_component = checkpoint(
        component_members.groupBy("component").agg(
            F.min("first").alias("first_linked"), size
        )
    )
    reassigned = salted_join(
        components, canonical_by_component, ["component"], "fingerprint"
    ).hint("merge")
    canonical = coalesce("first_linked", "first").alias("first")
    assignments = checkpoint(
        distinct_fingerprints.join(reassigned, "fingerprint", "left").select(
            "fingerprint", "size", canonical
        )
    )
    return salted_join(fingerprints, assignments, ["fingerprint"], "key")


def find_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Exact duplicates are never expanded into pairs. Null and empty texts share fingerprint 0 and are matched like
    any other text. Rows with a null key are also matched, but ``component_id`` is null only if every key in the
    component is null.
    """
    groups = _assign_duplicate_groups(docs, config, key, text)
    return groups.select(
        col("key").alias(key), "fingerprint", col("first.key").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep only the row with the smallest key (nulls last) in each near-duplicate group, preserving all columns.

    Rows with the same key and text are deduplicated to a single row.
    """
    groups = _assign_duplicate_groups(docs, config, key, text)
    is_canonical = expr("key <=> first.key and text_hash = first.text_hash").alias(
        "stays"
    )
    duplicates = checkpoint(
        groups.groupBy("key", "text_hash", is_canonical)
        .count()
        .where("not stays or count > 1")
        .drop("count")
    )
    joined, result_col = join_results(docs, duplicates, key, text)
    deduplicated = joined.where(col(result_col).isNull())
    if duplicates.where("stays").count():
        deduplicated = deduplicated.union(
            joined.where(col(result_col)["stays"]).dropDuplicates([result_col])
        )
    return deduplicated.drop(result_col)
