"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node stores the code
point count and token count of its subtree. Pre-tokens are encoded independently, so an edit locates the affected
leaves through the code point sums, re-encodes only those leaves, and updates their ancestors.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from cardworth.llm.batches import whole
from cardworth.llm.frames import map_batches, unique_column_name
from cardworth.llm.vocabulary import SPLIT_PATTERN, Ranks
from cardworth.runtime import checkpoint

LEAF_CHARS = 128
EDITS = "array<struct<start: bigint, length: bigint, replacement: string>>"

# Pre-token boundaries that depend only on the two adjacent characters: the start of a whitespace run, and
# Western or East Asian punctuation following a letter or digit.
_SURE_BOUNDARY = re.compile(
    r"(?<=\S)[^\S\x1c-\x1f]|(?<=[^\W_])[!-/:-@\[-`{-~‐-‧、。！-／]"
)

# The encoder's regex engine uses stack space for each character of a whitespace run and overflows at a million.
# Long leaves are therefore split where whitespace pre-tokens end, and trailing runs are matched without backtracking.
_LONG_LEAF_CHARS = 10_000
_END_OF_RUN = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"\s++$|\s+(?!\S)")


class LeafCounter:
    """Splits text into leaves and counts their tokens."""

    def __init__(self, ranks: Ranks, leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.leaf_chars = leaf_chars

    def leaves(self, text: str, min_chars: int = 0) -> list[tuple[int, int]]:
        """Return (code points, tokens) per leaf. A leaf ends at the first safe boundary past the leaf size."""
        leaf_counts, start = [], 0
        while start < len(text):
            boundary = _SURE_BOUNDARY.search(
                text, start + max(self.leaf_chars, min_chars, 1)
            )
            end = boundary.start() if boundary else len(text)
            leaf_counts.append((end - start, self._count(text[start:end])))
            start = end
        return leaf_counts

    def _count(self, leaf: str) -> int:
        if len(leaf) <= _LONG_LEAF_CHARS:
            return len(self.encoding.encode_ordinary(leaf))
        return sum(
            len(self.encoding.encode_ordinary(part)) for part in _END_OF_RUN.split(leaf)
        )


class TokenTree:
    """Segment tree of code point and token sums in heap layout: the root is node 1, the leaves are the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "TokenTree":
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))),
        )
        for node in range(capacity - 1, 0, -1):
            chars[node], tokens[node] = (
                chars[2 * node] + chars[2 * node + 1],
                tokens[2 * node] + tokens[2 * node + 1],
            )
        return cls(chars, tokens)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        """Serialize both sums of every node as little-endian 32-bit integers."""
        return np.array([self.chars, self.tokens], "<i4").tobytes()

    def edit(
        self, text: str, start: int, end: int, replacement: str, counter: LeafCounter
    ) -> int:
        """Update the tree for a replacement of ``text[start:end]`` and return the number of re-encoded code points."""
        # Extend by one character on each side, so the two characters defining each region boundary are unchanged.
        first_leaf, first_offset = self._leaf_at(max(start - 1, 0))
        last_leaf, last_offset = self._leaf_at(min(end, len(text) - 1))
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + self.chars[last_leaf]]
        )
        n_slots = last_leaf - first_leaf + 1
        leaves = counter.leaves(
            region, min(-(-len(region) // n_slots), 2 * counter.leaf_chars)
        )
        if len(leaves) <= n_slots:
            for node, leaf in enumerate(
                leaves + [(0, 0)] * (n_slots - len(leaves)), first_leaf
            ):
                self._set(node, *leaf)
        else:
            # The new leaves do not fit in the available slots: rebuild the tree without re-encoding other leaves.
            nodes = list(zip(self.chars, self.tokens))
            capacity = len(self.chars) // 2
            rebuilt = self.over(
                [
                    leaf
                    for leaf in nodes[capacity:first_leaf]
                    + leaves
                    + nodes[last_leaf + 1 :]
                    if leaf[0]
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. Empty text maps to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def count_tokens(
    docs: DataFrame, ranks: Ranks, text: str = "text", leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree``. Store the tree alongside the text for use by ``apply_edits``.

    Null or empty text has 0 tokens. Texts are never truncated, and no shuffle is required.
    """
    return map_batches(
        docs,
        text,
        "n_tokens bigint, token_tree binary",
        _count,
        (ranks, leaf_chars),
        start=_open_counter,
    )


def apply_edits(
    counted_df: DataFrame,
    ranks: Ranks,
    edits_col: str = "edits",
    text: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply a column of ``EDITS`` to the text, update ``n_tokens`` and ``token_tree``, and add ``chars_encoded``.

    Edits are applied sequentially, each to the result of the previous one. An edit replaces ``length`` code points
    from the zero-based offset ``start``; both are clamped to the text bounds. A null edit or null start is a no-op,
    and a null length or replacement is treated as empty. Null text stays null until something is inserted.
    A row is recounted from scratch if its tree is null or does not match the text length.
    """
    inputs = struct(
        col(text).alias("text"), "token_tree", col(edits_col).cast(EDITS).alias("edits")
    )
    schema = (
        f"`{text}` string, n_tokens bigint, token_tree binary, chars_encoded bigint"
    )
    return map_batches(
        counted_df,
        inputs,
        schema,
        _edit,
        (ranks, leaf_chars),
        start=_open_counter,
        split=whole,
    )


def replay_edit_log(
    counted_df: DataFrame,
    edit_log_df: DataFrame,
    ranks: Ranks,
    *,
    key: str = "doc_id",
    text: str = "text",
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Apply an edit log (key, ``edit_no``, ``start``, ``length``, ``replacement``) to documents with token counts.

    ``edit_no`` is zero-based within each document; duplicates are resolved by keeping the maximum edit. Each pass
    applies up to ``edits_per_pass`` edits per document, and only documents with pending edits enter the next pass.
    Edits with a null or unmatched key, or a null ``edit_no``, are ignored.
    """
    max_edit = F.max(struct("start", "length", "replacement")).alias("edit")
    deduped_df = (
        edit_log_df.dropna(subset=[key, "edit_no"])
        .groupBy(col(key).alias("key"), "edit_no")
        .agg(max_edit)
    )
    sorted_edits = sort_array(collect_list(struct("edit_no", "edit")))["edit"].alias(
        "edits"
    )
    pending_df = checkpoint(
        deduped_df.groupBy(
            "key", floor(col("edit_no") / edits_per_pass).alias("pass")
        ).agg(sorted_edits)
    )
    edits_col = unique_column_name(counted_df, "edits")
    has_more_col = unique_column_name(counted_df, "more")
    finished_dfs = []
    while (current_pass := pending_df.agg(F.min("pass")).first()[0]) is not None:
        current_edits = first(
            when(col("pass") == current_pass, col("edits")), ignorenulls=True
        )
        pass_df = (
            pending_df.groupBy("key")
            .agg(current_edits, F.max("pass") > current_pass)
            .toDF(key, edits_col, has_more_col)
        )
        edited_df = apply_edits(
            counted_df.join(pass_df, key, "left"), ranks, edits_col, text
        ).drop(edits_col, "chars_encoded")
        pending_df = pending_df.where(col("pass") > current_pass)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, finished_dfs, edited_df.drop(has_more_col))
        edited_df = checkpoint(edited_df)
        finished_dfs.append(
            edited_df.where(~coalesce(has_more_col, lit(False))).drop(has_more_col)
        )
        counted_df = edited_df.where(col(has_more_col)).drop(has_more_col)
    return counted_df


@contextmanager
def _open_counter(settings: tuple[Ranks, int]) -> Iterator[LeafCounter]:
    yield LeafCounter(*settings)


def _count(counter: LeafCounter, texts: pa.Array) -> tuple[list[int], list[bytes]]:
    trees = [TokenTree.over(counter.leaves(text)) for text in texts.to_pylist()]
    return [tree.tokens[1] for tree in trees], [tree.to_bytes() for tree in trees]


def _edit(counter: LeafCounter, rows: pa.StructArray) -> list[tuple]:
    results = []
    for row in rows.to_pylist():
        text, chars_encoded = row["text"] or "", 0
        tree = TokenTree.from_bytes(row["token_tree"]) if row["token_tree"] else None
        if tree is None or tree.chars[1] != len(text):
            tree = TokenTree.over(counter.leaves(text))
            chars_encoded = len(text)
        for edit in row["edits"] or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                replacement = edit["replacement"] or ""
                end = min(start + max(edit["length"] or 0, 0), len(text))
                chars_encoded += tree.edit(text, start, end, replacement, counter)
                text = text[:start] + replacement + text[end:]
        results.append(
            (
                text if text or row["text"] is not None else None,
                tree.tokens[1],
                tree.to_bytes(),
                chars_encoded,
            )
        )
    return list(zip(*results))
