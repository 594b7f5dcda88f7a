"""Byte-level BPE implemented in SQL and run by an in-process DuckDB within each Spark partition.

Each word is represented as rows of (word, position, token, next token). To encode, a recursive query joins
these rows to the merge table and merges each word's leftmost lowest-ranked pair until no mergeable pair
remains. To decode, an ordered aggregation converts token ids back to bytes. Each partition caches its results
to avoid re-encoding repeated words, and no shuffle is required.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from cardworth.llm import batches
from cardworth.llm.frames import map_batches
from cardworth.llm.vocabulary import Ranks, pre_tokenizer

# These limits bound per-task memory and do not affect the results.
_MAX_CACHE_BYTES = 32 * 2**20
_ROWS_PER_QUERY = 100_000

# Applying one merge per iteration is quadratic in word length. Words above this size are split at positions that
# no token can span, and parts that still exceed it use ``MERGE_LOWEST_RANK_SQL``.
LONG_WORD_BYTES = 256

MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, pos, token, following, done) AS (
    SELECT word, pos, token, following, false FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min((rank::BIGINT << 32) + pos) AS rank_and_pos
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        ), chosen AS (
            SELECT word, (rank_and_pos >> 32)::INTEGER AS merged, (rank_and_pos & 4294967295)::INTEGER AS site
            FROM best
        )
        SELECT word,
               CASE WHEN pos > site THEN pos - 1 ELSE pos END,
               CASE WHEN pos = site + 1 THEN merged ELSE token END,
               CASE WHEN pos = site - 1 THEN merged ELSE following END,
               site IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT done AND pos IS DISTINCT FROM site
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

# Each iteration merges all of a word's lowest-ranked pairs, resolving overlaps left to right. In a BPE-trained
# vocabulary a merge only creates higher-ranked pairs, so the query above would merge the same pairs one at a time.
MERGE_LOWEST_RANK_SQL = """
WITH RECURSIVE state(word, pos, token, following, done) AS (
    SELECT word, pos, token, following, false FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, pos, rank FROM state JOIN merges USING (token, following)
        ), best AS MATERIALIZED (
            SELECT word, min(rank) AS rank FROM pairs GROUP BY word
        ), runs AS (
            SELECT word, pos, pos - row_number() OVER (PARTITION BY word ORDER BY pos) AS run
            FROM pairs JOIN best USING (word, rank)
        ), sites AS MATERIALIZED (
            SELECT word, unnest(range(min(pos), max(pos) + 1, 2))::INTEGER AS site FROM runs GROUP BY word, run
        ), contracted AS (
            SELECT state.word, pos, if(tail.site IS NULL, token, rank) AS token,
                   if(ahead.site IS NULL, following, rank) AS following, rank IS NULL AS done
            FROM state
            LEFT JOIN best ON best.word = state.word
            LEFT JOIN sites AS tail ON tail.word = state.word AND tail.site + 1 = pos
            LEFT JOIN sites AS ahead ON ahead.word = state.word AND ahead.site - 1 = pos
            ANTI JOIN sites AS head ON head.word = state.word AND head.site = pos
            WHERE NOT state.done
        )
        SELECT word, (row_number() OVER (PARTITION BY word ORDER BY pos))::INTEGER, token, following, done
        FROM contracted
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded, count(*) AS n_known
FROM tokens JOIN vocabulary USING (token)
GROUP BY doc
"""


@dataclass(frozen=True)
class _Tables:
    """Lookup tables for a vocabulary: every token pair that merges into a token, and the bytes of every token.

    ``joinable[a, b]`` is true if any token contains byte a immediately followed by byte b.
    """

    merges: pa.Table
    vocabulary: pa.Table
    byte_ids: np.ndarray
    joinable: np.ndarray
    pattern: regex.Pattern

    @classmethod
    def of(cls, ranks: Ranks) -> "_Tables":
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        joinable = np.zeros((256, 256), bool)
        for byte_pair in {pair for token in ranks for pair in pairwise(token)}:
            joinable[byte_pair] = True
        return cls(
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "following", "rank"],
            ),
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "hex": [token.hex() for token in ranks],
                }
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            joinable,
            pre_tokenizer(),
        )


class _Codec:
    """Per-partition encoder and decoder with a DuckDB connection and a cache of token ids by text segment."""

    def __init__(self, tables: _Tables):
        self.byte_ids = tables.byte_ids
        self.joinable = tables.joinable
        self.pattern = tables.pattern
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(tables.merges).create("merges")
        self.database.from_arrow(tables.vocabulary).create("vocabulary")
        self._forget()

    def close(self) -> None:
        self.database.close()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if self.known.nbytes + self.known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        segments, text_offsets = _split_segments(texts)
        # Dictionary encoding orders values by first occurrence, so cached segments keep their indices.
        encoded = pa.concat_arrays([self.known, segments]).dictionary_encode()
        indices = encoded.indices[len(self.known) :]
        new_segments = encoded.dictionary[len(self.known) :]
        new_ids = map(
            self._encode_stretches, batches.pieces(new_segments, _ROWS_PER_QUERY)
        )
        self.known, self.known_ids = encoded.dictionary, pa.concat_arrays(
            [self.known_ids, *new_ids]
        )
        return _concat_lists(self.known_ids.take(indices), text_offsets)

    def _encode_stretches(self, segments: pa.Array) -> pa.LargeListArray:
        texts = segments.view(pa.large_string()).to_numpy(zero_copy_only=False)
        words = pa.array(
            list(map(self.pattern.findall, texts)), pa.large_list(pa.large_string())
        )
        data, word_offsets = batches.to_byte_buffer(words.values)
        offsets = self._cut_long_words(data, word_offsets)
        lengths = np.diff(offsets)
        tokens = self.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_idx, pos = (
            column.astype(np.int32) for column in batches.group_indices(lengths)
        )
        symbols = pa.table(
            {"word": word_idx, "pos": pos, "token": tokens, "following": next_tokens}
        )
        is_long = (lengths > LONG_WORD_BYTES)[word_idx]
        merged = self._query(
            MERGE_LEFTMOST_PAIR_SQL, "symbols", symbols.filter(~is_long)
        )
        if is_long.any():
            long_words = self._query(
                MERGE_LOWEST_RANK_SQL, "symbols", symbols.filter(is_long)
            )
            merged = pa.concat_tables([merged, long_words]).sort_by("word")
        first_word_idx = np.searchsorted(
            offsets, word_offsets[words.offsets.to_numpy()]
        )
        segment_offsets = batches.sizes_to_offsets(
            np.bincount(merged["word"].to_numpy())
        )[first_word_idx]
        return pa.LargeListArray.from_arrays(
            segment_offsets, merged["token"].combine_chunks()
        )

    def _cut_long_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets plus the positions within long words that no merge can cross."""
        lengths = np.diff(offsets)
        candidates = np.flatnonzero(np.repeat(lengths > LONG_WORD_BYTES, lengths))
        return np.union1d(
            offsets, candidates[~self.joinable[data[candidates - 1], data[candidates]]]
        )

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an out-of-vocabulary id."""
        lengths = ids.value_lengths().to_numpy()
        flat_ids = ids.flatten()
        doc_idx, pos = (
            column.astype(np.int32) for column in batches.group_indices(lengths)
        )
        tokens = pa.table({"doc": doc_idx, "pos": pos, "token": flat_ids})
        parts = [[] for _ in lengths]
        n_unknown = lengths.copy()
        for start in range(0, len(flat_ids), _ROWS_PER_QUERY):
            for row in self._query(
                DECODE_TOKENS_SQL, "tokens", tokens.slice(start, _ROWS_PER_QUERY)
            ).to_pylist():
                parts[row["doc"]].append(row["decoded"])
                n_unknown[row["doc"]] -= row["n_known"]
        return pa.array(list(map(b"".join, parts)), pa.binary(), mask=n_unknown > 0)

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return pa.table(self.database.register(view_name, table).sql(sql))


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII_LETTER_MASK = _byte_mask(bytes([*range(65, 91), *range(97, 123)]))
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_SPACE_LEAD_BYTE_MASK = _byte_mask(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-tokenizer boundaries, so the regex only has to run on distinct segments.

    Splits occur before a word's leading space, and between an ASCII letter and a following ASCII non-letter.
    """
    data, offsets = batches.to_byte_buffer(texts)
    is_letter = _ASCII_LETTER_MASK[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & ~_SPACE_LEAD_BYTE_MASK[data[1:]] & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    starts = np.flatnonzero(is_boundary)
    return batches.from_byte_buffer(data, starts), np.searchsorted(starts, offsets)


def _concat_lists(
    lists: pa.LargeListArray, group_offsets: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def encode(
    df: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    *,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize a text column, adding ``token_ids`` and ``n_tokens``. Special tokens are treated as ordinary text.

    Ids are returned as an array or, if ``packed``, as little-endian unsigned 32-bit integers in one binary value.
    ``decode_again`` also adds the ``decoded`` column of ``decode``, avoiding a second round trip to Python.
    Null or empty text produces no tokens. Texts and words are never truncated.
    """

    def encode_texts(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [
            _pack_ids(ids) if packed else ids,
            ids.value_lengths(),
            *([codec.decode(ids)] if decode_again else []),
        ]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint{', decoded binary' * decode_again}"
    split_fn = partial(batches.pieces, max_bytes=2 * batches.CHUNK_BYTES)
    return map_batches(
        df,
        text_col,
        schema,
        encode_texts,
        _Tables.of(ranks),
        start=_open_codec,
        split=split_fn,
    )


def decode(df: DataFrame, ranks: Ranks, ids_col: str = "token_ids") -> DataFrame:
    """Decode a column of packed or unpacked token ids to bytes, adding ``decoded``.

    A null input decodes to empty bytes. The result is null if any individual id is null, unknown or truncated.
    """
    packed = isinstance(df.schema[ids_col].dataType, BinaryType)

    def decode_ids(codec: _Codec, lists: pa.LargeListArray) -> list[pa.Array]:
        return [codec.decode(lists)]

    split_fn = _unpack_ids if packed else _fill_null_lists
    return map_batches(
        df,
        ids_col,
        "decoded binary",
        decode_ids,
        _Tables.of(ranks),
        start=_open_codec,
        split=split_fn,
    )


def _open_codec(tables: _Tables) -> closing:
    return closing(_Codec(tables))


def _pack_ids(ids: pa.LargeListArray) -> pa.Array:
    return batches.from_byte_buffer(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * ids.offsets.to_numpy()
    )


def _unpack_ids(values: pa.Array) -> Iterator[pa.LargeListArray]:
    is_aligned = pc.equal(pc.bit_wise_and(pc.binary_length(values), 3), 0)
    data, offsets = batches.to_byte_buffer(
        pc.fill_null(pc.if_else(is_aligned, values, b"\xff" * 4), b"")
    )
    yield pa.LargeListArray.from_arrays(offsets // 4, data.view("<i4"))


def _fill_null_lists(lists: pa.Array) -> Iterator[pa.LargeListArray]:
    lengths = pc.fill_null(lists.value_lengths(), 0).to_numpy()
    yield pa.LargeListArray.from_arrays(
        batches.sizes_to_offsets(lengths), lists.flatten().cast(pa.int64())
    )
