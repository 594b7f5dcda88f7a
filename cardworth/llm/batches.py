"""Utilities for processing Arrow text batches as NumPy arrays in size-bounded chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are a few dozen times larger than the input text.
CHUNK_BYTES = 2**20

_SPACE = ord(" ")
_WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pieces(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts that start in the same ``max_bytes`` window. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    starts = to_byte_buffer(texts)[1][:-1]
    boundaries = [*np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def whole(batch: pa.Array) -> list[pa.Array]:
    """Return the batch as a single chunk."""
    return [batch]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The input must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def replace_separators(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace every character other than a letter, mark or digit with a space."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )
    return from_byte_buffer(_WORD_BYTE_TABLE[data], offsets).view(pa.large_string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words (runs of letters, marks and digits) and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(replace_separators(texts))
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_shingles(
    words: pa.Array, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of every word shingle and the shingle count per text.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    hashes = hash_words(words)
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    # Zero-pad each text so that no shingle spans two texts.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes = (
            window_hashes + padded[i : i + len(window_hashes)]
        ) * _HASH_MULTIPLIER
    shifts = np.repeat(
        sizes_to_offsets(n_words + shingle_size)[:-1] - sizes_to_offsets(counts)[:-1],
        counts,
    )
    return (window_hashes[shifts + np.arange(len(shifts))] >> np.uint64(32)).astype(
        np.uint32
    ), counts


def permutation_multipliers(n_permutations: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit hash space."""
    return np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_permutations)],
        np.uint32,
    )


def min_hashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum hash under each permutation."""
    return (multipliers[:, None] * hashes).min(axis=1, initial=2**32 - 1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]
