"""Byte-level BPE vocabularies, loaded from rank files."""

import base64
import os
import sys
from functools import cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

from cardworth.sources import files

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
MAX_FILE_BYTES = 32 * 2**20

# Splits text into pre-tokens. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def load_ranks(spark: SparkSession, path: str | None = None) -> Ranks:
    """Load each token's merge rank, which is also its id, from a file of ``<base64 bytes> <rank>`` lines.

    Defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. A path without a scheme is local to the machine
    that submits the job; the ranks are broadcast to executors.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    path = path if ":/" in path else f"file://{os.path.abspath(path)}"
    files.require_exists(spark, path, "vocabulary")
    if files.get_total_bytes(spark, path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast: over {MAX_FILE_BYTES:,} bytes."
        )
    fields = files.read_bytes(spark, path).split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token."
        )
    return ranks


@cache
def pre_tokenizer() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` so that it splits exactly where tiktoken does.

    The ``regex`` module may use a newer Unicode version. tiktoken treats letters and digits it does not recognize
    as symbols, so they are excluded from their character classes here as well.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = SPLIT_PATTERN
    for category, ascii_range in ((r"\p{L}", "a-zA-Z"), (r"\p{N}", "0-9")):
        category_chars = "".join(regex.findall(f"{category}+", all_chars))
        probe = tiktoken.Encoding(
            category, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        unsupported = np.setdiff1d(
            _code_points(category_chars),
            _code_points(probe.decode(probe.encode_ordinary(category_chars))),
        )
        if len(unsupported):
            runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
            excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            # Put the ASCII range first as a fast path, so most characters skip the excluded-range checks.
            pattern = pattern.replace(
                category, f"[{ascii_range}[{category}--[{excluded_ranges}]]]"
            )
    return regex.compile(pattern, regex.VERSION1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
