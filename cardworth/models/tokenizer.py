"""Uncased WordPiece tokenizer that keeps game symbols and keywords as whole tokens."""

import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from cardworth.functions.text import normalize_for_tokenizer
from cardworth.sources.model_tables import (
    get_current_version,
    has_model_table,
    load_model_table,
)
from cardworth.tasks import apply_model

PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"

# Default maximum sequence length, including [CLS] and [SEP].
MAX_LENGTH = 128

# Longer words map to [UNK] instead of being split into subwords.
MAX_WORD_LENGTH = 100

# Game vocabulary to keep whole: mana and tap symbols, generic costs, and keyword abilities.
DOMAIN_TOKENS = (
    *("{w}", "{u}", "{b}", "{r}", "{g}", "{c}", "{x}", "{t}"),
    *("{1}", "{2}", "{3}", "{4}", "{5}", "{6}", "{7}", "{8}", "{9}", "{10}"),
    *(
        "prowess",
        "trample",
        "flying",
        "lifelink",
        "deathtouch",
        "vigilance",
        "hexproof",
        "indestructible",
    ),
    *(
        "haste",
        "first strike",
        "double strike",
        "flash",
        "menace",
        "reach",
        "scry",
        "mill",
        "exile",
    ),
)

# Unicode blocks of CJK ideographs. Each ideograph is treated as a separate word.
_IDEOGRAPH = re.compile(
    "[㐀-䶿一-鿿豈-﫿\U00020000-\U0002a6df\U0002a700-\U0002ceaf\U0002f800-\U0002fa1f]"
)


class Tokenizer:
    """WordPiece tokenizer. Spark normalises the text and Arrow splits it, so Python only sees a batch's distinct words.

    Models refer to a token by its vocabulary row index (see ``places``), since token ids may have gaps. Encoding,
    embedding, training and scoring all truncate to ``max_length``, which is saved with the model.
    """

    def __init__(
        self,
        tokens: Sequence[str],
        ids: Sequence[int],
        added: Sequence[str],
        max_length: int = MAX_LENGTH,
    ):
        if max_length < 3:
            raise ValueError(
                "max_length must leave room for a token between the two markers."
            )
        self.max_length = max_length
        self.tokens = list(tokens)
        self.ids = np.asarray(ids, np.int64)
        self.added = list(added)
        self.places = {token: index for index, token in enumerate(self.tokens)}
        added_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({added_pattern or '(?!)'})")

    @classmethod
    def of(cls, wordpieces: pa.Table, max_length: int = MAX_LENGTH) -> Self:
        """Build a tokenizer from a ``wordpieces`` table, preserving its row order."""
        added = wordpieces["token"].filter(wordpieces["added"])
        return cls(
            wordpieces["token"].to_pylist(),
            wordpieces["token_id"].to_numpy(),
            added.to_pylist(),
            max_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the vocabulary from a model folder without reading the token embeddings."""
        folder = get_current_version(spark, folder).folder
        wordpieces = load_model_table(
            spark, folder, "wordpieces", "token_id", "token", "added"
        )
        return cls.of(wordpieces.sort_by("token_id"), load_max_length(spark, folder))

    def with_max_length(self, max_length: int) -> Self:
        """Return a copy with a different maximum sequence length."""
        return Tokenizer(self.tokens, self.ids, self.added, max_length)

    def id_of(self, token: str) -> Column:
        """Return a token's id as a literal column."""
        return lit(int(self.ids[self.places[token]])).cast("bigint")

    def subwords(self, text: Column | str = "oracle_text") -> Column:
        """Tokenize text into a struct of ``tokens`` and ``token_ids``, without truncation, [CLS] or [SEP]."""
        return_type = "struct<tokens: array<string>, token_ids: array<bigint>>"
        return apply_model(
            self, Tokenizer._tokens_and_ids, return_type, normalize_for_tokenizer(text)
        )

    def token_ids(self, text: Column | str = "oracle_text") -> Column:
        """Tokenize text into an array of token ids, without truncation, [CLS] or [SEP]."""
        return apply_model(
            self, Tokenizer._ids, "array<bigint>", normalize_for_tokenizer(text)
        )

    def input_places(self, text: Column | str = "oracle_text") -> Column:
        """Return ``model_input`` as a column, to pre-tokenize text that is read many times."""
        return apply_model(
            self, Tokenizer.model_input, "array<int>", normalize_for_tokenizer(text)
        )

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize a batch of ``normalize_for_tokenizer`` output into lists of token indices."""
        # Mask spaces that may be inside an added token as newlines, which normalised text never contains.
        for word in {word for token in self.added for word in token.split(" ")[:-1]}:
            texts = pc.replace_substring(texts, f"{word} ", f"{word}\n")
        segments = pc.split_pattern(texts, " ")
        encoded_segments = segments.flatten().dictionary_encode()
        dictionary_tokens = [
            [
                index
                for word in self._words(segment.replace("\n", " "))
                for index in self._cut(word)
            ]
            for segment in encoded_segments.dictionary.to_pylist()
        ]
        segment_tokens = pa.array(dictionary_tokens, pa.list_(pa.int32())).take(
            encoded_segments.indices
        )
        return pa.ListArray.from_arrays(
            segment_tokens.offsets.take(segments.offsets), segment_tokens.values
        )

    def model_input(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text into at most ``max_length`` token indices, including [CLS] and [SEP]."""
        return self.framed(self.pieces(texts), self.max_length)

    def framed(self, token_indices: pa.ListArray, max_length: int) -> pa.ListArray:
        """Truncate each sequence to ``max_length - 2`` tokens and wrap it in [CLS] and [SEP]."""
        truncated = pc.list_slice(token_indices, 0, max_length - 2)
        offsets = truncated.offsets.to_numpy()
        special_tokens = np.tile([self.places[START], self.places[END]], len(truncated))
        flat_indices = np.insert(
            truncated.values.to_numpy(), np.repeat(offsets, 2)[1:-1], special_tokens
        )
        return pa.ListArray.from_arrays(
            offsets + 2 * np.arange(len(offsets), dtype=np.int32), flat_indices
        )

    def _words(self, segment: str) -> Iterator[str]:
        """Pre-tokenize a segment: split out added tokens, even inside words, then punctuation and ideographs."""
        for i, part in enumerate(self._added_token.split(segment)):
            if i % 2 or (part.isascii() and part.isalnum()):
                yield part
            else:
                yield from "".join(
                    f" {char} " if _is_standalone_char(char) else char for char in part
                ).split(" ")

    def _cut(self, word: str) -> list[int]:
        """Split a word into subword indices by greedy longest-match-first, falling back to [UNK]."""
        token_indices, remaining, prefix = [], word, ""
        while remaining and len(word) <= MAX_WORD_LENGTH:
            match_length = next(
                (
                    n
                    for n in range(len(remaining), 0, -1)
                    if prefix + remaining[:n] in self.places
                ),
                0,
            )
            if not match_length:
                break
            token_indices.append(self.places[prefix + remaining[:match_length]])
            remaining, prefix = remaining[match_length:], "##"
        return [self.places[UNKNOWN]] if remaining else token_indices

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        return _lookup_by_index(self.pieces(texts), self.ids)

    def _tokens_and_ids(self, texts: pa.Array) -> pa.StructArray:
        token_indices = self.pieces(texts)
        return pa.StructArray.from_arrays(
            [
                _lookup_by_index(token_indices, self.tokens),
                _lookup_by_index(token_indices, self.ids),
            ],
            ["tokens", "token_ids"],
        )


def load_max_length(spark: SparkSession, folder: str) -> int:
    """Return a saved model's maximum sequence length, or the default for pretrained tables that do not set one."""
    if not has_model_table(spark, folder, "tokenizer_settings"):
        return MAX_LENGTH
    return load_model_table(spark, folder, "tokenizer_settings")["max_length"][
        0
    ].as_py()


def _is_standalone_char(char: str) -> bool:
    return (
        char in string.punctuation
        or unicodedata.category(char)[0] == "P"
        or bool(_IDEOGRAPH.match(char))
    )


def _lookup_by_index(indices: pa.ListArray, values: Sequence) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        indices.offsets, pa.array(values).take(indices.values)
    )
