"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardworth.llm.frames import let, with_struct_fields

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio as its numerator and its denominator. Lines count only if they hold a word.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """A text fails if the count or ratio ``measure`` is below ``minimum`` or above ``maximum``; equal passes."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


BASE_THRESHOLDS = (
    Threshold("n_words", minimum=20),
    Threshold("repeat_word_ratio", maximum=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", 3, 12),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.02),
    Threshold("stutter_ratio", maximum=0.3),
    Threshold("dup_line_ratio", maximum=0.5),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
)

# The commonest function words of English, German, French and Spanish, a line for each.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les ou par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"\A\s*[-*•‣◦▪]"


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Iterable[Threshold] = THRESHOLDS,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    window_words: int = 8,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNTS``, the ratios that the thresholds name, the ``failed`` measures, and ``kept``.

    Words are separated by ASCII white space, and ``word_chars`` counts their code points. A duplicate line equals
    an earlier one, and a stutter the word before it. A repeat word lies in a window of ``window_words`` words that
    the text holds twice or more. A null text counts as empty, and a ratio over nothing is 0. The work is n log n
    in the length of a text, and nothing is shuffled. Thresholds may also be plain rows of a collected table.
    """
    thresholds = [Threshold(*row) for row in thresholds]
    if unknown := {row.measure for row in thresholds} - {*COUNT_COLUMNS, *RATIOS}:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    ratios = [name for name in RATIOS if any(row.measure == name for row in thresholds)]
    needed = dict.fromkeys(
        [*COUNT_COLUMNS, *(count for name in ratios for count in RATIOS[name])]
    )
    content = coalesce(col(text), lit(""))

    def count(parts: Column) -> Column:
        counts = _count_expressions(
            content, parts["words"], parts["lines"], stop_words, window_words
        )
        return struct(*(counts[name].cast("bigint").alias(name) for name in needed))

    def decide(counts: Column) -> Column:
        measures = {name: counts[name] for name in COUNT_COLUMNS}
        measures |= {
            name: counts[RATIOS[name][0]] / greatest(counts[RATIOS[name][1]], lit(1))
            for name in ratios
        }
        breaches = [
            when(_violates_threshold(measures[row.measure], row), row.measure)
            for row in thresholds
        ]
        failed = array_compact(array(*breaches).cast("array<string>"))
        results = measures | {"failed": failed, "kept": size(failed) == 0}
        return struct(*(value.alias(name) for name, value in results.items()))

    words = regexp_extract_all(content, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(content, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    verdict = let(
        let(struct(words.alias("words"), lines.alias("lines")), count), decide
    )
    # Unwrapping a one-element array keeps a later filter on ``kept`` from computing the verdict a second time.
    return with_struct_fields(
        docs, explode_outer(array(verdict)), [*COUNT_COLUMNS, *ratios, "failed", "kept"]
    )


def _violates_threshold(value: Column, threshold: Threshold) -> Column:
    return (value < lit(threshold.minimum)) | (value > lit(threshold.maximum))


def _count_expressions(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str], window: int
) -> dict[str, Column]:
    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )

    def trails_off(line: Column) -> Column:
        return let(
            rtrim(line, lit(" \t\r")),
            lambda bare: bare.endswith("...") | bare.endswith("…"),
        )

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": _count_repeated_words(words, window),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, trails_off)),
    }


def _count_repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a window that occurs twice or more.

    Most texts have no two windows with the same hash, which settles it. The others sort the windows themselves.
    """
    starts = sequence(lit(1), size(words) - window + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, window)))

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, window)).alias("words"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(ordered, i - 1)["words"], get(ordered, i + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        new_words = transform(
            found, lambda start, i: least(start - get(found, i - 1), lit(window))
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    return (
        when(size(words) <= window, 0)
        .when(size(array_distinct(hashes)) == size(words) - window + 1, 0)
        .otherwise(
            let(let(sort_array(transform(starts, spelled)), repeated_starts), covered)
        )
    )
