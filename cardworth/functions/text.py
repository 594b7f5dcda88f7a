"""Normalisation and word tokenization of card rules text."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

_WHITE_SPACE = r"\p{IsWhite_Space}"
_WORD_CHARACTER = r"\p{javaLetterOrDigit}"

# Fast path: most texts contain only printable ASCII and newlines, so Unicode normalisation would be a no-op.
_PRINTABLE_ASCII_PATTERN = r"\A[ -~\n]*+\z"


def fill_null_text(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize(text: Column | str) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace."""
    return trim(regexp_replace(_normalize_chars(text, r"\p{Mn}"), "  +", " "))


def normalize_for_tokenizer(text: Column | str = "oracle_text") -> Column:
    """Prepare text for the subword tokenizer: lowercase it and strip accents, control and format characters."""
    return _normalize_chars(text, r"[\p{Mn}\p{Cc}\p{Cf}]")


def tokenize_with_domain_terms(
    text: Column | str, domain_terms: Iterable[str]
) -> Column:
    """Split text into words in order, keeping each symbol or keyword in ``domain_terms`` as a single token.

    A keyword must end at a word boundary, so ``flashfire`` stays one token.
    """
    # Purely alphabetic keywords are already matched by the generic word pattern.
    special_terms = sorted(
        (term for term in domain_terms if not term.isalpha()),
        key=lambda term: (term[0], -len(term)),
    )
    branches = []
    for prefix, terms in groupby(special_terms, key=lambda term: term[0]):
        suffixes = [
            _escape_regex(term[1:])
            + (f"(?!{_WORD_CHARACTER})" if term[-1].isalpha() else "")
            for term in terms
        ]
        branches.append(f"{_escape_regex(prefix)}(?:{'|'.join(suffixes)})")
    return regexp_extract_all(
        normalize(text), lit("|".join([*branches, f"{_WORD_CHARACTER}++"])), 0
    )


def isolate_from_codegen(value: Column) -> Column:
    """Evaluate an expression in a separate plan node. The result must be selected as a top-level column.

    Normalisation calls Java by reflection, which Spark's codegen does not support. Isolating it keeps codegen
    enabled for the other columns.
    """
    return explode_outer(array(value))


def _normalize_chars(text: Column | str, strip_pattern: str) -> Column:
    """Lowercase, decompose (NFD), replace each whitespace character with a space, and remove ``strip_pattern``."""
    text = fill_null_text(text)
    # Replace I first, because the JVM lowercases it to a dotless i under a Turkish locale.
    lowercased = lower(replace(text, lit("I"), lit("i")))
    # Spark has no NFD function, but calling its bundled ICU library keeps this step in the JVM.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lowercased, lit(False)
    )
    normalized = regexp_replace(
        regexp_replace(decomposed, _WHITE_SPACE, " "), strip_pattern, ""
    )
    return when(
        text.rlike(_PRINTABLE_ASCII_PATTERN), lower(replace(text, lit("\n"), lit(" ")))
    ).otherwise(normalized)


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):X}}}" for char in text)
