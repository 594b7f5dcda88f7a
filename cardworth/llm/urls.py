"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from cardworth.llm.frames import ascii_lower, let

# Comments and scripts are matched only to skip them; the capture group holds a link or meta tag.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(_extract_or_empty(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty for a null URL or one without ``://``."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL to ``://host/path?query``, dropping the scheme and fragment. Null if it has no host."""
    host, path, query = (
        extract_host(url),
        extract_path(url),
        _extract_or_empty(url, r"://[^?#]*([^#]*)"),
    )
    return when(
        host != "",
        concat(lit("://"), host, when(path == "", "/").otherwise(path), query),
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and ``meta`` redirects."""

    def extract_target(tag: Column) -> Column:
        refresh_url = _extract_or_empty(
            _extract_attribute(tag, "content"),
            r"""(?is)\A[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
        )
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(_TAG_PATTERN), 1), extract_target),
        lambda target: target != "",
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    return btrim(
        _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)"""),
        lit("\"'"),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL to an absolute URL."""
    origin, base_path = _extract_or_empty(base, r"(?s)\A(.*?://[^/?#]*)"), extract_path(
        base
    )
    ref_path, ref_suffix = _extract_or_empty(
        reference, r"\A([^?#]*)"
    ), _extract_or_empty(reference, r"(?s)\A[^?#]*(.*)")
    base_dir = when(base_path == "", "/").otherwise(
        _extract_or_empty(base_path, r"(?s)\A(.*/)")
    )
    merged_path = (
        when(ref_path == "", base_path)
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(concat(base_dir, ref_path))
    )
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(_extract_or_empty(base, r"\A([^:]*:)"), reference),
        )
        .when(reference.startswith("#") | (reference == ""), base)
        .when(
            reference.isNotNull(),
            concat(origin, _remove_dot_segments(merged_path), ref_suffix),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat_ws("/", acc, segment))
        )

    def build_path(segments: Column) -> Column:
        return aggregate(F.slice(segments, 2, size(segments)), lit(""), apply_segment)

    return let(split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/"), build_path)
