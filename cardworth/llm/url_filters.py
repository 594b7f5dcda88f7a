"""URL allow and block rules, with blocks propagated to all aliases. Uses only Spark built-in functions.

URLs linked by redirects or canonical links serve the same content. They form a graph, and blocking one URL blocks
its connected component. An explicit allow takes precedence: that URL stays allowed and blocks do not propagate
through it, so a spam page cannot get a trusted page blocked by pointing at it.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from cardworth.llm import urls
from cardworth.llm.components import connected_components
from cardworth.llm.frames import ascii_lower
from cardworth.llm.skew import salted_join
from cardworth.operators.joins import Lookup
from cardworth.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_LOCATION_COLUMNS = ["node", "host", "path"]


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def extract_page_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``source`` and ``target`` for each canonical link and ``meta`` redirect. Null HTML yields no rows."""
    return pages.select(
        col(url).alias("source"),
        explode(urls.extract_alias_targets(col(html))).alias("target"),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url"
) -> DataFrame:
    """Return only the key, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row.

    ``rules`` has the columns verdict, host and path, and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins; ties prefer allow rules, then
    alphabetical order. Rules with no host or an unknown verdict are ignored; a null path is treated as empty.

    ``aliases`` has the columns source and target; a target may be relative, and neither has to be in ``pages``.
    A page with no matching rule is allowed unless its aliases connect it to a blocked URL; the alphabetically
    first such URL is reported as ``blocked_alias``. A null URL, or one without ``://``, has an empty host and path
    and is allowed.
    """
    source = col("source")
    resolved_df = aliases.select(
        source, urls.resolve_url(source, col("target")).alias("target")
    )
    normalized_df = resolved_df.select(
        *(urls.normalize_url(col(name)).alias(name) for name in ("source", "target"))
    )
    edges_df = checkpoint(normalized_df).where("source != target")
    nodes_df = edges_df.select(explode(array("source", "target")).alias("node"))
    normalized_url = coalesce(urls.normalize_url(col(url)), lit(""))
    page_urls_df = pages.select(
        col(key).alias("key"), normalized_url.alias("node"), *_host_and_path(col(url))
    )

    all_urls_df = page_urls_df.drop("key").union(
        nodes_df.select("node", *_host_and_path(col("node")))
    )
    locations_df = checkpoint(
        _with_best_rule(
            all_urls_df.groupBy(*_LOCATION_COLUMNS).agg(count("*").alias("size")), rules
        )
    )
    blocked_df = _find_blocked_aliases(
        edges_df, locations_df.where("path != ''").select("node", "size", "verdict")
    )
    joined_df = salted_join(
        page_urls_df,
        checkpoint(locations_df.join(blocked_df.hint("merge"), "node", "left")),
        _LOCATION_COLUMNS,
        "key",
    )
    blocked_alias = when(
        col("rule").isNull(), substr("blocked_alias", lit(len("://") + 1))
    )
    verdict = coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    return joined_df.select(
        col("key").alias(key),
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _host_and_path(url: Column) -> list[Column]:
    return [urls.extract_host(url).alias("host"), urls.extract_path(url).alias("path")]


def _with_best_rule(locations_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` to each distinct location, or nulls if none matches.

    Each location is exploded into its domain suffixes and the path prefixes whose lengths match a rule for that
    domain. Every join is then an equi-join, which avoids a cross product of a site's rules and pages.
    """
    domain = ascii_lower(col("host")).alias("domain")
    prefix = coalesce("path", lit("")).alias("prefix")
    valid_rules_df = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    )
    verdict_lookup = Lookup(
        valid_rules_df.groupBy(domain, prefix).agg(F.min("verdict").alias("verdict")),
        ["domain", "prefix"],
    )
    prefix_lengths = verdict_lookup.table.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    prefix_lengths = Lookup(prefix_lengths, ["domain"])

    max_depth = (
        prefix_lengths.table.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    candidates_df = prefix_lengths.onto(
        locations_df.select("*", explode(domains).alias("domain")), "node"
    )
    candidates_df = candidates_df.withColumn(
        "length", explode_outer("lengths")
    ).withColumn("prefix", left("path", "length"))
    rule = concat("domain", "prefix")
    best_match = F.min(
        when(isnotnull("verdict"), struct(-length(rule), "verdict", rule.alias("rule")))
    )
    by_location = verdict_lookup.onto(candidates_df.drop("lengths"), "node").groupBy(
        *locations_df.columns
    )
    return by_location.agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _find_blocked_aliases(edges_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return each ``node`` that reaches a blocked node (``blocked_alias``) without traversing an allowed node."""
    allowed_df, blocked_df = (
        verdicts_df.where(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    for join_key, other_col in (("source", "target"), ("target", "source")):
        edges_df = salted_join(
            edges_df,
            allowed_df.withColumnRenamed("node", join_key),
            [join_key],
            other_col,
        )
        edges_df = edges_df.where("verdict is null").select("source", "target")
    components_df = connected_components(edges_df)
    blocked_alias = F.min(when(isnotnull("verdict"), col("node"))).alias(
        "blocked_alias"
    )
    by_component = components_df.join(blocked_df.hint("merge"), "node", "left").groupBy(
        "component"
    )
    blocked_components_df = checkpoint(
        by_component.agg(blocked_alias, count("*").alias("size")).dropna()
    )
    return (
        salted_join(components_df, blocked_components_df, ["component"], "node")
        .dropna()
        .select("node", "blocked_alias")
    )
