"""URL filtering that cannot be bypassed through redirects or mirrors.

URLs connected by redirects and canonical links, in either direction and over any number of hops, are *aliases* of
one resource. A rule matching one alias also applies to aliases with no rule of their own. Uses only the DataFrame API.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from marquee.llm.components import connected_components
from marquee.llm.frames import wrap_rows, unwrap_rows
from marquee.llm.urls import (
    extract_declared_references,
    extract_host,
    normalise_url,
    extract_path,
    resolve_url,
)
from marquee.operators.skew import broadcast_if_small
from marquee.store.scratch import ScratchSpace, keep

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Convert a small mapping like ``{"example.com/de/": "block"}`` to a ``host``, ``path``, ``action`` DataFrame."""
    rows = [[*rule.partition("/"), action] for rule, action in rules.items()]
    parts = spark.range(0, 1, 1, 1).select(
        explode(lit(rows).cast("array<array<string>>")).alias("parts")
    )
    return parts.selectExpr(
        "parts[0] AS host", "parts[1] || parts[2] AS path", "parts[3] AS action"
    )


def extract_declared_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the ``source`` and ``target`` of each canonical link and meta refresh. Null HTML yields no links."""
    references = explode(extract_declared_references(col(html_col).cast("string")))
    raw_links = pages.select(
        col(url_col).cast("string").alias("source"), references.alias("reference")
    )
    return raw_links.select(
        "source", resolve_url(col("source"), col("reference")).alias("target")
    )


def _match_longest_rule(
    urls: DataFrame, rules: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each matched ``url`` with its longest matching ``rule`` and that rule's ``action``. Allow wins ties.

    Each path is truncated to every prefix length used by its domain's rules, and the prefixes serve as join keys. This
    bounds the work per URL by the URL's length, regardless of how many rules its host has.
    """
    rules = rules.dropna(subset=["host", "action"]).select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    rules = scratch.keep(rules.distinct())
    prefix_lengths = scratch.keep(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    domain_depth = size(split("domain", r"\."))
    is_valid_action = col("action").isin(ALLOW, BLOCK)
    max_depth, all_actions_valid = rules.agg(
        F.max(domain_depth), bool_and(is_valid_action)
    ).first()
    if all_actions_valid is False:
        raise ValueError(f"a rule's action must be {ALLOW!r} or {BLOCK!r}")
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth or 1)))
    rule = concat("domain", "prefix")
    precedence = struct(-length(rule), "action", rule.alias("rule"))
    return (
        urls.select(
            "url",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
        )
        .withColumn("depth", explode(depths))
        .withColumn("domain", expr("substring_index(host, '.', -depth)"))
        .join(broadcast_if_small(prefix_lengths), "domain")
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("path"))
        .select("url", "domain", left("path", "length").alias("prefix"))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
        .groupBy("url")
        .agg(F.min(precedence).alias("first"))
        .select("url", "first.rule", "first.action")
    )


def _find_blocked_resources(
    rule_matches: DataFrame, aliases: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the normalised URLs, as ``node``, that have at least one blocked alias and no allowed alias."""
    actions = rule_matches.select(
        normalise_url(col("url")).alias("node"), "action"
    ).join(aliases, "node", "left")
    by_component = actions.groupBy(coalesce("component", "node").alias("component"))
    blocked = scratch.keep(
        by_component.agg(bool_and(col("action") == BLOCK).alias("blocked")).filter(
            "blocked"
        )
    )
    blocked_aliases = (
        aliases.filter("node != component")
        .join(blocked, "component")
        .select("node", "blocked")
    )
    return blocked.withColumnRenamed("component", "node").union(blocked_aliases)


def filter_urls(
    df: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``action`` columns and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match becomes ``rule`` and sets the verdict.
    ``links`` holds the ``source`` and ``target`` of redirects and canonical links, which need not appear in ``df``.
    A URL with no matching rule is blocked if the rules block at least one of its aliases and allow none. Its
    normalised form and other URLs with the same normalised form also count as aliases.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Links with such an
    endpoint are ignored, as are rules without a host or an action. A null rule path matches every path. Duplicates
    do not affect the verdicts, and any of the three DataFrames may be empty.
    """
    url = col(url_col).cast("string")
    df = wrap_rows(
        df,
        url=url,
        node=normalise_url(url),
        host=extract_host(url),
        path=extract_path(url),
    )
    with ScratchSpace(df.sparkSession) as scratch:
        endpoints = [
            normalise_url(col(column)).alias(f"{column}_node")
            for column in ("source", "target")
        ]
        links = scratch.keep(links.select("source", "target")).select("*", *endpoints)
        url_variants = df.select(explode(array("url", "node")).alias("url"))
        rule_matches = keep(
            _match_longest_rule(
                url_variants.union(links.select(explode(array(*links.columns)))),
                rules,
                scratch,
            )
        )
        blocked = keep(
            _find_blocked_resources(
                rule_matches,
                connected_components(links, "source_node", "target_node"),
                scratch,
            )
        )
    joined = df.join(broadcast_if_small(rule_matches), "url", "left").join(
        broadcast_if_small(blocked), "node", "left"
    )
    verdict = coalesce("action", when(col("blocked"), BLOCK), lit(ALLOW))
    return unwrap_rows(
        joined.withColumn("verdict", verdict), "host", "path", "rule", "verdict"
    )
