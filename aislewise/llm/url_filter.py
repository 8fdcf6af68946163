"""Rule-based URL filtering that propagates blocks to every alias of a blocked URL.

Redirects and canonical links indicate that two URLs refer to the same page. Their connected components form alias
groups, so a blocked page stays blocked through any chain of short links and mirrors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from aislewise.errors import InvalidDataError
from aislewise.llm.components import connected_components
from aislewise.llm.corpus import ascii_lower, text_or_empty
from aislewise.session import materialize, materialize_steps

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ORIGIN_AND_REST_PATTERN = r"^([^/?#]*://[^/?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def _extract_host() -> Column:
    return ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1))


def _extract_path() -> Column:
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    """Lowercase the scheme and host and strip the fragment, so equivalent URLs compare equal."""
    origin, path_and_query = (
        regexp_extract(url, _ORIGIN_AND_REST_PATTERN, group) for group in (1, 2)
    )
    return when(origin == "", url).otherwise(
        concat(ascii_lower(origin), path_and_query)
    )


def _remove_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments without going above the root."""
    origin, path, suffix = (
        regexp_extract(url, r"(?s)^([^/?#]*://[^/?#]*)/([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(?:^|/)\.\.?\z", "$0/"), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )
    return when(
        url.contains("/.") & (origin != ""),
        concat(origin, lit("/"), resolved_path, suffix),
    ).otherwise(url)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and an absolute ``target`` for the canonical link and meta refresh in each page's ``html``."""
    cleaned_pages = pages.select(
        "url", regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("html")
    )
    raw_targets = array(
        *[
            regexp_extract("html", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        ]
    )
    links = cleaned_pages.select("url", explode(raw_targets).alias("target")).filter(
        col("target") != ""
    )

    target = replace("target", lit("&amp;"), lit("&"))
    origin = regexp_extract("url", r"^[^/]*//[^/?#]*", 0)
    base = (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(target.startswith("//"), substring_index("url", "//", 1))
        .when(target.startswith("/"), origin)
        .when(target.rlike("^[?#]"), concat(origin, _extract_path()))
        .otherwise(
            concat(origin, regexp_extract(_extract_path(), "^(.*)/", 1), lit("/"))
        )
    )
    absolute_links = links.withColumn("target", concat(base, target))
    return absolute_links.withColumn("target", _remove_dot_segments(col("target")))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` based on each row's ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path`` (null means empty); ``aliases`` has two URL columns. A rule
    matches its host and all subdomains by path prefix. The longest match takes precedence, and ties resolve to allow.

    A URL that matches a rule gets that rule's verdict, so aliases never override an explicit allow. An unmatched URL
    is allowed unless a rule blocks one of its aliases; ``blocked_alias`` is the first such alias in sort order.
    With ``allow_covers_aliases``, an explicitly allowed alias overrides an inherited block. This is off by default
    because any page can declare an allowed page as its canonical URL.

    URLs that differ only in scheme or host case, or in their fragment, are treated as equal. A null URL, or one
    without ``://``, has an empty host and path and matches no rule. Duplicate rows are kept.
    """

    def resolve_verdicts() -> DataFrame:
        url, target = (
            _normalize_url(col(name)).alias(name) for name in ("url", "target")
        )
        components = connected_components(
            aliases.toDF("url", "target").select(url, target)
        ).toDF("url", "component")
        rule_matches = materialize(
            _match_best_rules(
                pages.select(url).union(components.select("url")).distinct(), rules
            )
        )
        blocked_url = when(col("ruling") == BLOCK, col("url"))
        by_component = components.join(rule_matches, "url").groupBy("component")
        blocked_components = by_component.agg(
            F.min(blocked_url).alias("alias"),
            bool_or(col("ruling") == ALLOW).alias("has_allow"),
        )
        blocked_components = blocked_components.dropna().filter(
            ~(col("has_allow") & lit(allow_covers_aliases))
        )
        inherited_blocks = components.join(
            materialize(blocked_components), "component"
        ).join(rule_matches, "url", "left_anti")
        return rule_matches.unionByName(
            inherited_blocks.select("url", "alias"), allowMissingColumns=True
        )

    verdicts = materialize_steps(pages.sparkSession, resolve_verdicts)
    parsed_pages = pages.drop("rule", "verdict", "blocked_alias").withColumns(
        {"host": _extract_host(), "path": _extract_path()}
    )
    verdict = coalesce(
        verdicts["ruling"], when(verdicts["alias"].isNull(), ALLOW).otherwise(BLOCK)
    )
    return parsed_pages.join(
        verdicts, _normalize_url(parsed_pages["url"]) == verdicts["url"], "left"
    ).select(
        parsed_pages["*"],
        verdicts["rule"],
        verdict.alias("verdict"),
        verdicts["alias"].alias("blocked_alias"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``ruling`` for each URL's longest matching rule, omitting unmatched URLs.

    The rule set can be large, so paths are truncated to each prefix length defined for their domains and equi-joined.
    """
    rule_cols = [
        col("verdict").alias("ruling"),
        ascii_lower(col("host")).alias("domain"),
    ]
    rules = materialize(rules.select(*rule_cols, text_or_empty("path").alias("prefix")))
    is_valid = coalesce(
        col("ruling").isin(ALLOW, BLOCK) & (col("domain") != ""), lit(False)
    )
    max_labels, invalid_count = rules.agg(
        F.max(size(split("domain", r"\."))), count_if(~is_valid)
    ).first()
    if invalid_count:
        raise InvalidDataError(
            f"{invalid_count} rules lack a host, or a verdict of '{ALLOW}' or '{BLOCK}'"
        )

    domains = array(
        *[
            substring_index("host", ".", -label_count)
            for label_count in range(1, (max_labels or 1) + 1)
        ]
    )
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    matches = (
        urls.withColumns({"host": _extract_host(), "path": _extract_path()})
        .withColumn("domain", explode(array_distinct(domains)))
        .join(prefix_lengths, "domain")
        .withColumn("length", explode("lengths"))
        .withColumn("prefix", left("path", "length"))
        .join(rules, ["domain", "prefix"])
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), col("ruling") == ALLOW, rule.alias("rule"), "ruling")
    ).alias("best")
    return (
        matches.groupBy("url").agg(best_match).select("url", "best.rule", "best.ruling")
    )
