"""Allow and block rules for URLs, with blocks propagated to every alias of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same content. They form an alias
graph, in which a connected component is blocked if a rule blocks any of its URLs.
A URL that a rule explicitly allows stays allowed, regardless of its aliases.
"""

import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    substring_index,
)

from shelfmate.llm.components import connected_components
from shelfmate.llm.html_lines import TolerantParser
from shelfmate.llm.urls import canonical_url, url_host, url_path
from shelfmate.llm.workers import prepare_workers, sanitize_text
from shelfmate.operators.joins import lookup_join
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import filter_rows, aggregate_by_keys

RULES_SCHEMA = "host string, path string, verdict string"
ALIASES_SCHEMA = "url string, target string"
# The content attribute of a meta refresh tag: a delay followed by the target URL.
REFRESH_TARGET_PATTERN = re.compile(
    r"""[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?(.*?)['"]?""", re.I | re.S
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` of each page.

    ``pages`` has ``page_id`` and ``url``, which are also returned. ``rules`` has ``host``, ``path``
    and ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest match takes precedence, with ties resolved to "allow". ``aliases`` links a
    ``url`` to a ``target``; neither has to appear in ``pages``.

    A page that matches no rule has a null ``rule``. It is blocked if any alias is blocked, with the
    smallest such URL in ``blocked_alias``; otherwise it is allowed. A null URL, or one without
    ``://``, has an empty host and path and matches no rule. Duplicate pages get the same verdict.
    Aliases with a null or empty endpoint are ignored, as are rules without a host or a valid
    verdict; a rule with a null path matches every path. If ``pages`` is empty, so is the result;
    if ``rules`` is empty, every page is allowed.
    """
    pages = pages.select("page_id", "url")
    aliases = materialize(
        aliases.select("url", "target").filter("url != '' AND target != ''")
    )
    alias_urls = aliases.select(explode(array("url", "target")).alias("url"))
    distinct_urls = (
        pages.select("url").filter("url IS NOT NULL").union(alias_urls).distinct()
    )
    urls = materialize(distinct_urls.withColumn("node", canonical_url("url")))
    rule_matches = materialize(_find_best_matching_rules(urls, rules))

    edges = aliases.select(
        *(canonical_url(column).alias(column) for column in aliases.columns)
    )
    clustered = lookup_join(urls, connected_components(edges), "node", "left")
    clustered = materialize(
        clustered.join(rule_matches, "url", "left").selectExpr(
            "url", "rule", "verdict", "coalesce(root, node) AS root"
        )
    )
    blocked_roots = aggregate_by_keys(
        filter_rows(clustered, "verdict = 'block'"), "root", blocked_alias="min(url)"
    )
    verdicts = lookup_join(clustered, blocked_roots, "root", "left").selectExpr(
        "url",
        "rule",
        "verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )
    verdicts = materialize(
        verdicts.filter("rule IS NOT NULL OR blocked_alias IS NOT NULL")
    )
    return lookup_join(pages, verdicts, "url", "left").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        expr(
            "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict"
        ),
        "blocked_alias",
        "url",
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Pair each page's ``url`` with the canonical link and meta refresh targets in its ``html``.

    Relative targets are resolved. Pages without a URL or HTML produce no rows. Pages are parsed
    without truncation, duplicate pages produce duplicate rows, and empty input gives empty output.
    """

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, documents: pa.Array) -> pa.Array:
        target_lists = [
            _AliasParser(url.as_py(), html.as_py()).targets
            for url, html in zip(urls, documents)
        ]
        return pa.array(target_lists, pa.list_(pa.string()))

    prepare_workers()
    candidates = pages.filter(
        isnotnull("url") & col("html").rlike("(?i)canonical|refresh")
    )
    targets = extract_targets(sanitize_text("url"), sanitize_text("html"))
    return candidates.select("url", explode(targets).alias("target"))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``url`` that matches a rule.

    Each URL is exploded by host suffix, then by the path prefix lengths in that domain's rules.
    The equi-join therefore produces only matching rules, no matter how many rules a host has.
    """
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        url_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    valid_rules, metrics = materialize_with_metrics(
        valid_rules.groupBy("domain", "prefix").agg(F.min("verdict").alias("verdict")),
        {"depth": "coalesce(max(regexp_count(domain, '[.]')) + 1, 1)"},
    )
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    parsed = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_suffixes = [
        substring_index("host", ".", -n) for n in range(1, metrics["depth"] + 1)
    ]
    by_domain = parsed.withColumn(
        "domain", explode(array_distinct(array(*host_suffixes)))
    )
    by_prefix = (
        lookup_join(by_domain, materialize(prefix_lengths), "domain")
        .withColumn("length", explode("lengths"))
        .filter("length <= length(path)")
        .selectExpr("url", "domain", "left(path, length) AS prefix")
    )
    matches = lookup_join(by_prefix, valid_rules, ["domain", "prefix"])
    precedence = (
        "struct(-length(domain || prefix) AS rank, verdict, domain || prefix AS rule)"
    )
    best_matches = matches.groupBy("url").agg(expr(f"min({precedence}) AS winner"))
    return best_matches.select("url", "winner.rule", "winner.verdict")


class _AliasParser(TolerantParser):
    """Extracts a page's first canonical link and first meta refresh, matching browser behavior."""

    def __init__(self, url: str, html: str):
        super().__init__()
        self._found: dict[str, str] = {}
        self.read(html)
        base_url = _resolve_url(url, self._found.pop("base", "")) or url
        self.targets = [
            _resolve_url(base_url, target) for target in self._found.values() if target
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in attrs}
        is_canonical = (
            tag == "link" and "canonical" in attributes.get("rel", "").lower().split()
        )
        if is_canonical or tag == "base":
            self._found.setdefault(tag, attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            match = REFRESH_TARGET_PATTERN.fullmatch(attributes.get("content", ""))
            self._found.setdefault(tag, match[1] if match else "")


def _resolve_url(base_url: str, target: str) -> str | None:
    try:
        return urljoin(base_url, target)
    except ValueError:
        return None
