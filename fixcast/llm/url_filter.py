"""URL filtering against lists of any size: a Bloom filter during the scan, then an exact join on the candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    length,
    lit,
    split,
    struct,
    transform,
)

from fixcast.llm.bloom import BlockedBloomFilter
from fixcast.llm.columns import (
    ascii_lower,
    let,
    coalesce_to_empty,
    restore_with_results,
    to_working_frame,
)
from fixcast.llm.urls import canonical_url, url_host, url_path
from fixcast.operators.skew import is_small, join_dimensions
from fixcast.sources.scratch import ScratchFolder

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
# Rules and blocked URLs share one lookup table. Hosts cannot contain this prefix, so their keys never collide.
_PAGE_KEY_PREFIX = "?"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``pages`` with the ``host`` and ``path`` of each ``url``, the matching ``rule``, and a ``verdict``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix; its path
    must be empty or start with a slash. The longest rule takes precedence, then the one with the longer host, then
    the one that blocks. If no rule matches, a page is blocked if its canonical URL equals that of a ``url`` in
    ``blocked_urls``, and allowed otherwise. ``max_filter_bytes`` only affects performance.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. A null rule path is treated as
    empty, and rules with an invalid host, path or verdict are ignored. However long a URL is, only the lengths that
    occur in the rules are checked. Duplicate rows get the same verdict, and empty input produces empty output. Other
    columns are preserved unless their names collide with an output column.
    """
    scratch = ScratchFolder(pages.sparkSession, "url-filter")
    rule_lookup, metrics = scratch.keep_measured(
        _build_rule_lookup(rules, blocked_urls),
        n_keys=count("*"),
        host_labels=collect_set("host_labels"),
        path_lengths=collect_set("path_length"),
    )
    bloom = BlockedBloomFilter.of(rule_lookup, metrics["n_keys"], max_filter_bytes)

    url = coalesce_to_empty("url")
    keys = _candidate_rule_keys(
        url, sorted(metrics["host_labels"]), sorted(metrics["path_lengths"])
    )
    if blocked_urls is not None:
        keys = array_append(keys, _page_key(url))
    candidate_keys = F.filter(keys, lambda key: bloom.might_contain(key))
    probed = to_working_frame(
        pages, host=url_host(url), path=url_path(url), suspects=candidate_keys
    )

    # Pages of a site share the same candidate keys, so even a huge site adds only a few rows to the exact join.
    has_candidates = F.size("suspects") > 0
    candidates = scratch.keep(probed.select("suspects").distinct()).withColumn(
        "key", explode("suspects")
    )
    precedence = struct(length("rule"), "host_labels", "verdict", "rule")
    best_matches = scratch.keep(
        join_dimensions(candidates, (rule_lookup, "key"))
        .groupBy("suspects")
        .agg(F.max(precedence).alias("winner"))
    )
    if is_small(best_matches):
        joined = probed.join(broadcast(best_matches), "suspects", "left")
    else:
        joined = join_dimensions(
            probed.where(has_candidates), (best_matches, "suspects"), how="left"
        )
        joined = joined.unionByName(
            probed.where(~has_candidates), allowMissingColumns=True
        )
    return restore_with_results(
        pages,
        joined,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(ALLOW)),
    )


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    host = ascii_lower(coalesce_to_empty("host"))
    path = coalesce_to_empty("path")
    is_well_formed = (
        host.rlike("^[^/?#]+$")
        & path.rlike("^(/|$)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    entries = rules.where(is_well_formed).select(
        concat(host, path).alias("key"),
        concat(host, path).alias("rule"),
        F.size(split(host, r"\.")).alias("host_labels"),
        length(path).alias("path_length"),
        "verdict",
    )
    if blocked_urls is not None:
        blocklist = blocked_urls.select(
            _page_key(coalesce_to_empty("url")).alias("key"),
            lit(BLOCK).alias("verdict"),
        )
        entries = entries.unionByName(
            blocklist.where(col("key") != _PAGE_KEY_PREFIX), allowMissingColumns=True
        )
    return entries.groupBy("key", "rule", "host_labels", "path_length").agg(
        F.max("verdict").alias("verdict")
    )


def _page_key(url: Column) -> Column:
    return concat(lit(_PAGE_KEY_PREFIX), canonical_url(url))


def _candidate_rule_keys(
    url: Column, host_labels: list[int], path_lengths: list[int]
) -> Column:
    """Return every rule key that could match: the cross product of parent domains and path prefixes."""

    def truncate_to_sizes(text: Column, sizes: list[int], truncate) -> Column:
        return let(
            text,
            lambda value: transform(
                lit(sizes).cast("array<int>"), lambda size: truncate(value, size)
            ),
        )

    domains = truncate_to_sizes(
        url_host(url),
        host_labels,
        lambda host, n: call_function("substring_index", host, lit("."), -n),
    )
    return let(
        array_distinct(truncate_to_sizes(url_path(url), path_lengths, left)),
        lambda prefixes: flatten(
            transform(
                array_distinct(domains),
                lambda domain: transform(prefixes, lambda p: concat(domain, p)),
            )
        ),
    )
