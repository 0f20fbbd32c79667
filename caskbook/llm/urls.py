"""Classify pages by URL, using a few site-level rules and an arbitrarily large blocklist of individual URLs.

The blocklist is summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007), which keeps all bits for a URL
in one 512-bit block so that a probe is a single lookup. Pages that miss the filter need no shuffle. Only possible
matches are joined with the blocklist itself, which removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.frames import PassthroughFrame, with_columns_once
from caskbook.operators.joins import lookup_join
from caskbook.sources.scratch import Scratch

# 16 bits per URL give a false positive rate of about 0.1%. The filter is capped at 32 MB; a larger
# blocklist only sends more pages to the exact join.
URLS_PER_BLOCK = 32
MAX_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to all paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to pages. Both inputs need a ``url`` column.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, a page is blocked if
    its canonical URL is in the blocklist. A null URL, or one without ``://``, has an empty host and path and is
    allowed. Duplicate pages are each classified; duplicate or invalid blocklist entries are ignored.
    """
    scratch = Scratch(pages.sparkSession)
    blocklist = (
        listed.select(canonical_url(F.col("url")).alias("canonical"))
        .distinct()
        .dropna()
    )
    blocklist = scratch.save(
        blocklist.withColumn("is_listed", F.lit(True)),
        bytes=F.sum(F.octet_length("canonical")),
    )
    n_blocks = min(blocklist.size // URLS_PER_BLOCK + 1, MAX_BLOCKS)
    bloom = scratch.save(build_bloom_filter(blocklist.rows, n_blocks)).rows

    passthrough = PassthroughFrame(pages, "url")
    probed = probe_bloom_filter(
        with_columns_once(passthrough.rows, canonical=canonical_url(F.col("url"))),
        bloom,
        n_blocks,
    )
    candidates = probed.filter("maybe_listed").withColumn(
        "spread", F.spark_partition_id()
    )
    joined = lookup_join(
        candidates,
        blocklist.rows,
        "canonical",
        size=blocklist.size,
        spread="spread",
        payload_bytes=blocklist.bytes,
    )
    df = joined.unionByName(probed.filter("NOT maybe_listed"), allowMissingColumns=True)

    df = with_columns_once(
        df,
        host=_extract_host(F.col("url")),
        path=_part(F.col("url"), 2),
        rule=_longest_matching_rule(rules),
    )
    is_listed = F.col("is_listed").isNotNull()
    return passthrough.finish(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        listed=is_listed,
        verdict=F.coalesce(
            "rule.verdict", F.when(is_listed, "block").otherwise("allow")
        ),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default ports, a leading ``www.``, repeated and trailing slashes, tracking parameters
    and the fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        _extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", ""
    )
    path = F.regexp_replace(F.regexp_replace(_part(url, 2), "/+", "/"), "/$", "")
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def build_bloom_filter(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter on ``canonical``: one row per non-empty ``block``, with its ``bits`` as eight longs."""
    words = [F.bit_or(mask) for mask in _bit_masks()]
    return entries.groupBy(_block_index(n_blocks).alias("block")).agg(
        F.array(*words).alias("bits")
    )


def probe_bloom_filter(rows: DataFrame, bloom: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``maybe_listed``, which is true for every ``canonical`` in the filter and for a few false positives."""
    bit_checks = [
        F.col("bits")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_bit_masks())
    ]
    joined = rows.withColumn("block", _block_index(n_blocks)).join(
        F.broadcast(bloom), "block", "left"
    )
    return joined.select(
        *rows.columns,
        F.coalesce(reduce(and_, bit_checks), F.lit(False)).alias("maybe_listed"),
    )


def _block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(n_blocks))


def _bit_masks() -> list[Column]:
    """Return a single-bit mask for each word of a URL's block, each selected by six bits of a second hash."""
    positions = (
        f"int(shiftright(xxhash64(canonical, 1), {6 * word}) & 63)"
        for word in range(_WORDS_PER_BLOCK)
    )
    return [F.expr(f"shiftleft(1L, {position})") for position in positions]


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, group), F.lit(""))


def _extract_host(url: Column) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
