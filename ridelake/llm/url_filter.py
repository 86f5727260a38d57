"""Filters pages by host and path rules and by a list of URLs of any length.

The listed URLs' canonical forms set bits in a blocked Bloom filter: each URL belongs to
one block and sets one bit in each of the block's four words. The filter has a fixed
size and is sent to every task, where it passes most pages without a shuffle. Pages that may be
listed go through an exact join with the list, which removes false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of four 64-bit words: 2.6 MB at any length of the list. About a million URLs keep false positives rare.
FILTER_BLOCKS = 1 << 16
WORDS = 4
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"


class Rule(NamedTuple):
    """Holds for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty for null and without ``://``."""
    return _lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One form for the URLs that lead to the same page.

    Drops the scheme, ``www.``, default ports, the fragment, tracking parameters and a trailing slash,
    and sorts the other parameters. Null for URLs without a host.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    asked = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(asked, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.when(host != "", F.concat(host, path, F.lit("?"), F.array_join(F.array_sort(kept), "&")))


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url, F.lit(1)), F.lit(FILTER_BLOCKS)).cast("int")


def _bit(url: Column, word: int) -> Column:
    """The bit that a URL sets in one word of its block, from six bits of its hash for each word."""
    place = F.shiftrightunsigned(F.xxhash64(url), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def url_filter(listed: DataFrame) -> DataFrame:
    """``block`` and its words for the column ``canonical`` of ``listed``; at most ``FILTER_BLOCKS`` rows."""
    return (listed.groupBy(_block(F.col("canonical")).alias("block"))
            .agg(*[F.bit_or(_bit(F.col("canonical"), w)).alias(f"word{w}") for w in range(WORDS)]))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null. For a short list of rules."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), id_column: str = "page_id",
                url_column: str = "url", listed_column: str = "url") -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict``.

    The longest fitting rule decides; without one, pages whose canonical URL is listed are blocked and
    all others allowed. Null URLs and URLs without ``://`` have an empty host and path, fit no rule and are allowed.
    Repeated pages each give a row, repeated or null entries of the list change nothing, and an empty
    list blocks nothing. Other columns are ignored.
    """
    canonical = listed.select(canonical_url(listed[listed_column]).alias("canonical")).where("canonical is not null").distinct()
    url = pages[url_column]
    judged = (pages.select(pages[id_column].alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("url"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    blocks = url_filter(canonical)
    probed = judged.withColumn("block", _block(F.col("url"))).join(F.broadcast(blocks), "block", "left")
    possible = F.col("found").isNull() & F.col("url").isNotNull()
    for w in range(WORDS):
        possible &= F.coalesce(F.col(f"word{w}").bitwiseAND(_bit(F.col("url"), w)) != 0, F.lit(False))
    passed = probed.where(~possible).select("id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    checked = (probed.where(possible).join(canonical, F.col("url") == F.col("canonical"), "left")
               .select("id", "host", "path", "found.rule", F.when(F.col("canonical").isNull(), "allow").otherwise("block").alias("verdict")))
    return passed.union(checked).withColumnRenamed("id", id_column)
