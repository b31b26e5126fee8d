"""Judging URLs by a few rules and by a blocklist of any size, with built-in functions only.

The list is folded into a blocked Bloom filter of bounded size, which is broadcast. URLs that the filter doesn't know
are never shuffled. The possible hits meet the list itself in a hash join, which removes the false ones.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.llm.frames import stored
from aircheck.llm.words import ascii_lower
from aircheck.operators.rows import with_column_evaluated_once

MAX_BLOCKS = 1 << 20

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word of its block.
_WORD_COLUMNS = [f"word_{number}" for number in range(8)]
_URLS_PER_BLOCK = 32

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only tell where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"


class UrlRule(NamedTuple):
    """A verdict for the URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs of one page; null for a text without a host.

    The scheme, user, usual ports, ``www.``, fragment, tracking parameters and repeated or final slashes go. The host
    is lower-cased, and the other parameters are sorted.
    """
    host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PARTS_PATTERN, part) for part in (1, 2, 3)
    )
    host = F.regexp_replace(ascii_lower(host), r"^(.*@)?(www\.)?|\.?(:(80|443))?$", "")
    path = F.rtrim(F.regexp_replace(path, "/+", "/"), F.lit("/"))
    parameters = F.sort_array(
        F.filter(
            F.split(query, "&"),
            lambda one: (one != "") & ~one.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    rest = F.rtrim(F.concat_ws("?", path, F.array_join(parameters, "&")), F.lit("?"))
    return F.concat(F.nullif(host, F.lit("")), rest)


def classify_urls(
    rows: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, the fitting ``rule``, whether the ``url`` ``is_listed``, and a ``verdict`` to each row.

    Of the rules that fit, the longest wins, and of equal ones the first. Without one, a URL is blocked if its
    canonical form is that of a ``url`` in ``blocklist``. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Repeated rows stay repeated, while repeats and nulls in the list change nothing. Columns of
    the five names are replaced. The filter has at most ``max_blocks`` blocks of 64 bytes; a list that overfills it
    only sends more URLs to the join.
    """
    listed = stored(
        blocklist.select(canonicalize_url(F.col("url")).alias("canonical")).distinct()
    ).dropna()
    blocks = min(listed.count() // _URLS_PER_BLOCK + 1, max_blocks)
    block = F.pmod(F.xxhash64("canonical"), F.lit(blocks))
    bloom = listed.groupBy(block.alias("block")).agg(
        *(F.bit_or(_bloom_bit(word)).alias(word) for word in _WORD_COLUMNS)
    )

    urls = with_column_evaluated_once(
        rows.select(F.struct("*").alias("row")),
        "canonical",
        canonicalize_url(F.col("row.url")),
    )
    probed = urls.withColumn("block", block).join(F.broadcast(bloom), "block", "left")
    has_all_bits = reduce(
        and_, (F.col(word).bitwiseAND(_bloom_bit(word)) != 0 for word in _WORD_COLUMNS)
    )
    may_be_listed = F.coalesce(has_all_bits & F.isnotnull("canonical"), F.lit(False))
    exact = listed.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    hits = (
        probed.filter(may_be_listed)
        .join(exact, "canonical", "left")
        .select("row", "is_listed")
        .fillna(False)
    )
    judged = hits.union(probed.filter(~may_be_listed).select("row", F.lit(False)))

    host, path = (
        F.regexp_extract(F.coalesce("row.url", F.lit("")), _URL_PARTS_PATTERN, part)
        for part in (1, 2)
    )
    judged = judged.withColumns({"host": ascii_lower(host), "path": path}).withColumn(
        "fitting", _match_rule(rules)
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")
    )
    judged = judged.withColumns({"rule": F.col("fitting.rule"), "verdict": verdict})
    added = ["host", "path", "rule", "verdict", "is_listed"]
    given = (
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in added
    )
    return judged.select(*given, *added)


def _bloom_bit(word: str) -> Column:
    """The bit of ``canonical`` in a word of its block: six bits of a hash other than the block's name it."""
    place = F.shiftright(
        F.xxhash64(F.lit("bits"), "canonical"), 6 * _WORD_COLUMNS.index(word)
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    def if_fits(rule: UrlRule) -> Column:
        on_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        named = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(on_host & F.col("path").startswith(rule.path), named)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(if_fits, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
