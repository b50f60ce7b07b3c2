"""Classify URLs using site rules and a block list of any size. Uses only built-in functions.

The block list is summarised in a blocked Bloom filter of bounded size, which is broadcast. Only URLs that may be
in the filter are shuffled for an exact join with the list, which removes the false positives.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from pageloom.llm.frames import null_to_empty, checkpoint_table

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_OUTPUT_COLUMNS = ("host", "path", "rule", "listed", "verdict")
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """A rule that applies `verdict` ('allow' or 'block') to the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: float = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return `pages` with `host`, `path`, `rule`, `listed` and `verdict` columns added.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when its canonical form matches that of a URL in the first column of `block_list`. A URL that is null or lacks
    `://` gets an empty host and path and is allowed. Null and duplicate block list entries are ignored, and
    duplicate pages are each classified. Input columns with the same names as the output columns are replaced. A
    list too large for `max_filter_bytes` only increases the number of URLs sent to the exact join.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    entries = block_list.select(
        canonicalize_url(block_list[0]).alias("canonical")
    ).filter("canonical != ''")
    entries = checkpoint_table(entries.distinct(), "block-list")
    num_blocks = max(
        1,
        min(int(entries.count() * bits_per_url / 8), max_filter_bytes) // _BLOCK_BYTES,
    )
    words = [
        bit_or(bit).alias(f"word_{i}") for i, bit in enumerate(_bloom_probe_bits())
    ]
    bloom_filter = checkpoint_table(
        _with_bloom_probe(entries, num_blocks).groupBy("block").agg(*words), "url-bloom"
    )

    url = null_to_empty(url_col)
    host = translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.select(
        struct("*").alias("row"),
        host.alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        when(url.contains("://"), canonicalize_url(url)).alias("canonical"),
    )
    probed = _with_bloom_probe(parsed, num_blocks).join(
        broadcast(bloom_filter), "block", "left"
    )
    bits_set = (
        zeroifnull(f"word_{i}").bitwiseAND(bit) != 0
        for i, bit in enumerate(_bloom_probe_bits())
    )
    might_contain = reduce(operator.and_, bits_set, isnotnull("canonical"))
    candidates = probed.filter(might_contain).select(*parsed.columns)
    checked = candidates.join(
        entries.withColumn("listed", lit(True)).hint("shuffle_hash"),
        "canonical",
        "left",
    )
    bloom_negatives = probed.filter(~might_contain).select(*parsed.columns)

    is_listed = coalesce("listed", lit(False))
    classified = checked.unionByName(
        bloom_negatives, allowMissingColumns=True
    ).withColumn("rule", _match_longest_rule(rules))
    return classified.select(
        *(
            col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        "host",
        "path",
        col("rule.name").alias("rule"),
        is_listed.alias("listed"),
        coalesce("rule.verdict", when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
    )


def canonicalize_url(url: Column) -> Column:
    """Convert a URL to the canonical form `host/path?query` so that equivalent URLs compare equal.

    The scheme, user info, default port, leading `www.`, fragment and tracking parameters are removed. The host is
    lower-cased, percent-encoded unreserved characters are decoded, dot segments and empty segments are resolved,
    and query parameters are sorted.
    """
    schemeless = regexp_replace(trim(url), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    authority = lower(
        substring_index(regexp_extract(schemeless, "^[^/?#]*", 0), "@", -1)
    )
    host = regexp_replace(authority, r"^www\.|\.?(:(80|443)?)?\z", "")
    segments = split(
        _normalize_percent_encoding(regexp_extract(schemeless, "^[^/?#]*+([^?#]*)", 1)),
        "/",
    )
    params = split(
        _normalize_percent_encoding(
            regexp_extract(schemeless, r"^[^?#]*+\?([^#]*)", 1)
        ),
        "&",
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    location = concat_ws(
        "/",
        host,
        aggregate(segments, array().cast("array<string>"), _resolve_path_segment),
    )
    return regexp_replace(
        concat(location, lit("?"), array_join(array_sort(filtered_params), "&")),
        r"\?\z",
        "",
    )


def _resolve_path_segment(folders: Column, segment: Column) -> Column:
    parent = F.slice(folders, 1, greatest(size(folders) - 1, lit(0)))
    child = array_append(folders, segment)
    return (
        when(segment == "..", parent)
        .when(segment.isin("", "."), folders)
        .otherwise(child)
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and `-._~`) and upper-case all other escapes."""

    def normalize_escape(token: Column) -> Column:
        hex_code = upper(substring(token, 2, 2))
        rest = substr(token, lit(4))
        is_unreserved = token.rlike(
            "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
        )
        decoded = when(is_unreserved, concat(unhex(hex_code).cast("string"), rest))
        return decoded.when(
            token.rlike(r"^%\p{XDigit}{2}"), concat(lit("%"), hex_code, rest)
        ).otherwise(token)

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _with_bloom_probe(urls: DataFrame, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64("canonical"), num_blocks)
    probe = xxhash64(lit(1), "canonical")
    return urls.withColumns({"block": block, "probe": probe})


def _bloom_probe_bits() -> list[Column]:
    """Return a single-bit mask for each word in the URL's block, each selected by six bits of the `probe` hash."""
    return [
        expr(f"shiftleft(1L, int(shiftright(probe, {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    ]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
