"""Parse URLs and `Link` headers. The regex patterns behave identically in Java and Python's `re`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    try_element_at,
)

_QUOTED = r'"[^"]*+"?+'
_REL_NEXT = r' *+rel *+= *+(?:"next"|next) *+(?![^;,])'
_HAS_REL_NEXT = rf'(?=(?:[^",;]++|{_QUOTED}|;(?!{_REL_NEXT}))*+;)'
# Matches one `Link` header entry. Group 1 captures the URL, including angle brackets, only for rel=next.
LINK_ENTRY = rf'(?:(<[^>]*+>){_HAS_REL_NEXT}|<[^>]*+>)(?:[^",]++|{_QUOTED})*+'
ORIGIN = r"^[A-Za-z]+://[^/?#]*"


def extract_next_link(link_header: Column | str) -> Column:
    """Return the raw URL of the last header entry whose `rel` is exactly `next`, or null if there is none."""
    bracketed_urls = array_remove(
        regexp_extract_all(link_header, lit(LINK_ENTRY), 1), ""
    )
    return regexp_extract(try_element_at(bracketed_urls, lit(-1)), "<([^>]*)", 1)


def origin(url: Column | str) -> Column:
    """Return the lowercased scheme, host and port, or null for a relative URL."""
    return lower(regexp_substr(url, lit(ORIGIN)))


def host(url: Column | str) -> Column:
    """Return the raw text between the first '://' and the next '/', or an empty string if there is no '://'."""
    return regexp_extract(url, "://([^/]*)", 1)
