"""Parts of URLs, and the addresses that a page declares to be its own, in built-in functions only."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkeeper.operators.columns import let

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only track the visitor.
_TRACKING_PARAMS = r"(?:^|&)(?:utm_[a-z]+|fbclid|gclid)=[^&]*"
# Group 2 is a link or meta tag. Comments and raw text are matched too, so that tags within them are passed over.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|textarea)\b.*?(?:</\1|\z)|((?:link|meta)\s[^<>]*+)>)"
_REFRESH_TARGET = r"""(?i)^[\d.\s]++[;,]\s*+(?:url\s*=\s*)?['"]?([^'"]+)"""


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """A URL without scheme, default port, tracking parameters and fragment; null if it has no host."""
    host = F.nullif(
        F.regexp_replace(extract_host(url), r":(?:80|443)\z", ""), F.lit("")
    )
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS, ""),
        "^&?(?=.)",
        "?",
    )
    return F.concat(host, F.regexp_replace(extract_path(url), r"\A\z", "/"), query)


def extract_alias_urls(url: Column, html: Column) -> Column:
    """The absolute URLs that a page names as canonical, or refreshes to. A null page names none."""

    def target(tag: Column) -> Column:
        canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refreshed_to = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        return F.when(canonical, _extract_attribute(tag, "href")).when(
            refresh, refreshed_to
        )

    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TAGS), 2)
    targets = F.transform(
        F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh")), target
    )
    return F.array_compact(
        F.transform(
            F.array_compact(targets), lambda reference: resolve_url(url, reference)
        )
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """The web URL that ``reference`` means on the page at ``base``; null for the page itself and for other schemes."""
    origin, path = F.nullif(
        F.regexp_extract(base, "^[^/?#]*://[^/?#]*", 0), F.lit("")
    ), extract_path(base)
    folder = F.coalesce(
        F.nullif(F.regexp_extract(path, "(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    return (
        F.when(reference.rlike("(?i)^https?://"), reference)
        .when(reference.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:|#|\z)"), None)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(origin, "//", 1), reference),
        )
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .when(
            reference.startswith("/"), F.concat(origin, _remove_dot_segments(reference))
        )
        .otherwise(
            F.concat(origin, let(F.concat(folder, reference), _remove_dot_segments))
        )
    )


def _remove_dot_segments(rooted: Column) -> Column:
    def step(so_far: Column, segment: Column) -> Column:
        up = F.regexp_replace(so_far, r"/[^/]*+\z", "")
        return (
            F.when(segment == "..", up)
            .when(segment == ".", so_far)
            .otherwise(F.concat(so_far, F.lit("/"), segment))
        )

    path = F.regexp_replace(
        F.regexp_extract(rooted, "^/([^?#]*)", 1), r"(?<![^/])(\.\.?)\z", "$1/"
    )
    return F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), step),
        F.regexp_extract(rooted, "(?s)[?#].*", 0),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))
