"""Splitting request URLs into host, site, path segments and query values.

A URL without a scheme is read as 'http://' followed by it.  The rules are
regular expressions so that odd URLs (kilobyte search strings, stray
characters) never fail a parser; they just yield empty parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://"
AUTHORITY_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"


def with_scheme(url: Column) -> Column:
    return F.when(url.rlike(SCHEME_PATTERN), url).otherwise(F.concat(F.lit("http://"), url))


def url_host(url: Column) -> Column:
    """Lower-cased host without user info or port; '' for a '.htm(l)' host."""
    authority = F.regexp_extract(with_scheme(url), AUTHORITY_PATTERN, 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", ""))
    return F.when(host.rlike(r"\.html?$"), F.lit("")).otherwise(host)


def url_site(url: Column) -> Column:
    """First label of the host ('' when there is no host)."""
    return F.substring_index(url_host(url), ".", 1)


def url_path(url: Column) -> Column:
    return F.regexp_extract(with_scheme(url), PATH_PATTERN, 1)


def url_page(url: Column) -> Column:
    """Last path segment; '' when the path is empty or ends in '/'."""
    return F.regexp_extract(url_path(url), r"([^/]*)$", 1)


def url_query(url: Column) -> Column:
    return F.regexp_extract(url, QUERY_PATTERN, 1)


def url_param(url: Column, name: str) -> Column:
    """Value of the first query parameter named exactly ``name``; NULL if absent."""
    query = url_query(url)
    present = query.rlike(rf"(^|&){name}=")
    return F.when(present, F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1))
