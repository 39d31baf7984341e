"""Removal of boilerplate lines by how much of a site repeats them.

A line that a large share of a host's pages carry (menus, footers, notices)
says nothing about any single page.  Pages are grouped by host, the pages that
contain a line are divided by all pages of the host, and lines above a ratio
go.  Built-in functions only: counts are combined before every shuffle, and
what is joined back is one short list of line keys per host, which is bounded
by the lines of a page divided by the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvane.llm.tables import stored

# What is never closed runs to the end of the page, so that no part of a broken page is searched again and again.
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<!DOCTYPE[^>]*(?:>|\z)"
BLOCK_TAG = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|"
             r"h[1-6]|head|header|hr|html|li|main|meta|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|"
             r"tr|ul)\b[^>]*(?:>|\z)|[\r\n]+")
INLINE_TAG = r"<[A-Za-z/][^>]*(?:>|\z)"
MIN_PAGES = 2  # a line on a single page is never boilerplate


def page_host(url: Column) -> Column:
    """Lower-cased host of a URL, without user and port; null when it has none."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def html_lines(html: Column) -> Column:
    """The visible lines of a page: texts between block tags and line ends, trimmed, without empty ones."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "")
    lines = F.split(shown, BLOCK_TAG)
    return F.filter(F.transform(lines, lambda x: F.trim(F.regexp_replace(x, INLINE_TAG, ""))), lambda x: x != "")


def drop_site_boilerplate(pages: DataFrame, site: str = "site", lines: str = "lines", max_ratio: float = 0.1,
                          min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace the array column ``lines`` by the lines that the site does not repeat.

    A line goes when more than ``max_ratio`` of the site's pages, and at least
    ``min_pages`` of them, contain it; how often a page repeats it does not
    matter.  Adds ``n_lines`` (before) and ``n_dropped``.  Rows with a null
    site belong to no site and keep all lines; null lines count as none.
    Lines are compared by a 64-bit hash within their site.  ``pages`` is read
    twice, so it should be a stored table.
    """
    keys = pages.where(F.col(site).isNotNull()).select(
        F.col(site).alias("_site"), F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))).alias("_keys"))
    totals = keys.groupBy("_site").agg(F.count("*").alias("_pages"))
    holding = (keys.select("_site", F.explode("_keys").alias("_key")).groupBy("_site", "_key")
               .agg(F.count("*").alias("_holding")).where(F.col("_holding") >= min_pages))
    common = (holding.join(totals, "_site").where(F.col("_holding") > max_ratio * F.col("_pages"))
              .groupBy("_site").agg(F.collect_list("_key").alias("_common")))
    common = stored(common, "site_boilerplate")  # its known size lets Spark broadcast it and leave the pages in place
    found = pages.join(common, F.col(site) == F.col("_site"), "left")
    kept = F.when(F.col("_common").isNull(), F.col(lines)).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_common", F.xxhash64(x))))
    return (found.withColumn("_kept", kept)
            .withColumn("n_lines", F.greatest(F.size(lines), F.lit(0)))
            .withColumn("n_dropped", F.col("n_lines") - F.greatest(F.size("_kept"), F.lit(0)))
            .withColumn(lines, F.col("_kept")).drop("_site", "_common", "_kept"))


def clean_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                max_ratio: float = 0.1, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``host``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every page.

    Pages without html have no lines and an empty text.
    """
    lines = stored(pages.select(F.col(id_column).alias("page_id"), page_host(F.col(url_column)).alias("host"),
                                html_lines(F.col(html_column)).alias("lines")), "page_lines")
    return (drop_site_boilerplate(lines, "host", "lines", max_ratio, min_pages)
            .select("page_id", "host", "n_lines", "n_dropped", F.array_join("lines", "\n").alias("text")))
