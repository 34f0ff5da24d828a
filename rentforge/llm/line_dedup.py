"""Removal of site boilerplate: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm.simhash_dedup import near_duplicate_groups
from rentforge.llm.text import shuffled, unused, written

MAX_SHARE = 0.05
MIN_PAGES = 3  # fewer don't show that a site repeats a line
COPY_SHARE = 0.5

# Elements whose content is never shown, and tags that end a line.
HIDDEN_HTML = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
LINE_HTML = r"(?i)\s*</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|title|nav|footer|header|article|section|aside|head|body)\b[^>]*>\s*"


def visible_lines(html: Column) -> Column:
    """Text of a page with a line for each block element; other tags are dropped."""
    text = F.regexp_replace(html, HIDDEN_HTML, " ")
    text = F.regexp_replace(text, LINE_HTML, "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    return F.trim(F.regexp_replace(text, r"\n{2,}", "\n"), F.lit("\n "))


def host(url: Column) -> Column:
    """Lower-case host of a URL, without port or user; null if there is none."""
    name = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def repeated_lines(spark: SparkSession, pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Lines that at least ``min_pages``, and more than ``max_share``, of a site's pages hold.

    ``pages`` has ``_site``, the array ``_lines`` and, if several rows are to count
    as one page, ``_page``. Returns ``_site`` and the array ``_found``.

    Both tables are written: they are small, and joins with written tables can send
    them to all tasks or split a site that has most of the pages.
    """
    # The null entry of each page counts the pages themselves.
    line = F.explode(F.array_append(F.col("_lines.line"), F.lit(None).cast("long"))).alias("_line")
    held = pages.select("_site", "_page", line).distinct() if "_page" in pages.columns else pages.select("_site", line)
    counts = held.groupBy("_site", "_line").agg(F.count("*").alias("_pages")).where(F.col("_pages") >= min_pages)
    counts = written(spark, counts, "line-counts")
    totals = counts.where(F.col("_line").isNull()).select("_site", F.col("_pages").alias("_total"))
    found = (counts.where(F.col("_line").isNotNull()).join(totals, "_site")
             .where(F.col("_pages") > max_share * F.col("_total"))
             .groupBy("_site").agg(F.collect_list("_line").alias("_found")))
    return written(spark, found, "repeated-lines")


def boilerplate_lines(pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES, merge_near_copies: bool = False) -> DataFrame:
    """Hashes of the boilerplate lines of each site: ``_site`` and the array ``_found``.

    A line is boilerplate if at least ``min_pages`` of the site's pages, and more
    than ``max_share`` of them, hold it. Pages of a site with equal text count as
    one, or copies of a page would make boilerplate of its text. With
    ``merge_near_copies`` so do near copies: pages with linked SimHash fingerprints,
    and pages of whose text at least ``COPY_SHARE`` is repeated lines. A site's array
    has at most (mean lines of a page / ``max_share``) entries.
    """
    words = F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")
    lines = F.array_distinct(F.transform(
        words, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("size"))))
    texts = pages.select(site.alias("_site"), text.alias("text"), F.xxhash64(text).alias("_text")).where(
        F.col("_site").isNotNull() & F.col("text").isNotNull())
    distinct = (texts.select("_site", "_text", lines.alias("_lines"))
                .groupBy("_site", "_text").agg(F.first("_lines").alias("_lines")))
    spark = pages.sparkSession
    if not merge_near_copies:
        return repeated_lines(spark, distinct, max_share, min_pages)

    groups = (near_duplicate_groups(spark, texts, "_text").groupBy("_text")
              .agg(F.first("component_id").alias("_page")))
    distinct = written(spark, distinct.join(shuffled(groups), "_text").drop("_text"), "page-lines")
    # A smaller share, as a site counts fewer pages once its copies are merged.
    often = repeated_lines(spark, distinct.drop("_page"), max_share / 4, min_pages)
    marked = distinct.join(often, "_site", "left").withColumn(
        "_repeated", F.filter("_lines", lambda line: F.array_contains("_found", line["line"])))
    size = lambda of: F.aggregate(of, F.lit(0).cast("long"), lambda total, line: total + line["size"])
    copied = (F.size("_repeated") > 0) & (size("_repeated") >= COPY_SHARE * size("_lines"))
    # Near copies that differ in a few lines share the least of the others, so that they hardly count more than once.
    least = F.array_min(F.transform("_repeated", lambda line: line["line"]))
    merged = marked.select("_site", "_lines", F.when(copied, least).otherwise(F.col("_page")).alias("_page"))
    return repeated_lines(spark, merged, max_share, min_pages)


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES, dropped_col: str | None = None,
                     merge_near_copies: bool = False, keep_repeats: bool = False) -> DataFrame:
    """Remove the boilerplate lines of each site from ``text_col``; all rows and columns stay.

    Lines are compared without surrounding spaces; blank lines stay. A page
    of boilerplate alone becomes empty; with ``keep_repeats`` it is kept as it is, for
    a later near-duplicate removal to settle. Rows without a site
    or a text, and sites with fewer than ``min_pages`` pages, are unchanged. ``dropped_col`` names an
    optional column for the number of lines removed. ``merge_near_copies`` suits
    plain documents; pages with large menus resemble each other without being copies.
    """
    found = boilerplate_lines(pages, F.col(site_col), F.col(text_col), max_share, min_pages, merge_near_copies)
    # One row per site with boilerplate; Spark broadcasts it if it is small and splits hot sites if not.
    site, repeated, left = (unused(pages, name) for name in ("_site", "_found", "_kept"))
    out = pages.join(found.toDF(site, repeated), F.col(site_col) == F.col(site), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(repeated, F.xxhash64(F.trim(line))), F.lit(False)))
    out = out.withColumn(left, F.when(F.col(repeated).isNotNull(), kept))
    changed = F.coalesce(F.size(left) < F.size(lines), F.lit(False))
    if keep_repeats:
        changed &= F.exists(left, lambda line: F.trim(line) != "")
    if dropped_col:
        out = out.withColumn(dropped_col, F.when(changed, F.size(lines) - F.size(left)).otherwise(0))
    return (out.withColumn(text_col, F.when(changed, F.array_join(left, "\n")).otherwise(F.col(text_col)))
            .drop(site, repeated, left))
