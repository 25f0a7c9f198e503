"""Main text extraction from web pages by removing each site's template.

A subtree that recurs on many pages of a host is part of its template, regardless of markup.
Boilerplate that recurrence cannot detect, such as reader comments, rotating ads and anything on a
host with few pages, is identified by its markup instead.

Template detection shuffles only hashes. Pages are not shuffled as long as the template table is
small enough to broadcast; otherwise, large hosts are salted.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import ROW_COLUMN, store, unwrap_rows, wrap_rows
from wattledger.llm.page_outline import MAIN, UNMARKED, Subtree, parse_outline
from wattledger.llm.urls import extract_host
from wattledger.llm.words import null_to_empty
from wattledger.operators.joins import lookup


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's pages on which a template subtree must appear."""

    min_pages: int
    min_share: float

    def reached(self, page_count: Column, host_page_count: Column) -> Column:
        """Return whether `page_count` meets both the minimum count and the minimum share."""
        return (page_count >= self.min_pages) & (
            page_count >= self.min_share * host_page_count
        )


def find_site_templates(
    pages: DataFrame,
    *,
    outside_content: RecurrenceThreshold = RecurrenceThreshold(4, 0.25),
    inside_content: RecurrenceThreshold = RecurrenceThreshold(8, 0.7),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per `host` that has a template, with its subtree keys in `subtrees`.

    The threshold is stricter inside a page's marked content, since articles also share quotes and
    licence lines. Duplicate pages count once, and pages without a host have no template. The share
    thresholds bound each host's list to a small multiple of its average subtree count per page.
    """

    @F.arrow_udf("array<long>")
    def subtree_keys_udf(htmls: pa.Array) -> pa.Array:
        keys = [
            sorted(set(map(_subtree_key, parse_outline(html.as_py())[1])))
            for html in htmls
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    with_host = pages.select(
        extract_host(url_column).alias("host"), null_to_empty(html_column).alias("html")
    )
    with_keys = with_host.filter("host != ''").select(
        "host", subtree_keys_udf("html").alias("keys")
    )
    distinct_pages = store(with_keys.distinct())
    recurring_subtrees = store(
        distinct_pages.select("host", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("pages"))
        .filter(
            F.col("pages") >= min(outside_content.min_pages, inside_content.min_pages)
        )
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    counts = F.col("pages"), F.col("host_pages")
    inside_reached = inside_content.reached(*counts)
    outside_reached = outside_content.reached(*counts)
    return (
        lookup(recurring_subtrees, host_page_counts, "host")
        .filter(F.when(F.col("key") < 0, inside_reached).otherwise(outside_reached))
        .groupBy("host")
        .agg(F.collect_list("key").alias("subtrees"))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column by applying `parse_main_text` to each full page with its host's template.

    Null or empty HTML yields empty text, pages with a null URL are parsed without a template, and
    duplicate rows get the same text.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array, subtrees: pa.Array) -> pa.Array:
        texts = [
            parse_main_text(h.as_py(), set(s.as_py() or ()))
            for h, s in zip(htmls, subtrees)
        ]
        return pa.array(texts, pa.string())

    rows = lookup(
        wrap_rows(pages, host=extract_host(url_column)), templates, "host", "left"
    )
    text = main_text_udf(null_to_empty(F.col(ROW_COLUMN)[html_column]), "subtrees")
    return unwrap_rows(rows.withColumn("text", text), "text")


def parse_main_text(html: str, template: Collection[int] = ()) -> str:
    """Return the page's text blocks joined by newlines, excluding `template` subtrees and boilerplate.

    If the page marks an article or main section, only that section is kept. Otherwise, link-only
    blocks are dropped as well.
    """
    blocks, subtrees = parse_outline(html)
    depth_deltas = [0] * (len(blocks) + 1)
    for subtree in subtrees:
        if _subtree_key(subtree) in template:
            depth_deltas[subtree.blocks.start] += 1
            depth_deltas[subtree.blocks.stop] -= 1
    content_blocks = [
        block for block, depth in zip(blocks, accumulate(depth_deltas)) if not depth
    ]
    zone = max([UNMARKED, *(block.zone for block in content_blocks)])
    return "\n".join(
        b.text
        for b in content_blocks
        if b.zone == zone and (zone >= MAIN or not b.only_links)
    )


def _subtree_key(subtree: Subtree) -> int:
    """Return the subtree's hash, bitwise inverted to a negative value inside marked content."""
    return ~subtree.digest if subtree.zone >= MAIN else subtree.digest
