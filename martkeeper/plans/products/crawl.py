"""Compute the pages reachable from a crawl's seed URLs, and the frontier of URLs left to fetch."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.hierarchy import follow_chains
from martkeeper.operators.picks import first_per_key
from martkeeper.plans.products.pages import (
    IS_SUCCESSFUL_FETCH,
    LISTINGS_PATH,
    filter_listing_pages,
    next_url,
    parse_listings,
)
from martkeeper.sources.workspace import checkpoint

PAGE_KEY = ["crawl_date", "url"]


def category_pattern(origin: str) -> str:
    """Return a regex that matches the start of a listing URL and captures the category."""
    return rf"\A{re.escape(origin + LISTINGS_PATH)}([^/?#]+)/"


def find_reachable_pages(
    fetches: DataFrame, origin: str, seeds: Sequence[str] | None = None
) -> DataFrame:
    """Find, per crawl, the pages linked from product cards in the seed listings, following pagination.

    ``seeds`` defaults to the first page of every category. ``seq`` identifies a URL's first successful fetch,
    and ``hops`` is the minimum number of pagination steps to a listing that links to it.
    """
    pages = fetches.where(IS_SUCCESSFUL_FETCH)
    seed_url = F.regexp_replace("url", r"\?page=-?[0-9]+\z", "")
    matches_seed = (
        seed_url.rlike(category_pattern(origin) + r"\z")
        if seeds is None
        else seed_url.isin(list(seeds))
    )
    listings = checkpoint(
        first_per_key(
            parse_listings(pages.where(matches_seed), origin), PAGE_KEY, ["seq"]
        )
    )

    pagination_edges = listings.select(
        "crawl_date",
        F.col("url").alias("id"),
        next_url(seed_url).alias("next_id"),
        (seed_url == F.col("url")).alias("is_start"),
    )
    linked_urls = (
        listings.join(
            follow_chains(pagination_edges, ["crawl_date"]).withColumnRenamed(
                "id", "url"
            ),
            PAGE_KEY,
        )
        .selectExpr("crawl_date", "explode(product_urls) AS url", "hops")
        .groupBy(*PAGE_KEY)
        .agg(F.expr("min(hops) AS hops"))
    )
    return (
        pages.groupBy(*PAGE_KEY)
        .agg(F.expr("min(seq) AS seq"))
        .join(linked_urls, PAGE_KEY)
    )


def compute_frontier(fetches: DataFrame, origin: str) -> DataFrame:
    """Return, per crawl, the URLs linked from listings but never fetched successfully, with their attempt counts."""
    linked_urls = (
        parse_listings(filter_listing_pages(fetches, origin), origin)
        .select(
            "crawl_date",
            F.explode(F.array_append("product_urls", next_url())).alias("url"),
        )
        .where("url IS NOT NULL")
        .distinct()
    )
    fetch_stats = fetches.groupBy(*PAGE_KEY).agg(
        F.expr("count(*) AS attempts"),
        F.expr("max_by(status, seq) AS last_status"),
        F.expr(f"any({IS_SUCCESSFUL_FETCH}) AS fetched"),
    )
    return (
        linked_urls.join(fetch_stats, PAGE_KEY, "left")
        .where("fetched IS NOT TRUE")
        .drop("fetched")
        .fillna(0, ["attempts"])
    )
