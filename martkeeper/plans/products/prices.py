"""Price change detection and price statistics per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.joins import lookup_join
from martkeeper.operators.ordered import SortedGroups, exact_medians
from martkeeper.plans.products.crawl import PAGE_KEY, category_pattern
from martkeeper.plans.products.pages import (
    IS_SUCCESSFUL_FETCH,
    filter_listing_pages,
    filter_pages_by_seq,
    parse_listings,
    parse_products,
)
from martkeeper.sources.workspace import checkpoint


def detect_price_changes(parsed_pages: DataFrame) -> DataFrame:
    """Return the parsed pages whose price differs from the previous non-null price for the same link."""
    priced_pages = checkpoint(
        parsed_pages.where("price IS NOT NULL").selectExpr(
            "seq", "link", "fetched_at", "price AS new_price"
        )
    )
    return (
        SortedGroups.of(priced_pages, ["link"], ["seq"])
        .with_previous("old_price", F.col("new_price"))
        .rows.where("new_price <> old_price")
        .select("seq", "link", "fetched_at", "old_price", "new_price")
        .withColumn("price_ratio", F.try_divide("new_price", "old_price"))
    )


def summarize_category_prices(fetches: DataFrame, origin: str) -> DataFrame:
    """Count the listed products per crawl and category, with the min, median and max of their latest prices."""
    category_key = ["crawl_date", "category"]
    listed_products = checkpoint(
        parse_listings(filter_listing_pages(fetches, origin), origin)
        .withColumn("category", F.regexp_extract("url", category_pattern(origin), 1))
        .where("category <> ''")
        .selectExpr(*category_key, "explode_outer(product_urls) AS url")
        .distinct()
    )
    pages = fetches.where(IS_SUCCESSFUL_FETCH)
    latest_fetches = (
        pages.groupBy(*PAGE_KEY)
        .agg(F.expr("max(seq) AS seq"))
        .join(listed_products.select(*PAGE_KEY).distinct(), PAGE_KEY)
    )
    prices = parse_products(filter_pages_by_seq(pages, latest_fetches)).selectExpr(
        "crawl_date", "link AS url", "price"
    )
    price_stats = exact_medians(
        lookup_join(listed_products, prices, PAGE_KEY, "inner"), category_key, "price"
    )
    return (
        listed_products.groupBy(*category_key)
        .agg(F.expr("count(url) AS products"))
        .join(price_stats, category_key, "left")
        .selectExpr(
            *category_key,
            "products",
            "coalesce(count, 0) AS priced",
            "min AS min_price",
            "median AS median_price",
            "max AS max_price",
        )
    )
