"""Filter and parse stored fetches into listing and product pages. The filters and parsers also support streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.functions.shop_html import listing_fields, product_fields
from martkeeper.functions.text import in_domain, parse_price, url_host
from martkeeper.operators.joins import prefilter_by_keys
from martkeeper.session import limit_arrow_batches
from martkeeper.sources import schemas
from martkeeper.sources.inputs import ensure_parallelism
from martkeeper.sources.published import read_location
from martkeeper.sources.workspace import checkpoint

IS_SUCCESSFUL_FETCH = "status = 200 AND html IS NOT NULL"
LISTINGS_PATH = "/catalogue/"
PRODUCTS_PATH = "/product/"


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    return ensure_parallelism(read_location(spark, path, schemas.SITE_FETCHES), "seq")


def filter_allowed_pages(fetches: DataFrame, domain: str) -> DataFrame:
    """Return the successful fetches from ``domain`` and its subdomains, with a ``host`` column."""
    return (
        fetches.where(IS_SUCCESSFUL_FETCH)
        .withColumn("host", url_host("url"))
        .where(in_domain("host", domain))
    )


def filter_listing_pages(fetches: DataFrame, origin: str) -> DataFrame:
    return fetches.where(IS_SUCCESSFUL_FETCH).where(
        F.col("url").startswith(origin + LISTINGS_PATH)
    )


def filter_product_pages(fetches: DataFrame, origin: str) -> DataFrame:
    return fetches.where(IS_SUCCESSFUL_FETCH).where(
        F.col("url").startswith(origin + PRODUCTS_PATH)
    )


def filter_pages_by_seq(pages: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the ``pages`` whose ``seq`` is in ``selected_keys``.

    Selecting keys from narrow rows first avoids parsing pages that would be discarded.
    """
    return prefilter_by_keys(pages, checkpoint(selected_keys.select("seq")), ["seq"])


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest fetch per URL. Only ``url`` and ``seq`` are shuffled to select them."""
    return filter_pages_by_seq(
        pages, pages.groupBy("url").agg(F.expr("max(seq) AS seq"))
    )


def parse_listings(pages: DataFrame, origin: str) -> DataFrame:
    """Extract each listing's ``product_urls`` and page numbers. ``next_page`` is null on the last page."""
    limit_arrow_batches(pages.sparkSession)
    return (
        pages.withColumn("listing", listing_fields("html"))
        .select(
            "seq",
            "crawl_date",
            "url",
            F.transform(
                "listing.paths", lambda path: F.concat(F.lit(origin), path)
            ).alias("product_urls"),
            _parse_page_number("listing.current").alias("current_page"),
            _parse_page_number("listing.total").alias("total_pages"),
        )
        .withColumn(
            "next_page",
            F.expr("IF(current_page < total_pages, current_page + 1L, NULL)"),
        )
    )


def _parse_page_number(column: str) -> Column:
    return F.regexp_extract(column, r"\A *([+-]?[0-9]+) *\z", 1).try_cast("int")


def next_url(first_page_url: Column | None = None) -> Column:
    """Build a parsed listing's next page URL. ``first_page_url`` defaults to its own URL without the query string."""
    base_url = (
        F.substring_index("url", "?", 1) if first_page_url is None else first_page_url
    )
    return F.concat(base_url, F.expr("'?page=' || next_page"))


def parse_products(pages: DataFrame) -> DataFrame:
    """Parse each product page into a record. ``price_raw`` preserves the price text even if it isn't numeric."""
    limit_arrow_batches(pages.sparkSession)
    return pages.withColumn("product", product_fields("html")).select(
        "seq",
        "crawl_date",
        "fetched_at",
        F.col("url").alias("link"),
        "product.name",
        parse_price("product.price_raw").alias("price"),
        "product.price_raw",
        "product.images",
        "product.parameters",
    )
