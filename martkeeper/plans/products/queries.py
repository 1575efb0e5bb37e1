"""Product jobs and reports for the data directory ``sf_dir``. Jobs write to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from martkeeper.plans.defaults import SHOP_DOMAIN, SHOP_ORIGIN
from martkeeper.plans.products import catalog, crawl, images, pages, price_model, prices
from martkeeper.sources.inputs import read_table, table_path
from martkeeper.sources.workspace import create_workspace


def _read_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.read_fetches(spark, table_path(spark, sf_dir, "site_fetches"))


def _read_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.parse_listings(
        pages.filter_listing_pages(_read_fetches(spark, sf_dir), SHOP_ORIGIN),
        SHOP_ORIGIN,
    )


def _read_all_product_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.parse_products(
        pages.filter_product_pages(_read_fetches(spark, sf_dir), SHOP_ORIGIN)
    )


def _read_latest_product_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.parse_products(
        pages.get_latest_pages(
            pages.filter_product_pages(_read_fetches(spark, sf_dir), SHOP_ORIGIN)
        )
    )


def product_catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all stored crawls and return the product table."""
    products = catalog.load_crawls(
        spark,
        table_path(spark, sf_dir, "site_fetches"),
        create_workspace(spark, "products"),
    )
    return products.read().select(*catalog.PRODUCT_COLUMNS)


def product_catalog_image_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all stored crawls and their downloaded images, and return the product table with image paths."""
    fetches_path = table_path(spark, sf_dir, "site_fetches")
    target_path = create_workspace(spark, "products")
    products = catalog.load_crawls(
        spark, fetches_path, target_path, with_images=True
    ).read()
    return products.select(
        "link", "name", "price", "price_raw", "images", "image_paths", "parameters"
    )


def document_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all fetched product pages into product records, including products no longer linked from a listing."""
    return catalog.aggregate_products(_read_all_product_pages(spark, sf_dir)).select(
        *catalog.PRODUCT_COLUMNS
    )


def allowed_site_pages(
    spark: SparkSession, sf_dir: str, domain: str = SHOP_DOMAIN
) -> DataFrame:
    """Return the pages fetched from the shop's domain and subdomains."""
    return pages.filter_allowed_pages(
        read_table(spark, sf_dir, "site_fetches"), domain
    ).select("seq", "url", "host", "html")


def listing_product_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the product links from every fetched listing."""
    links = _read_listings(spark, sf_dir).selectExpr(
        "seq", "url", "posexplode(product_urls) AS (pos, product_url)"
    )
    return links.select("seq", "pos", "url", "product_url")


def listing_next_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current page, total page count and next-page URL of each fetched listing."""
    listings = _read_listings(spark, sf_dir).withColumn("next_url", pages.next_url())
    return listings.select("seq", "url", "current_page", "total_pages", "next_url")


def reachable_product_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product pages reachable through category pagination in each crawl."""
    return crawl.find_reachable_pages(_read_fetches(spark, sf_dir), SHOP_ORIGIN)


def crawl_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the URLs to resume each crawl from."""
    return crawl.compute_frontier(_read_fetches(spark, sf_dir), SHOP_ORIGIN)


def product_page_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the name, price and large images from every fetched product page."""
    return _read_all_product_pages(spark, sf_dir).select(
        "seq", "link", "name", "price", "price_raw", "images"
    )


def product_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the attributes from the definition lists of every fetched product page."""
    attributes = _read_all_product_pages(spark, sf_dir).selectExpr(
        "seq", "link", "inline(parameters)"
    )
    return attributes.select("seq", "name", "link", "value")


def image_request_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the images to download for each product's latest page."""
    return images.build_request_manifest(_read_latest_product_pages(spark, sf_dir))


def image_results_attach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's successfully downloaded images and their storage paths."""
    return images.attach_download_results(
        _read_latest_product_pages(spark, sf_dir),
        read_table(spark, sf_dir, "site_fetches"),
    )


def product_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price changes between consecutive fetches. The product table keeps only the latest price."""
    return prices.detect_price_changes(_read_all_product_pages(spark, sf_dir))


def category_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the size and price range of each category in each crawl."""
    return prices.summarize_category_prices(_read_fetches(spark, sf_dir), SHOP_ORIGIN)


def product_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's estimated price along with its listed price, if any."""
    return price_model.estimate_prices(_read_latest_product_pages(spark, sf_dir))
