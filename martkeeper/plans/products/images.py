"""Build download requests for product images and join the download results to products."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.text import has_scheme
from martkeeper.operators.joins import lookup_join


def build_request_manifest(products: DataFrame) -> DataFrame:
    """Build one download request per product image. URLs without a scheme are skipped, leaving gaps in ``pos``."""
    return products.selectExpr("link", "posexplode(images) AS (pos, image_url)").where(
        has_scheme("image_url")
    )


def attach_download_results(products: DataFrame, fetches: DataFrame) -> DataFrame:
    """Filter each product's ``images`` to those whose latest download succeeded, and add their ``image_paths``.

    If none of a product's images were ever requested, ``images`` is unchanged and ``image_paths`` is null.
    """
    return _join_downloads(
        products.withColumn("crawl_date", F.lit(date.max)), "link", fetches
    )


def attach_crawl_downloads(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Like ``attach_download_results``, but for parsed pages as of their crawl date. Other columns are preserved."""
    return pages.drop("images", "image_paths").join(
        _join_downloads(pages, "seq", fetches), "seq"
    )


def _join_downloads(pages: DataFrame, key: str, fetches: DataFrame) -> DataFrame:
    # Both collected lists are bounded: one entry per crawl for each URL, and a single page's images after the join.
    download_results = (
        fetches.groupBy("url", "crawl_date")
        .agg(
            F.expr(
                "max(struct(seq, crawl_date, IF(status = 200, stored_path, NULL) AS path)) AS result"
            )
        )
        .groupBy("url")
        .agg(F.expr("collect_list(result) AS results"))
    )
    return (
        lookup_join(
            pages.selectExpr(
                key, "crawl_date", "posexplode_outer(images) AS (pos, url)"
            ),
            download_results,
            ["url"],
        )
        .withColumn(
            "result",
            F.expr(
                "array_max(filter(results, known -> known.crawl_date <= crawl_date))"
            ),
        )
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(IF(pos IS NULL, NULL, struct(pos, url, result.path)))) AS listed"
            ),
            F.expr("count(result) > 0 AS requested"),
        )
        .withColumn("stored", F.expr("filter(listed, image -> image.path IS NOT NULL)"))
        .selectExpr(
            key,
            "IF(requested, stored.url, listed.url) AS images",
            "IF(requested, stored.path, NULL) AS image_paths",
        )
    )
