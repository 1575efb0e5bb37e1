"""The product table: one document per link, upserted so that a page overwrites only the fields it provides."""

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.functions.text import parse_price
from martkeeper.operators.deltas import MergeRule
from martkeeper.operators.merge import upsert_documents, with_field_versions
from martkeeper.plans import defaults
from martkeeper.plans.products.crawl import find_reachable_pages
from martkeeper.plans.products.images import attach_crawl_downloads
from martkeeper.plans.products.pages import (
    filter_allowed_pages,
    filter_pages_by_seq,
    parse_products,
)
from martkeeper.sources import schemas
from martkeeper.sources.inputs import collect_control_rows, ensure_parallelism
from martkeeper.sources.published import Table, read_location
from martkeeper.sources.workspace import checkpoint

PRODUCT_COLUMNS = ["link", "name", "price", "price_raw", "images", "parameters"]
_SCHEMA = (
    "link string, name string, price double, price_raw string, images array<string>, image_paths array<string>, "
    "parameters array<struct<name string, value string>>, "
    "name_seq bigint, price_raw_seq bigint, images_seq bigint, parameters_seq bigint"
)
# Maps each field that a page may provide to the columns updated with it.
_FIELDS = {
    "name": ["name"],
    "price_raw": ["price_raw", "price"],
    "images": ["images", "image_paths"],
    "parameters": ["parameters"],
}
FIELD_BY_FIELD = MergeRule(
    ["link"],
    {
        column: f"max_by({column}, struct({field}_seq, _layer))"
        for field, columns in _FIELDS.items()
        for column in [*columns, f"{field}_seq"]
    },
)


def product_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _SCHEMA)


def _nullify_empty_images(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.withColumn(
        "images", F.expr("IF(size(images) > 0, images, NULL)")
    )


def aggregate_products(parsed_pages: DataFrame) -> DataFrame:
    """Merge ``parsed_pages`` into one record per product, regardless of input order.

    If a page has no name, price or images, the previous value is retained.
    """
    derived_columns = {
        "price": parse_price("price_raw"),
        "images": F.expr("coalesce(images, array())"),
    }
    return upsert_documents(
        None,
        _nullify_empty_images(parsed_pages).select("link", "seq", *_FIELDS),
        "link",
        "seq",
    ).withColumns(derived_columns)


def to_product_updates(parsed_pages: DataFrame) -> DataFrame:
    """Convert ``parsed_pages`` to updates. Merging them by ``FIELD_BY_FIELD`` is equivalent to ``aggregate_products``."""
    image_defaults = {
        "images": F.expr("coalesce(images, array())"),
        "image_paths": F.expr("CAST(NULL AS array<string>)"),
    }
    return with_field_versions(
        _nullify_empty_images(parsed_pages), _FIELDS, "seq"
    ).withColumns(image_defaults)


def load_crawls(
    spark: SparkSession,
    fetches_path: str,
    target: str,
    seeds: Sequence[str] | None = None,
    domain: str = defaults.SHOP_DOMAIN,
    origin: str = defaults.SHOP_ORIGIN,
    since: date = date.min,
    with_images: bool = False,
) -> Table:
    """Upsert the reachable products of each new or changed crawl on or after ``since`` into the table at ``target``.

    Crawls are traversed and parsed in one batch, then committed individually, each with a fingerprint of its fetches
    and settings. ``with_images`` restricts a page's images to those downloaded as of its crawl date.
    """
    fetches = read_location(spark, fetches_path, schemas.SITE_FETCHES)
    products = product_table(spark, target)
    fingerprints = _compute_crawl_fingerprints(
        fetches,
        [seeds and sorted(seeds), domain, origin, with_images],
        cumulative=with_images,
    )
    pending_dates = [
        day
        for day, fingerprint in fingerprints.items()
        if day >= since and products.notes.get(f"crawl {day}") != fingerprint
    ]
    if not pending_dates:
        return products

    pages = filter_allowed_pages(
        ensure_parallelism(
            fetches.where(F.col("crawl_date").isin(pending_dates)), "seq"
        ),
        domain,
    )
    updates = checkpoint(
        to_product_updates(
            parse_products(
                filter_pages_by_seq(pages, find_reachable_pages(pages, origin, seeds))
            )
        )
    )
    if with_images:
        updates = checkpoint(attach_crawl_downloads(updates, fetches))
    for day in pending_dates:
        products.merge(
            updates.where(F.col("crawl_date") == day),
            FIELD_BY_FIELD,
            {f"crawl {day}": fingerprints[day]},
        )
    return products


def _compute_crawl_fingerprints(
    fetches: DataFrame, settings: list, cumulative: bool
) -> dict[date, str]:
    """Return a hash of the settings and ``seq`` values for each crawl, in date order.

    If ``cumulative`` is set, each hash also covers all earlier crawls.
    """
    summaries = fetches.groupBy("crawl_date").agg(
        F.count("*"), F.bit_xor(F.xxhash64("seq"))
    )
    fingerprints, fingerprint = {}, ""
    for day, *summary in sorted(collect_control_rows(summaries, "crawls")):
        fingerprints[day] = fingerprint = hashlib.sha256(
            repr([settings, summary, cumulative and fingerprint]).encode()
        ).hexdigest()[:16]
    return fingerprints
