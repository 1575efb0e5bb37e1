"""Streaming loads: mail pages into the event table, and crawled pages into the product table."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from martkeeper.operators.deltas import MergeRule
from martkeeper.operators.picks import last_per_key
from martkeeper.plans import defaults
from martkeeper.plans.mail.load import STORED_COLUMNS, EventStore
from martkeeper.plans.mail.pages import (
    IS_EVENT,
    IS_REJECT,
    POSITION_COLUMNS,
    checked_items,
)
from martkeeper.plans.products.catalog import (
    FIELD_BY_FIELD,
    to_product_updates,
    product_table,
)
from martkeeper.plans.products.pages import parse_products, filter_product_pages
from martkeeper.sources.published import Table
from martkeeper.streaming.change_log import Changes, follow

_KEEP_LATEST_RULE = MergeRule(["id"], rank=", ".join([*POSITION_COLUMNS, "_layer"]))


def upsert_events(pages: DataFrame, root: str, every: timedelta | None = None) -> Table:
    """Upsert events, including late ones, from a stream of landed pages into ``mail_events`` under ``root``.

    Each loaded row stores its source page and position, so that an out-of-order page can't overwrite
    newer data; the table's initial rows have neither. Records that can't be loaded are quarantined in
    ``mail_quarantine``.
    """
    store = EventStore(pages.sparkSession, root)

    def upsert_batch(batch: DataFrame, notes: Mapping) -> None:
        store.events.merge(
            last_per_key(batch.select(*STORED_COLUMNS), ["id"], POSITION_COLUMNS),
            _KEEP_LATEST_RULE,
            notes,
        )

    def publish(changes: Changes) -> None:
        changes.where(IS_REJECT).append_to(store.quarantine)
        changes.where(IS_EVENT).apply(store.events, upsert_batch)

    follow(checked_items(pages), root, publish, every)
    return store.events


def upsert_products(
    fetches: DataFrame,
    root: str,
    origin: str = defaults.SHOP_ORIGIN,
    every: timedelta | None = None,
) -> Table:
    """Upsert products from a stream of fetches, keeping existing values for fields missing from a newer page."""
    products = product_table(fetches.sparkSession, f"{root}/products")
    updates = to_product_updates(parse_products(filter_product_pages(fetches, origin)))
    follow(
        updates,
        root,
        lambda changes: changes.merge_into(products, FIELD_BY_FIELD),
        every,
    )
    return products
