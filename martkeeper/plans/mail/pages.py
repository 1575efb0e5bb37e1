"""Parse landed API responses into event rows. All functions also support streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.functions import json_items
from martkeeper.functions.json_items import (
    as_epoch,
    as_joined_list,
    as_json,
    as_string,
    as_type_name,
)
from martkeeper.functions.times import from_epoch
from martkeeper.session import limit_arrow_batches

EVENT_COLUMNS = [
    "id",
    "event",
    "recipient",
    "url",
    "ip",
    "event_time",
    "envelope",
    "message",
]
POSITION_COLUMNS = ["page_no", "pos"]

_REQUIRED_FIELDS = {
    "id": ("id", as_string),
    "event_type": ("event", as_type_name),
    "epoch": ("timestamp", as_epoch),
}
_CONTENT_FIELDS = {
    "event": ("event", as_string),
    "url": ("url", as_string),
    "ip": ("ip", as_string),
    "recipient": ("recipient", as_string),
    "recipients": ("recipients", as_string),
    "recipient_list": ("recipient", as_joined_list),
    "recipients_list": ("recipients", as_joined_list),
    "envelope": ("envelope", as_json),
    "message": ("message", as_json),
}
_CONTENT_EXPRS = [
    "item.event",
    "concat_ws('|', item.recipient, item.recipients, item.recipient_list, item.recipients_list) AS recipient",
    "item.url",
    "item.ip",
    "coalesce(item.envelope, '{}') AS envelope",
    "coalesce(item.message, '{}') AS message",
]

_REJECT_REASON_SQL = """
    CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN NOT readable THEN 'bad_body'
         WHEN item.faulty_text IS NULL THEN NULL
         WHEN NOT startswith(item.faulty_text, '{') THEN 'not_object'
         WHEN item.id IS NULL THEN 'bad_id'
         WHEN item.event_type IS NULL THEN 'no_event'
         ELSE 'bad_timestamp'
    END AS reason"""
IS_EVENT = "pos IS NOT NULL AND reason IS NULL"
IS_REJECT = "reason IS NOT NULL"


def _explode_items(
    pages: DataFrame, parse_items: Callable[[Column], Column]
) -> DataFrame:
    """Explode pages into one row per ``item`` and ``pos``. An empty or unparseable page yields one row with nulls."""
    limit_arrow_batches(pages.sparkSession)
    page_columns = "page_no", "poll_id", "fetched_at", "status"
    return (
        pages.withColumn("items", parse_items(F.expr("IF(status = 200, body, NULL)")))
        .selectExpr(
            *page_columns,
            "items IS NOT NULL AS readable",
            "IF(items IS NULL, body, NULL) AS bad_body",
            "items"
        )
        .selectExpr(
            *page_columns,
            "readable",
            "bad_body",
            "posexplode_outer(items) AS (pos, item)"
        )
    )


def checked_items(pages: DataFrame, with_content: bool = True) -> DataFrame:
    """Parse and validate each item into an event row. Invalid items get a reject ``reason`` and their ``raw_text``.

    A page without items yields one row with a null ``pos``, plus a reason if it is unparseable. With
    ``with_content=False``, the only event columns are ``id`` and ``event_time``, which is cheaper.
    """
    optional_fields, content_exprs = (
        (_CONTENT_FIELDS, _CONTENT_EXPRS) if with_content else ({}, [])
    )
    validation_exprs = (
        _REJECT_REASON_SQL,
        "coalesce(item.faulty_text, bad_body) AS raw_text",
    )
    return (
        _explode_items(
            pages,
            lambda body: json_items.extract_item_fields(
                body, _REQUIRED_FIELDS, optional_fields
            ),
        )
        .withColumn("event_time", from_epoch(F.expr("CAST(item.epoch AS double)")))
        .selectExpr(
            *POSITION_COLUMNS,
            "poll_id",
            "fetched_at",
            *validation_exprs,
            "item.id",
            "event_time",
            *content_exprs
        )
    )


def normalize_events(pages: DataFrame) -> DataFrame:
    """Return the eight event columns for every valid item, with its page number and position."""
    return (
        checked_items(pages).where(IS_EVENT).select(*POSITION_COLUMNS, *EVENT_COLUMNS)
    )


def raw_items(pages: DataFrame) -> DataFrame:
    """Return every item in the parseable pages as a JSON string, including invalid items."""
    return (
        _explode_items(pages, json_items.item_texts)
        .where("pos IS NOT NULL")
        .selectExpr(*POSITION_COLUMNS, "item AS payload")
    )


def flattened_items(pages: DataFrame) -> DataFrame:
    """Return one row per item and key name at any depth, with its highest-precedence value and occurrence count."""
    return _explode_items(pages, json_items.item_entries).selectExpr(
        *POSITION_COLUMNS, "inline(item)"
    )


def path_counts(pages: DataFrame) -> DataFrame:
    """Return the ``item_count`` per page, dotted key ``path`` and ``json_type``. A null path counts all object items."""
    limit_arrow_batches(pages.sparkSession)
    return pages.where("status = 200").select(
        "fetched_at", F.inline(json_items.count_key_paths("body"))
    )
