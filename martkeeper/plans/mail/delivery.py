"""Delivery reports over the event table. An email is identified by its message ID and recipient address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.sketches import distinct_sketch
from martkeeper.functions.text import (
    address_domain,
    first_address,
    get_json_string,
    without_query,
)
from martkeeper.operators.columns import with_computed_once
from martkeeper.operators.picks import top_n_per_key

MAIL_KEY = ["message_id", "address"]
_MILESTONES = ["accepted", "delivered", "opened", "clicked"]

_MAX_TRACKED_ITEMS = 20_000
_SKETCH_GROUPS = 256


def with_mail_keys(events: DataFrame) -> DataFrame:
    """Add the ``address`` and ``message_id`` parsed from each event. Either may be null."""
    message_id = get_json_string("message", "headers.message-id")
    return with_computed_once(
        events, message_id=message_id, address=first_address("recipient")
    )


def mail_events(events: DataFrame) -> DataFrame:
    """Return events with non-null mail keys, adding the key columns and, for accepted events, the envelope ``sender``."""
    keyed_events = with_mail_keys(events).where(
        "message_id IS NOT NULL AND address IS NOT NULL"
    )
    return keyed_events.withColumn(
        "sender",
        F.when(F.col("event") == "accepted", get_json_string("envelope", "sender")),
    )


def build_message_lifecycle(events: DataFrame) -> DataFrame:
    """Build one record per email with the earliest timestamp of each milestone, failure count and final status."""
    status_expr = "CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN failures > 0 THEN 'failed' ELSE 'unknown' END"
    return (
        mail_events(events)
        .groupBy(*MAIL_KEY)
        .agg(
            *(
                F.expr(f"min(IF(event = '{name}', event_time, NULL)) AS {name}_at")
                for name in _MILESTONES
            ),
            F.expr(
                "count(DISTINCT IF(event IN ('failed', 'rejected'), id, NULL)) AS failures"
            ),
        )
        .withColumn("status", F.expr(status_expr))
    )


def get_accepted_mails(events: DataFrame) -> DataFrame:
    """Return each accepted email with its ``sender`` and the earliest timestamp of each milestone."""
    return (
        mail_events(events.where(F.col("event").isin(_MILESTONES)))
        .groupBy(*MAIL_KEY)
        .agg(
            F.expr("min(sender) AS sender"),
            *(
                F.expr(f"min(IF(event = '{name}', event_time, NULL)) AS {name}_at")
                for name in _MILESTONES
            ),
        )
        .where("accepted_at IS NOT NULL")
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count the accepted emails that were eventually delivered, opened and clicked, by send date and sender."""
    return (
        get_accepted_mails(events)
        .groupBy(F.expr("CAST(accepted_at AS date) AS sent_date"), "sender")
        .agg(*(F.expr(f"count({name}_at) AS {name}") for name in _MILESTONES))
        .withColumn("open_rate", F.expr("opened / accepted"))
    )


def compute_domain_deliverability(events: DataFrame) -> DataFrame:
    """Count deliveries, failures and complaints by recipient domain and week. Weeks start on Monday."""
    outcomes = ["delivered", "failed", "complained"]
    return (
        events.where(F.col("event").isin(outcomes))
        .withColumns(
            {
                "domain": address_domain(first_address("recipient")),
                "day": F.expr("CAST(event_time AS date)"),
            }
        )
        .selectExpr("domain", "day - weekday(day) AS week_start", "event", "id")
        .where("domain IS NOT NULL")
        .distinct()
        .groupBy("domain", "week_start")
        .agg(*(F.expr(f"count_if(event = '{name}') AS {name}") for name in outcomes))
        .withColumn("failure_rate", F.expr("try_divide(failed, delivered + failed)"))
    )


def get_top_links(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the most clicked links per day, ignoring query strings. Ties are broken by link in ascending order."""
    click_counts = (
        events.where("event = 'clicked' AND url IS NOT NULL")
        .groupBy(
            F.expr("CAST(event_time AS date) AS click_date"),
            without_query("url").alias("link"),
        )
        .agg(F.expr("count(DISTINCT id) AS click_count"))
    )
    ranked = top_n_per_key(
        click_counts, ["click_date"], [F.desc("click_count"), "link"], places
    )
    return ranked.select("click_date", "place", "link", "click_count")


def estimate_recipient_reach(events: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct recipients for each day with deliveries.

    Builds one HyperLogLog sketch per day, then unions the daily sketches for each seven-day window.
    """
    return (
        events.where("event = 'delivered'")
        .select(
            F.expr("CAST(event_time AS date) AS day"),
            first_address("recipient").alias("address"),
        )
        .groupBy("day")
        .agg(distinct_sketch("address").alias("sketch"))
        .selectExpr("day", "sketch", "explode(sequence(day, day + 6)) AS event_date")
        .groupBy("event_date")
        .agg(
            F.expr(
                "max(IF(day = event_date, hll_sketch_estimate(sketch), 0)) AS day_recipients"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_recipients"),
        )
        .where("day_recipients > 0")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find addresses and domains with at least ``min_share`` of events. May include some down to 90% of that share.

    A single scan builds one frequent-items sketch per task. Only the sketches are shuffled, and they are merged in
    two stages. The error in each count is at most 3.5 / ``_MAX_TRACKED_ITEMS`` of the total event count.
    """
    threshold = 0.9 * min_share
    if min_share - threshold < 3.5 / _MAX_TRACKED_ITEMS:
        raise ValueError(f"the sketches are too coarse for a share of {min_share}")
    items = (
        events.select(first_address("recipient").alias("address"))
        .where("address IS NOT NULL")
        .withColumns(
            {
                "domain": address_domain("address"),
                "group": F.spark_partition_id() % _SKETCH_GROUPS,
            }
        )
        .unpivot("group", ["address", "domain"], "kind", "name")
    )
    # At most 1 / threshold items can reach the threshold, so taking twice that many includes them all.
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / threshold)})"
    return (
        items.groupBy("kind", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.expr("count(*) AS events"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.expr("sum(events) AS events"),
        )
        .selectExpr("kind", "events", f"inline({top_k_expr}) AS (name, approx_rows)")
        .where(f"name IS NOT NULL AND approx_rows >= {threshold} * events")
        .drop("events")
    )
