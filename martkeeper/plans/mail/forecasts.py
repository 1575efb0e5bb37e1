"""Forecasts over mail events: open probability per email and hourly event volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkeeper.functions.times import timestamp_literal, seconds_between
from martkeeper.operators.joins import lookup_join
from martkeeper.plans.mail.delivery import MAIL_KEY, get_accepted_mails
from martkeeper.sources.inputs import create_control_table
from martkeeper.sources.workspace import checkpoint

HOURS_PER_WEEK = 168

# Prior strength: the number of emails at which a sender's own open rate and the global rate are weighted equally.
_SENDER_PRIOR_MAILS = 5
# Prior precision (inverse variance) of the per-address effects on the log-odds.
_ADDRESS_PRECISION = 1.5


def predict_open_probability(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on events before ``cutoff`` and predict the open probability (``score``) of each email sent since.

    The log-odds are the logit of the sender's smoothed open rate plus a per-address effect, estimated with one
    penalised Newton step. There may be billions of addresses, so the model is two lookup tables rather than a
    weight vector. The actual ``opened`` label is returned alongside the score.
    """
    mails = checkpoint(
        get_accepted_mails(events).select(
            *MAIL_KEY, "sender", "accepted_at", "opened_at"
        )
    )
    mails = mails.withColumn("cutoff", timestamp_literal(cutoff))
    training_data = mails.where("accepted_at < cutoff").withColumn(
        "hit", F.expr("IF(opened_at < cutoff, 1, 0)")
    )
    global_rate = training_data.selectExpr(
        "(coalesce(sum(hit), 0) + 1) / (count(*) + 2)"
    ).scalar()
    sender_stats = training_data.groupBy("sender").agg(
        F.expr("sum(hit) AS hits"), F.expr("count(*) AS mails")
    )

    def with_sender_rate(df: DataFrame) -> DataFrame:
        rate_expr = f"(coalesce(hits, 0) + {_SENDER_PRIOR_MAILS} * overall) / (coalesce(mails, 0) + {_SENDER_PRIOR_MAILS})"
        return (
            lookup_join(df, sender_stats, ["sender"])
            .withColumn("overall", global_rate)
            .withColumn("rate", F.expr(rate_expr))
        )

    effect = F.expr(
        f"sum(hit - rate) / (sum(rate * (1 - rate)) + {_ADDRESS_PRECISION}D) AS effect"
    )
    address_effects = with_sender_rate(training_data).groupBy("address").agg(effect)
    return lookup_join(
        with_sender_rate(mails.where("accepted_at >= cutoff")),
        address_effects,
        ["address"],
    ).selectExpr(
        *MAIL_KEY,
        "opened_at IS NOT NULL AS opened",
        "rate / (rate + (1 - rate) * exp(-coalesce(effect, 0))) AS score",
    )


def forecast_event_volume(
    events: DataFrame, cutoff: date, event_types: Sequence[str]
) -> DataFrame:
    """Return ``actual`` and ``expected`` hourly counts per event type for the week starting at ``cutoff``.

    The forecast distributes each weekday's average total over the event type's average hourly profile, both
    estimated from all days before the cutoff. The model is fitted twice: outliers far above the first fit are
    capped for the second, so that a past bulk send isn't forecast to recur.
    """
    hourly_counts = checkpoint(
        events.where(F.col("event").isin(*event_types))
        .withColumn(
            "hour",
            F.floor(
                seconds_between(timestamp_literal(cutoff), "event_time") / 3600
            ).cast("bigint"),
        )
        .where(f"hour < {HOURS_PER_WEEK}")
        .groupBy("event", "hour")
        .agg(F.expr("count(DISTINCT id) AS volume"))
    )
    # Hours are offsets from the cutoff. Every DataFrame below has at most one row per event type and hour. Past hours
    # without events have no row, but count as zeros because the means use the number of ``days`` since the first event.
    forecast_grid = create_control_table(
        events.sparkSession, [{"event": name} for name in event_types], "event string"
    ).selectExpr("event", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS hour")
    hourly_series = (
        forecast_grid.join(hourly_counts, ["event", "hour"], "full")
        .selectExpr("event", "hour", "coalesce(volume, 0) AS actual")
        .withColumns(
            {
                "clock": F.expr("pmod(hour, 24)"),
                "weekday": F.expr("pmod(floor(hour / 24), 7)"),
            }
        )
        .withColumn(
            "days",
            hourly_counts.selectExpr("greatest(-floor(min(hour) / 24), 0)").scalar(),
        )
        .repartition("event")
    )
    fitted = _with_expected_volume(
        _with_expected_volume(hourly_series, "actual"),
        "least(actual, expected + 3 * sqrt(expected) + 1)",
    )
    hour_start = F.timestamp_add("HOUR", "hour", timestamp_literal(cutoff)).alias(
        "hour_start"
    )
    return fitted.where("hour >= 0").select("event", hour_start, "actual", "expected")


def _with_expected_volume(hourly_series: DataFrame, volume_expr: str) -> DataFrame:
    """Set ``expected`` to the weekday mean times the hour-of-day factor, fitted on pre-cutoff ``volume_expr``."""
    historical_volume = F.expr(f"IF(hour < 0, {volume_expr}, NULL)")

    def mean_volume(hour_count_expr: str, *group_columns: str) -> Column:
        return F.try_divide(
            F.zeroifnull(
                F.sum(historical_volume).over(
                    Window.partitionBy("event", *group_columns)
                )
            ),
            F.expr(hour_count_expr),
        )

    levels = {
        "level": mean_volume("24 * days"),
        "weekday_level": mean_volume("24 * ((days + weekday) DIV 7)", "weekday"),
        "clock_level": mean_volume("days", "clock"),
    }
    expected_expr = (
        "coalesce(try_divide(coalesce(weekday_level, level) * clock_level, level), 0D)"
    )
    return hourly_series.withColumns(levels).withColumn(
        "expected", F.expr(expected_expr)
    )
