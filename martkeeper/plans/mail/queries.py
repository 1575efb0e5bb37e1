"""Mail jobs and reports over the data directory ``sf_dir``. Jobs write to a new workspace, never to ``sf_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.plans.mail import audits, delivery, forecasts, load, pages
from martkeeper.sources.exports import read_delimited
from martkeeper.sources.inputs import read_table, table_path
from martkeeper.sources.workspace import create_workspace

LEARN_UNTIL = date(2024, 3, 11)
FORECAST_TYPES = ("accepted", "delivered", "failed", "opened", "clicked")


def _read_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "mail_events")


def _read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load.read_pages(spark, table_path(spark, sf_dir, "mail_pages"))


def _create_event_store(spark: SparkSession, sf_dir: str) -> load.EventStore:
    store = load.EventStore(spark, create_workspace(spark, "mail"))
    store.events.start_from(table_path(spark, sf_dir, "mail_events"))
    return store


def mail_event_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one incremental load of the landed pages and return the event table."""
    store = _create_event_store(spark, sf_dir)
    store.ingest(table_path(spark, sf_dir, "mail_pages"))
    return store.events.read().select(*pages.EVENT_COLUMNS)


def mail_event_ingest_by_poll(
    spark: SparkSession, sf_dir: str, runs: int = 3
) -> DataFrame:
    """Load all polls in order over several runs and return the event table with each row's source ``poll_id``."""
    store = _create_event_store(spark, sf_dir)
    landing = table_path(spark, sf_dir, "mail_pages")
    probabilities = [run / runs for run in range(1, runs)]
    for page_no in read_table(spark, sf_dir, "mail_pages").approxQuantile(
        "page_no", probabilities, 0.01
    ):
        store.ingest(landing, by_poll=True, hold_back=F.col("first_page") > page_no)
    store.ingest(landing, by_poll=True)
    return store.events.read().select(*pages.EVENT_COLUMNS, "poll_id")


def mail_event_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all landed events, ignoring the watermark, and return the event table."""
    store = _create_event_store(spark, sf_dir)
    store.backfill(table_path(spark, sf_dir, "mail_pages"))
    return store.events.read().select(*pages.EVENT_COLUMNS)


def mail_event_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the event table to one row per id and return it."""
    return _create_event_store(spark, sf_dir).compact()


def mail_load_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the pages and items that would cause their poll to be rejected."""
    store = load.EventStore(spark, create_workspace(spark, "mail"))
    store.quarantine_rejects(
        pages.checked_items(_read_pages(spark, sf_dir), with_content=False)
    )
    return store.quarantine.read().drop("raw_text")


def mail_event_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the event table as comma-separated text and read it back."""
    export_dir = create_workspace(spark, "export")
    load.export_text(_read_events(spark, sf_dir), export_dir)
    return read_delimited(spark, export_dir, pages.EVENT_COLUMNS)


def event_pages_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every landed item as a JSON string, with its page number and position."""
    return pages.raw_items(_read_pages(spark, sf_dir))


def mail_event_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize every valid landed item into an event row."""
    return pages.normalize_events(_read_pages(spark, sf_dir))


def mail_payload_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every landed item, showing name collisions between nested keys."""
    return pages.flattened_items(_read_pages(spark, sf_dir))


def high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the watermark timestamp and the API cursor for the next poll."""
    return load.get_high_water_mark(_read_events(spark, sf_dir))


def events_since_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landed events at or after the incremental load watermark."""
    return load.filter_since_watermark(
        pages.normalize_events(_read_pages(spark, sf_dir)), _read_events(spark, sf_dir)
    )


def mail_late_event_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving events that only a backfill would load."""
    return audits.find_late_events(
        _read_pages(spark, sf_dir), _read_events(spark, sf_dir)
    )


def mail_poll_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each poll's fetched volume, new events and lag."""
    return audits.summarize_polls(_read_pages(spark, sf_dir))


def mail_payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile schema drift: which keys and types the API has sent, how often and when."""
    return audits.profile_schema_drift(_read_pages(spark, sf_dir))


def mail_event_keyset_page(
    spark: SparkSession, sf_dir: str, cursor: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return one page of stored events starting at ``cursor``, with the next page's cursor."""
    return load.get_keyset_page(_read_events(spark, sf_dir), cursor)


def mail_message_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one delivery record per message and recipient."""
    return delivery.build_message_lifecycle(_read_events(spark, sf_dir))


def mail_daily_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted, delivered, opened and clicked emails per day and sender."""
    return delivery.compute_daily_funnel(_read_events(spark, sf_dir))


def mail_domain_deliverability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize deliveries, failures and complaints per recipient domain and week."""
    return delivery.compute_domain_deliverability(_read_events(spark, sf_dir))


def mail_top_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most clicked links per day."""
    return delivery.get_top_links(_read_events(spark, sf_dir))


def approx_recipient_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct recipients reached per day and trailing week."""
    return delivery.estimate_recipient_reach(_read_events(spark, sf_dir))


def approx_heavy_recipients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: addresses and domains with an outsized share of events, e.g. due to mail loops."""
    return delivery.find_heavy_hitters(_read_events(spark, sf_dir))


def mail_open_model(
    spark: SparkSession, sf_dir: str, cutoff: date = LEARN_UNTIL
) -> DataFrame:
    """Return the predicted open probability and actual outcome for every email on or after ``cutoff``."""
    return forecasts.predict_open_probability(_read_events(spark, sf_dir), cutoff)


def mail_volume_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = LEARN_UNTIL
) -> DataFrame:
    """Compare forecast and actual event counts per type and hour of the week starting at ``cutoff``.

    A gap between them suggests a stalled load.
    """
    return forecasts.forecast_event_volume(
        _read_events(spark, sf_dir), cutoff, FORECAST_TYPES
    )
