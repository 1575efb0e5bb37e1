"""DuckDB SQL equivalents of the mail queries, run against views named after the source tables."""

# Reformat the compact JSON in ``value``: add a space after each separator and escape non-ASCII characters.
_JSON_TEXT = r"""array_to_string(list_transform(
    regexp_extract_all(
        array_to_string(list_transform(
            regexp_extract_all(coalesce(value::VARCHAR, 'null'), '"(?:[^"\\]|\\.)*"|[^"]'),
            lambda token: IF(token IN (',', ':'), token || ' ', token)), ''),
        '[[:ascii:]]+|.'),
    lambda piece: CASE
        WHEN unicode(piece) < 128 THEN piece
        WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
        ELSE printf('\u%04x\u%04x', 55296 + ((unicode(piece) - 65536) >> 10), 56320 + (unicode(piece) & 1023))
    END), '')"""

_ITEMS = f"""
landed AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                   WHEN json_type(try_cast(body AS JSON), '$.items') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
              END AS fault
    FROM mail_pages),
items AS (
    SELECT page_no, poll_id, fetched_at, (generate_subscripts(members, 1) - 1)::INT AS pos, unnest(members) AS item
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.items[*]') AS members FROM landed WHERE fault IS NULL)),
nodes AS (
    SELECT page_no, pos, fetched_at, node.id AS place, node.key, node.value, node.fullkey,
           CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type
    FROM items, json_tree(item) node
    WHERE node.key IS NOT NULL AND NOT contains(regexp_replace(node.fullkey, '"[^"]*"', '', 'g'), '[')),
flat AS (
    SELECT *, IF(json_type = 'string', value ->> '$', NULL) AS string, {_JSON_TEXT} AS value_json,
           IF(json_type = 'array', coalesce(array_to_string(value ->> '$[*]', '|'), ''), NULL) AS joined
    FROM (SELECT *, count(*) OVER same AS occurrences FROM nodes
          WINDOW same AS (PARTITION BY page_no, pos, key) QUALIFY place = max(place) OVER same)),
checked AS (
    SELECT page_no, pos, poll_id, items.fetched_at,
           min(string) FILTER (key = 'id') AS id,
           min(string) FILTER (key = 'event') AS event,
           concat_ws('|', min(string) FILTER (key = 'recipient'), min(string) FILTER (key = 'recipients'),
                     min(joined) FILTER (key = 'recipient'), min(joined) FILTER (key = 'recipients')) AS recipient,
           min(string) FILTER (key = 'url') AS url,
           min(string) FILTER (key = 'ip') AS ip,
           make_timestamp(1000000 * floor(min(value_json) FILTER (key = 'timestamp' AND json_type = 'number')
                                          ::DOUBLE)::BIGINT) AS event_time,
           coalesce(min(value_json) FILTER (key = 'envelope'), '{{}}') AS envelope,
           coalesce(min(value_json) FILTER (key = 'message'), '{{}}') AS message,
           CASE WHEN min(json_type(item)) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN id IS NULL THEN 'bad_id'
                WHEN count(*) FILTER (key = 'event') = 0 THEN 'no_event'
                WHEN event_time IS NULL THEN 'bad_timestamp' END AS fault
    FROM items LEFT JOIN flat USING (page_no, pos) GROUP BY page_no, pos, poll_id, items.fetched_at),
valid AS (FROM checked WHERE fault IS NULL),
rejects AS (
    SELECT page_no, NULL::INT AS pos, poll_id, fault AS reason FROM landed WHERE fault IS NOT NULL
    UNION ALL SELECT page_no, pos, poll_id, fault FROM checked WHERE fault IS NOT NULL)"""

_EVENT = "id, event, recipient, url, ip, event_time, envelope, message"

EVENT_PAGES_SCAN = f"""
WITH {_ITEMS} SELECT page_no, pos, {_JSON_TEXT} AS payload FROM (SELECT *, item AS value FROM items)
"""

MAIL_EVENT_NORMALIZE = f"WITH {_ITEMS} SELECT page_no, pos, {_EVENT} FROM valid"

MAIL_PAYLOAD_FLATTEN = f"""
WITH {_ITEMS} SELECT page_no, pos, key AS field, value_json, occurrences::INT AS occurrences FROM flat
"""

MAIL_LOAD_REJECTS = f"WITH {_ITEMS} FROM rejects"

HIGH_WATER_MARK = """
SELECT max(event_time) AS mark, strftime(mark, '%a, %d %b %Y %H:%M:%S -0000') AS cursor FROM mail_events
"""

EVENTS_SINCE_MARK = f"""
FROM ({MAIL_EVENT_NORMALIZE}) WHERE event_time >= (SELECT coalesce(max(event_time), '-infinity') FROM mail_events)
"""

MAIL_EVENT_INGEST = f"""
WITH {_ITEMS},
batch AS (
    SELECT {_EVENT} FROM valid
    WHERE poll_id NOT IN (SELECT poll_id FROM rejects)
      AND event_time >= (SELECT coalesce(max(event_time), '-infinity') FROM mail_events)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_no DESC, pos DESC) = 1)
FROM batch UNION ALL SELECT {_EVENT} FROM mail_events ANTI JOIN batch USING (id)
"""

MAIL_EVENT_BACKFILL = f"""
WITH {_ITEMS} SELECT {_EVENT} FROM valid UNION ALL SELECT {_EVENT} FROM mail_events ANTI JOIN valid USING (id)
"""

MAIL_LATE_EVENT_AUDIT = f"""
WITH {_ITEMS},
unstored AS (
    SELECT id, max(event_time) AS event_time, min(fetched_at) AS first_fetched_at
    FROM valid ANTI JOIN mail_events USING (id) GROUP BY id)
SELECT unstored.*, date_diff('microsecond', event_time, mark) // 1000000 AS seconds_before_mark
FROM unstored JOIN ({HIGH_WATER_MARK}) ON event_time < mark
"""

MAIL_POLL_SUMMARY = f"""
WITH {_ITEMS},
ranked AS (
    SELECT *, fault IS NULL AND row_number() OVER (PARTITION BY id, fault ORDER BY page_no, pos) = 1 AS is_first
    FROM checked)
SELECT l.poll_id, count(DISTINCT page_no) AS pages, count(DISTINCT page_no) FILTER (l.fault IS NOT NULL) AS bad_pages,
       count(pos) - count(r.fault) AS valid_items, count(r.fault) AS invalid_items,
       count(*) FILTER (is_first) AS first_seen,
       max(date_diff('second', event_time, date_trunc('second', l.fetched_at))) FILTER (is_first) AS max_lag_seconds
FROM landed l LEFT JOIN ranked r USING (page_no) GROUP BY l.poll_id
"""

MAIL_PAYLOAD_SCHEMA_DRIFT = f"""
WITH {_ITEMS}
SELECT replace(fullkey[3:], '"', '') AS path, json_type, count(DISTINCT (page_no, pos)) AS item_count,
       item_count / (SELECT count(*) FROM items WHERE json_type(item) = 'OBJECT') AS item_share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes GROUP BY 1, 2
"""

MAIL_EVENT_KEYSET_PAGE = """
WITH page AS (
    SELECT (row_number() OVER (ORDER BY event_time, id) - 1)::INT AS pos, id, event_time
    FROM mail_events WHERE event_time >= DATE '2024-03-01' QUALIFY pos < 300)
SELECT *, (SELECT strftime(event_time, '%a, %d %b %Y %H:%M:%S -0000') FROM page WHERE pos = 299) AS next_cursor
FROM page
"""

MAIL_EVENT_COMPACTION = """
SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM mail_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, event, recipient, url, ip, envelope, message) = 1
"""

MAIL_EVENT_TEXT_EXPORT = """
SELECT coalesce(COLUMNS(*), '')
FROM (SELECT * REPLACE (strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time) FROM mail_events)
"""

ADDRESSED_EVENTS = """
SELECT *, lower(trim(split_part(recipient, '|', 1), ' ')) AS address,
       IF(contains(address, '@'), split_part(address, '@', -1), NULL) AS domain,
       try_cast(message AS JSON) -> '$.headers."message-id"' AS message_id_json,
       try_cast(envelope AS JSON) -> '$.sender' AS sender_json,
       IF(json_type(message_id_json) = 'VARCHAR', message_id_json ->> '$', NULL) AS message_id,
       IF(json_type(sender_json) = 'VARCHAR', sender_json ->> '$', NULL) AS sender
FROM mail_events WHERE address <> ''
"""

MAIL_MESSAGE_LIFECYCLE = f"""
SELECT message_id, address,
       min(event_time) FILTER (event = 'accepted') AS accepted_at,
       min(event_time) FILTER (event = 'delivered') AS delivered_at,
       min(event_time) FILTER (event = 'opened') AS opened_at,
       min(event_time) FILTER (event = 'clicked') AS clicked_at,
       count(DISTINCT id) FILTER (event IN ('failed', 'rejected')) AS failures,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN failures > 0 THEN 'failed' ELSE 'unknown' END AS status
FROM ({ADDRESSED_EVENTS}) WHERE message_id IS NOT NULL GROUP BY message_id, address
"""

MAIL_DAILY_FUNNEL = f"""
WITH mails AS (
    SELECT min(event_time::DATE) FILTER (event = 'accepted') AS sent_date,
           min(sender) FILTER (event = 'accepted') AS sender, list(event) AS events
    FROM ({ADDRESSED_EVENTS}) WHERE message_id IS NOT NULL GROUP BY message_id, address)
SELECT sent_date, sender, count(*) AS accepted, count(*) FILTER ('delivered' IN events) AS delivered,
       count(*) FILTER ('opened' IN events) AS opened, count(*) FILTER ('clicked' IN events) AS clicked,
       opened / accepted AS open_rate
FROM mails WHERE sent_date IS NOT NULL GROUP BY sent_date, sender
"""

MAIL_DOMAIN_DELIVERABILITY = f"""
SELECT domain, date_trunc('week', event_time)::DATE AS week_start,
       count(DISTINCT id) FILTER (event = 'delivered') AS delivered,
       count(DISTINCT id) FILTER (event = 'failed') AS failed,
       count(DISTINCT id) FILTER (event = 'complained') AS complained,
       failed / nullif(delivered + failed, 0) AS failure_rate
FROM ({ADDRESSED_EVENTS}) WHERE domain IS NOT NULL AND event IN ('delivered', 'failed', 'complained') GROUP BY 1, 2
"""

MAIL_TOP_LINKS = """
WITH clicks AS (
    SELECT event_time::DATE AS click_date, regexp_extract(url, '^[^?#]*') AS link, count(DISTINCT id) AS click_count
    FROM mail_events WHERE event = 'clicked' AND url IS NOT NULL GROUP BY ALL)
SELECT click_date, row_number() OVER (PARTITION BY click_date ORDER BY click_count DESC, link)::INT AS place,
       link, click_count
FROM clicks QUALIFY place <= 10
"""
