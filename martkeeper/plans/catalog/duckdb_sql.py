"""DuckDB reference queries for the catalog results, run against views named after the tables."""

_EXPORTS = """
folders AS (SELECT DISTINCT * FROM bi_folders),
latest_folders AS (FROM folders WHERE export_date = (SELECT max(export_date) FROM folders)),
days AS (SELECT export_date, count(*) FILTER (name = 'Shared') AS roots FROM folders GROUP BY ALL),
applied AS (SELECT export_date FROM days WHERE roots = 1),
beneath(export_date, folder_id, depth) AS (
    SELECT export_date, id, 0 FROM folders SEMI JOIN applied USING (export_date) WHERE name = 'Shared'
    UNION ALL
    SELECT f.export_date, f.id, depth + 1
    FROM beneath b JOIN folders f ON f.export_date = b.export_date AND f.parent_id = b.folder_id
    WHERE f.name IS DISTINCT FROM 'Shared'),
listings AS (
    SELECT export_date, folder_id, pos, entry.id AS dashboard_id, entry.title AS dashboard_name,
           CASE WHEN entry.owner IS NULL THEN 'unknown_user' WHEN staff.name IS NULL THEN 'no_employee'
                ELSE 'matched' END AS owner_status,
           CASE owner_status WHEN 'unknown_user' THEN [] WHEN 'no_employee' THEN ['unknown@corp.example']
                ELSE [staff.email] END AS creator
    FROM (SELECT export_date, id AS folder_id, (generate_subscripts(dashboards, 1) - 1)::INT AS pos,
                 unnest(dashboards) AS entry FROM folders)
    LEFT JOIN (SELECT name, min(email) AS email FROM employees WHERE active GROUP BY name) staff
        ON staff.name = entry.owner.display_name
    WHERE entry.id IS NOT NULL),
members AS (
    SELECT export_date, id AS dashboard_id, generate_subscripts(dashboard_elements, 1) AS pos,
           unnest(dashboard_elements) AS e
    FROM bi_dashboards),
marts AS (SELECT DISTINCT name AS mart_name FROM check_config WHERE kind = 'mart'),
answers AS (
    SELECT query_id AS sql_query_id, list(mart_name ORDER BY mart_name) FILTER (mart_name IS NOT NULL) AS used
    FROM (SELECT query_id, upper(sql_text) AS text FROM bi_queries WHERE NOT failed)
    LEFT JOIN marts ON contains(text, mart_name) GROUP BY query_id),
sourced AS (
    SELECT export_date, dashboard_id, e, e.id AS element_id, e.title AS element_title,
           CASE WHEN e.look IS NOT NULL THEN 'look' WHEN e.query IS NOT NULL THEN 'query'
                WHEN e.result_maker.filterables IS NOT NULL THEN 'filterables' ELSE 'none' END AS source,
           CASE source WHEN 'look' THEN [{'model': e.look.query.model, 'view': e.look.query.view}]
                WHEN 'query' THEN [e.query] ELSE coalesce(e.result_maker.filterables, []) END AS feeds,
           list_transform(feeds, lambda feed: feed.model) AS element_model,
           list_transform(feeds, lambda feed: feed.view) AS element_view,
           IF(list_contains(element_model, 'warehouse'), coalesce(e.query_id, e.look.query.id), NULL) AS sql_query_id
    FROM members WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, dashboard_id, e.id ORDER BY pos) = 1),
elements AS (
    SELECT s.*, s.sql_query_id IS NOT NULL AND a.sql_query_id IS NULL AS sql_error,
           coalesce(used, []) AS element_uses_marts
    FROM sourced s LEFT JOIN answers a ON a.sql_query_id = s.sql_query_id),
latest_elements AS (FROM elements WHERE export_date = (SELECT max(export_date) FROM bi_dashboards)),
uses AS (SELECT dashboard_id, sql_query_id, unnest(element_uses_marts) AS mart_name FROM latest_elements)"""

# The dashboard and element table states as of each applied export date, and each alert's deletion date.
_STATES = f"""{_EXPORTS},
dashboard_snapshots AS (
    FROM listings SEMI JOIN beneath USING (export_date, folder_id)
    QUALIFY row_number() OVER (PARTITION BY export_date, dashboard_id ORDER BY folder_id, pos) = 1),
element_snapshots AS (FROM elements SEMI JOIN dashboard_snapshots USING (export_date, dashboard_id)),
dashboard_states AS (
    SELECT a.export_date AS as_of, dashboard_id, dashboard_name, creator, s.export_date::TIMESTAMP AS updated_at,
           nullif(as_of, s.export_date)::TIMESTAMP AS replaced_at
    FROM applied a JOIN dashboard_snapshots s ON s.export_date <= a.export_date
    QUALIFY s.export_date = max(s.export_date) OVER (PARTITION BY as_of, dashboard_id)),
element_states AS (
    SELECT a.export_date AS as_of, dashboard_id, element_id, element_title, element_model, element_view,
           element_uses_marts, s.export_date::TIMESTAMP AS updated_at,
           nullif(as_of, s.export_date)::TIMESTAMP AS replaced_at
    FROM applied a JOIN element_snapshots s ON s.export_date <= a.export_date
    QUALIFY s.export_date = max(s.export_date) OVER (PARTITION BY as_of, dashboard_id, element_id)),
alert_ends AS (
    SELECT *, least(
        (SELECT min(as_of) FROM dashboard_states s WHERE s.dashboard_id = a.dashboard_id AND replaced_at IS NOT NULL),
        (SELECT min(as_of) FROM element_states WHERE element_id = alert_element_id AND replaced_at IS NOT NULL)
    ) AS deleted_on
    FROM bi_alerts a)"""

ROOT_FOLDER_RESOLVE = """
SELECT export_date, wanted AS name, count(DISTINCT id) FILTER (f.name = wanted) AS matches,
       CASE WHEN matches = 0 THEN 'missing' WHEN matches = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       IF(matches = 1, min(id) FILTER (f.name = wanted), NULL) AS folder_id
FROM bi_folders f, unnest(['Shared', 'Users', 'Archive', 'Board room']) names(wanted) GROUP BY export_date, wanted
"""

FOLDER_DESCENDANTS = f"WITH RECURSIVE {_EXPORTS} FROM beneath"

_ANCESTORS = """
ancestors(folder_id, ancestor_id, next_id) AS (
    SELECT id, id, parent_id FROM latest_folders
    UNION SELECT folder_id, id, parent_id FROM ancestors JOIN latest_folders ON id = next_id)"""

FOLDER_TREE_AUDIT = f"""
WITH RECURSIVE {_EXPORTS}, {_ANCESTORS}
SELECT folder_id,
       CASE WHEN bool_or(next_id IS NULL) THEN 'rooted' WHEN bool_or(parent.id IS NULL) THEN 'orphaned'
            WHEN bool_or(next_id = folder_id) THEN 'in_cycle' ELSE 'under_cycle' END AS status,
       min(ancestor_id) FILTER (parent.id IS NULL) AS top_id, IF(top_id IS NULL, NULL, count(*) - 1)::INT AS depth
FROM ancestors LEFT JOIN latest_folders parent ON parent.id = next_id GROUP BY folder_id
"""

FOLDER_DASHBOARD_ROLLUP = f"""
WITH RECURSIVE {_EXPORTS}, {_ANCESTORS}
SELECT ancestor_id AS folder_id, count(DISTINCT a.folder_id) AS subtree_folders,
       count(DISTINCT dashboard_id) FILTER (a.folder_id = ancestor_id) AS own_dashboards,
       count(DISTINCT dashboard_id) AS subtree_dashboards
FROM ancestors a LEFT JOIN (FROM listings SEMI JOIN latest_folders USING (export_date)) l ON l.folder_id = a.folder_id
GROUP BY ancestor_id
"""

DASHBOARD_CREATORS = f"""
WITH RECURSIVE {_EXPORTS}
SELECT folder_id, pos, dashboard_id, dashboard_name, creator, owner_status
FROM listings SEMI JOIN latest_folders USING (export_date)
"""

EMPLOYEE_DIRECTORY = """
SELECT name, first(email ORDER BY email NULLS LAST) AS email, count(*) AS namesakes
FROM employees WHERE active AND name IS NOT NULL GROUP BY name
"""

ELEMENT_SOURCES = f"""
WITH RECURSIVE {_EXPORTS} SELECT dashboard_id, element_id, source, element_model, element_view FROM latest_elements
"""

ELEMENT_MART_LINEAGE = f"""
WITH RECURSIVE {_EXPORTS}
SELECT dashboard_id, element_id, sql_query_id, sql_error, element_uses_marts FROM latest_elements
"""

ELEMENT_SQL_LOOKUP = f"""
SELECT dashboard_id, element_id, sql_query_id, coalesce(sql_text, '') AS sql_text, sql_error
FROM ({ELEMENT_MART_LINEAGE}) LEFT JOIN bi_queries ON query_id = sql_query_id AND NOT failed
"""

ELEMENT_SCAN_RESUME = f"""
WITH RECURSIVE {_EXPORTS},
staged AS (
    FROM elements
    WHERE export_date = (SELECT DISTINCT export_date FROM bi_dashboards ORDER BY 1 DESC LIMIT 1 OFFSET 1))
SELECT dashboard_id, element_id, element_title, element_uses_marts, export_date
FROM (FROM staged UNION ALL FROM latest_elements ANTI JOIN staged USING (element_id))
"""

ELEMENT_CHANGE_LOG = f"""
WITH RECURSIVE {_EXPORTS},
steps AS (
    SELECT lag(export_date) OVER (ORDER BY export_date) AS earlier, export_date AS later
    FROM (SELECT DISTINCT export_date FROM bi_dashboards) QUALIFY earlier IS NOT NULL),
olds AS (SELECT later, dashboard_id, element_id, e AS was FROM sourced JOIN steps ON export_date = earlier),
news AS (SELECT later, dashboard_id, element_id, e AS became FROM sourced JOIN steps ON export_date = later)
SELECT later AS export_date, dashboard_id, element_id,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       was.title AS old_title, became.title AS new_title
FROM olds FULL JOIN news USING (later, dashboard_id, element_id) WHERE to_json(was) IS DISTINCT FROM to_json(became)
"""

MART_USAGE_SUMMARY = f"""
WITH RECURSIVE {_EXPORTS}
SELECT mart_name, count(dashboard_id) AS elements, count(DISTINCT dashboard_id) AS dashboards,
       count(DISTINCT sql_query_id) AS queries
FROM marts LEFT JOIN uses USING (mart_name) GROUP BY mart_name
"""

MART_CO_USAGE = f"""
WITH RECURSIVE {_EXPORTS},
readers AS (
    SELECT *, count(*) OVER (PARTITION BY mart_name) AS total FROM (SELECT DISTINCT dashboard_id, mart_name FROM uses))
SELECT a.mart_name AS mart_a, b.mart_name AS mart_b, count(*) AS dashboards,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM readers a JOIN readers b ON a.dashboard_id = b.dashboard_id AND a.mart_name < b.mart_name
GROUP BY a.mart_name, b.mart_name, a.total, b.total
"""

LINEAGE_PARTIAL_MATCHES = """
WITH hits AS MATERIALIZED (
    SELECT DISTINCT query_id, name AS mart_name, text
    FROM (SELECT query_id, upper(sql_text) AS text FROM bi_queries WHERE NOT failed)
    JOIN check_config ON kind = 'mart' AND contains(text, name))
SELECT query_id, mart_name FROM hits
WHERE NOT regexp_matches(text, '(^|[^A-Z0-9_])' || regexp_escape(mart_name) || '($|[^A-Z0-9_])')
"""

DASHBOARD_QUERY_GROUPS = """
WITH RECURSIVE latest AS (FROM bi_dashboards WHERE export_date = (SELECT max(export_date) FROM bi_dashboards)),
uses AS (
    SELECT DISTINCT id, coalesce(e.query_id, e.look.query.id) AS query_id
    FROM (SELECT id, unnest(dashboard_elements) AS e FROM latest)),
labels(id, label) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM latest
    UNION ALL
    SELECT other.id, min(changed.label)
    FROM labels changed JOIN uses own ON own.id = changed.id JOIN uses other ON other.query_id = own.query_id
    JOIN recurring.labels known ON known.id = other.id
    WHERE changed.label < known.label GROUP BY other.id)
SELECT id AS dashboard_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
"""

DASHBOARD_SNAPSHOT_SYNC = f"""
WITH RECURSIVE {_STATES}
SELECT * EXCLUDE (as_of) FROM dashboard_states WHERE as_of = (SELECT max(export_date) FROM applied)
"""

ELEMENT_SNAPSHOT_SYNC = f"""
WITH RECURSIVE {_STATES}
SELECT * EXCLUDE (as_of) FROM element_states WHERE as_of = (SELECT max(export_date) FROM applied)
"""

RETIRED_ALERT_PURGE = f"""
WITH RECURSIVE {_STATES} SELECT * EXCLUDE (deleted_on) FROM alert_ends WHERE deleted_on IS NULL
"""

CATALOG_DAILY_REFRESH = f"""
WITH RECURSIVE {_STATES},
runs AS (SELECT *, max(export_date) FILTER (roots = 1) OVER (ORDER BY export_date) AS stored FROM days)
SELECT export_date, CASE roots WHEN 0 THEN 'root_missing' WHEN 1 THEN 'published' ELSE 'root_ambiguous' END AS status,
       (SELECT count(*) - count(replaced_at) FROM dashboard_states WHERE as_of = stored) AS live_dashboards,
       (SELECT count(replaced_at) FROM dashboard_states WHERE as_of = stored) AS retired_dashboards,
       (SELECT count(*) - count(replaced_at) FROM element_states WHERE as_of = stored) AS live_elements,
       (SELECT count(replaced_at) FROM element_states WHERE as_of = stored) AS retired_elements,
       (SELECT count(*) FROM alert_ends WHERE coalesce(deleted_on, 'infinity') > export_date) AS alerts_left
FROM runs
"""
