"""DuckDB SQL equivalents of the data quality queries, run against views named after the tables."""

QUALITY_RULE_LOOKUP = """
WITH keys AS (
    SELECT * FROM check_config WHERE kind = 'keys'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no) = 1)
SELECT k.name AS mart_name, string_split(k.ids, '|') AS key_columns, k.exceptions AS keep_predicate,
       s.name AS source_file, s.sql_text AS source_sql,
       CASE WHEN s.name IS NULL THEN 'no_source' WHEN k.ids IS NULL THEN 'no_keys' ELSE 'ok' END AS status
FROM keys k LEFT JOIN check_config s ON s.kind = 'source' AND replace(upper(s.name), '.SQL', '') = k.name
QUALIFY row_number() OVER (PARTITION BY k.name ORDER BY s.entry_no) = 1
"""

MART_DUPLICATE_KEYS = """
SELECT l_orderkey, l_linenumber FROM lineitem WHERE l_returnflag <> 'R' GROUP BY ALL HAVING count(*) > 1
"""

MART_MISSING_SOURCE_ROWS = """
SELECT employee_id FROM erp_records r
WHERE deleted_at IS NULL AND report_date < DATE '2024-04-01'
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id)
"""

MULTIPLE_ACTIVE_RECORDS = """
SELECT id, count(*) AS live_records, count(subobject_id) AS cnt
FROM erp_records WHERE deleted_at IS NULL AND id IS NOT NULL GROUP BY id HAVING live_records > 1
"""

ACTIVE_RECORD_OVERLAPS = """
WITH spans AS (SELECT * FROM erp_records WHERE id IS NOT NULL AND coalesce(deleted_at > created_at, true)),
steps AS (
    SELECT id, created_at AS moment, 1 AS step FROM spans
    UNION ALL SELECT id, deleted_at, -1 FROM spans WHERE deleted_at IS NOT NULL),
levels AS (SELECT DISTINCT id, moment, sum(step) OVER (PARTITION BY id ORDER BY moment) AS live FROM steps),
ends AS (
    SELECT *, min(moment) FILTER (live < 2) OVER (PARTITION BY id ORDER BY moment DESC) AS overlap_end FROM levels)
SELECT id, min(moment) AS overlap_start, overlap_end, max(live)::BIGINT AS peak_records
FROM ends WHERE live >= 2 GROUP BY id, overlap_end
"""

MART_DAILY_COMPLETENESS = """
SELECT t.execution_date::DATE AS report_date, count(*) AS source_rows,
       count(*) FILTER (d.run_id IS NULL) AS missing_rows,
       count(DISTINCT (t.dag_id, t.run_id)) FILTER (d.run_id IS NULL) AS missing_keys,
       missing_rows / source_rows AS missing_share
FROM task_runs t LEFT JOIN dag_runs d ON d.dag_id = t.dag_id AND d.run_id = t.run_id
WHERE t.execution_date < DATE '2024-04-01' GROUP BY 1
"""

MART_KEY_CANDIDATES = """
WITH columns AS (SELECT ['id', 'subobject_id', 'employee_id', 'status', 'report_date'] AS names),
sets AS (
    SELECT list_filter(range(1, 6), lambda i: (mask >> (i - 1)) & 1 = 1) AS chosen
    FROM range(1, 32) masks(mask) WHERE bit_count(mask) <= 3),
scope AS (
    SELECT [id::VARCHAR, subobject_id::VARCHAR, employee_id::VARCHAR, status, report_date::VARCHAR] AS fields
    FROM erp_records WHERE deleted_at IS NULL),
tuples AS (SELECT chosen, list_select(fields, chosen) AS key, count(*) AS n FROM sets, scope GROUP BY ALL)
SELECT array_to_string(list_select((FROM columns), chosen), '|') AS ids, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS duplicated_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM sets LEFT JOIN tuples USING (chosen) GROUP BY chosen
"""

ORDERS_WITHOUT_LINES = """
SELECT o_orderkey, o_orderdate::DATE AS report_date FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderdate < DATE '2024-04-01'
"""
