"""Declared schemas of the landing tables. Timestamps are timezone-naive UTC."""

MAIL_EVENTS = (
    "id string, event string, recipient string, url string, ip string, "
    "event_time timestamp_ntz, envelope string, message string"
)
MAIL_PAGES = (
    "page_no bigint, poll_id bigint, fetched_at timestamp_ntz, status int, body string"
)
EMPLOYEES = "employee_id bigint, name string, email string, active boolean"
ERP_RECORDS = (
    "record_no bigint, id bigint, subobject_id bigint, employee_id bigint, status string, "
    "report_date date, created_at timestamp_ntz, deleted_at timestamp_ntz"
)
CHECK_CONFIG = "entry_no bigint, kind string, name string, ids string, exceptions string, sql_text string"
BI_FOLDERS = (
    "id string, export_date date, name string, parent_id string, "
    "dashboards array<struct<id string, title string, owner struct<id string, display_name string>>>"
)
BI_DASHBOARDS = (
    "id string, export_date date, dashboard_elements array<struct<id string, title string, query_id string, "
    "look struct<query struct<id string, model string, view string>>, "
    "query struct<model string, view string>, "
    "result_maker struct<filterables array<struct<model string, view string>>>>>"
)
BI_QUERIES = "query_id string, sql_text string, failed boolean"
BI_ALERTS = "alert_id bigint, dashboard_id string, alert_element_id string, created_at timestamp_ntz"
DAG_RUNS = (
    "dag_id string, run_id string, state string, execution_date timestamp_ntz, "
    "start_date timestamp_ntz, end_date timestamp_ntz, is_paused boolean"
)
TASK_RUNS = (
    "dag_id string, run_id string, task_id string, task_seq int, state string, try_number int, "
    "execution_date timestamp_ntz, start_date timestamp_ntz, end_date timestamp_ntz, log_url string"
)
SITE_FETCHES = "seq bigint, crawl_date date, url string, fetched_at timestamp_ntz, status int, html string, stored_path string"
MART_COLUMNS = "column_no bigint, mart_name string, column_name string, position int, data_type string"
MART_OWNERS = "assignment_no bigint, mart_name string, team string"
BI_CUSTOM_SQL = "query_id string, sql_text string"

BY_TABLE = {
    "mail_events": MAIL_EVENTS,
    "mail_pages": MAIL_PAGES,
    "employees": EMPLOYEES,
    "erp_records": ERP_RECORDS,
    "check_config": CHECK_CONFIG,
    "bi_folders": BI_FOLDERS,
    "bi_dashboards": BI_DASHBOARDS,
    "bi_queries": BI_QUERIES,
    "bi_alerts": BI_ALERTS,
    "dag_runs": DAG_RUNS,
    "task_runs": TASK_RUNS,
    "site_fetches": SITE_FETCHES,
    "mart_columns": MART_COLUMNS,
    "mart_owners": MART_OWNERS,
    "bi_custom_sql": BI_CUSTOM_SQL,
}
