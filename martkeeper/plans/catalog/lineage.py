"""Table-level lineage: an element reads every mart whose registered name is a substring of its upper-cased SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.columns import with_computed_once
from martkeeper.operators.cooccurrence import count_cooccurrences
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.substrings import with_names_in_text
from martkeeper.sources.workspace import checkpoint


def get_mart_names(config: DataFrame) -> DataFrame:
    """Return the registered mart names. Case is preserved, so a lower-case name never matches."""
    return config.where("kind = 'mart'").selectExpr("name AS mart_name").distinct()


def find_marts_per_query(queries: DataFrame, marts: DataFrame) -> DataFrame:
    """Return each successfully fetched query with its ``upper_sql`` and the sorted ``marts`` that occur in it.

    Many elements share a query, so its SQL is searched once here instead of being joined to each element.
    """
    fetched_queries = with_computed_once(
        queries.where("NOT failed"), upper_sql=F.upper("sql_text")
    )
    query_marts = with_names_in_text(fetched_queries, "query_id", "upper_sql", marts)
    return query_marts.selectExpr("query_id", "upper_sql", "names AS marts")


def with_tracked_query(elements: DataFrame, model: str) -> DataFrame:
    """Add ``sql_query_id``: the element's query id if it uses ``model`` (the model that reads the marts), else null."""
    return elements.withColumn(
        "sql_query_id",
        F.when(F.array_contains("element_model", model), F.col("query_id")),
    )


def with_sql(elements: DataFrame, queries: DataFrame, model: str) -> DataFrame:
    """Add ``sql_query_id``, ``sql_text`` ('' if missing), and ``sql_error``, true if the SQL couldn't be fetched."""
    sql_lookup = queries.where("NOT failed").selectExpr(
        "query_id AS sql_query_id", "coalesce(sql_text, '') AS sql_text"
    )
    return (
        lookup_join(with_tracked_query(elements, model), sql_lookup, ["sql_query_id"])
        .withColumn(
            "sql_error", F.expr("sql_query_id IS NOT NULL AND sql_text IS NULL")
        )
        .fillna("", ["sql_text"])
    )


def with_lineage(elements: DataFrame, query_marts: DataFrame, model: str) -> DataFrame:
    """Add ``sql_query_id``, ``element_uses_marts``, and ``sql_error``, true if the SQL couldn't be fetched."""
    marts_lookup = query_marts.selectExpr("query_id AS sql_query_id", "marts")
    return (
        lookup_join(with_tracked_query(elements, model), marts_lookup, ["sql_query_id"])
        .withColumn("sql_error", F.expr("sql_query_id IS NOT NULL AND marts IS NULL"))
        .withColumn("element_uses_marts", F.expr("coalesce(marts, array())"))
        .drop("marts")
    )


def summarize_mart_usage(elements: DataFrame, marts: DataFrame) -> DataFrame:
    """Count the elements, dashboards and queries that depend on each registered mart. Unused marts get zeros."""
    usage_counts = (
        elements.selectExpr(
            "dashboard_id", "sql_query_id", "explode(element_uses_marts) AS mart_name"
        )
        .groupBy("mart_name")
        .agg(
            F.expr("count(*) AS elements"),
            F.expr("count(DISTINCT dashboard_id) AS dashboards"),
            F.expr("count(DISTINCT sql_query_id) AS queries"),
        )
    )
    return marts.join(usage_counts, "mart_name", "left").fillna(0)


def compute_co_usage(elements: DataFrame) -> DataFrame:
    """Return mart pairs read by the same dashboards. ``overlap`` is the Jaccard similarity of their dashboard sets."""
    # Each collected set is bounded by the number of registered marts, regardless of the dashboard's element count.
    marts_by_dashboard = (
        elements.selectExpr("dashboard_id", "explode(element_uses_marts) AS mart")
        .groupBy("dashboard_id")
        .agg(F.expr("collect_set(mart) AS marts"))
    )
    cooccurrences = checkpoint(count_cooccurrences(marts_by_dashboard, "marts"))
    mart_totals = cooccurrences.where("a = b")
    return (
        cooccurrences.where("a < b")
        .join(mart_totals.selectExpr("a", "sets AS with_a"), "a")
        .join(mart_totals.selectExpr("b", "sets AS with_b"), "b")
        .selectExpr(
            "a AS mart_a",
            "b AS mart_b",
            "sets AS dashboards",
            "sets / (with_a + with_b - sets) AS overlap",
        )
    )


def find_partial_matches(query_marts: DataFrame) -> DataFrame:
    """Return likely false positives: marts whose name occurs in a query only as part of longer identifiers."""
    whole_word_pattern = r"concat('(?<![A-Z0-9_])', regexp_replace(mart_name, r'\p{Punct}', r'\\$0'), '(?![A-Z0-9_])')"
    partial_matches_expr = (
        f"filter(marts, mart_name -> NOT regexp_like(upper_sql, {whole_word_pattern}))"
    )
    return query_marts.selectExpr(
        "query_id", f"explode({partial_matches_expr}) AS mart_name"
    )


def compute_failure_impact(
    check_results: DataFrame, dashboards: DataFrame, elements: DataFrame
) -> DataFrame:
    """Return the live ``dashboards`` that read each failed quality check's mart, with their affected element counts."""
    failures_by_mart = (
        check_results.where("is_error")
        .groupBy("mart_name")
        .agg(F.expr("collect_set(error_type) AS error_types"))
    )
    mart_usage = elements.selectExpr(
        "dashboard_id", "explode(element_uses_marts) AS mart_name"
    )
    return (
        lookup_join(mart_usage, failures_by_mart, ["mart_name"], "inner")
        .withColumn("error_type", F.explode("error_types"))
        .groupBy("mart_name", "error_type", "dashboard_id")
        .agg(F.expr("count(*) AS affected_elements"))
        .join(dashboards, "dashboard_id")
        .select(
            "mart_name",
            "error_type",
            "dashboard_id",
            "dashboard_name",
            "creator",
            "affected_elements",
        )
    )
