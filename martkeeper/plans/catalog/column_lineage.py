"""Column-level lineage: the mart columns that a query's outputs derive from, and the other columns it references.

Each query is parsed into rows of column references (mentions). Joins then resolve each reference to its table and
trace it through CTEs and subqueries (steps), from the innermost outwards. A query that can't be parsed, or has a
reference that doesn't resolve to exactly one table, is reported as 'untraced' rather than guessed at.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkeeper.functions.select_names import select_names
from martkeeper.operators.joins import KeySet, lookup_join, prefilter_by_keys, anti_join
from martkeeper.operators.merge import union_batches
from martkeeper.session import limit_arrow_batches
from martkeeper.sources.workspace import checkpoint, end_pass

MART_SCHEMA = "MART"
_MENTION_KEYS = ["query_id", "number"]
_COLUMN_KEYS = ["mart_name", "mart_column"]


def with_custom_sql(queries: DataFrame, custom_sql: DataFrame) -> DataFrame:
    """Return each query's effective SQL: the analyst's custom SQL if present, otherwise the BI tool's generated SQL."""
    generated_sql = queries.where("NOT failed").select("query_id", "sql_text")
    return union_batches(
        custom_sql, generated_sql.join(custom_sql, "query_id", "left_anti")
    )


def normalize_mart_columns(mart_columns: DataFrame) -> DataFrame:
    """Return the warehouse's columns as distinct, upper-cased (mart_name, mart_column) pairs."""
    return mart_columns.selectExpr(
        "upper(mart_name) AS mart_name", "upper(column_name) AS mart_column"
    ).distinct()


def trace_query_columns(
    queries: DataFrame,
    marts: DataFrame,
    known_columns: DataFrame | None = None,
    only_lost: bool = False,
) -> DataFrame:
    """Return (query_id, role, output_column, mart_name, mart_column) rows for ``queries`` that read any of ``marts``.

    The role is 'output' for a source of ``output_column``, and 'other' for any other referenced column, such as a join
    key or filter column. An 'untraced' query has one row per mart, with null column names. If ``known_columns`` (from
    ``normalize_mart_columns``) is given, an unqualified name in a join resolves to the only table with that column,
    and ``only_lost`` prefilters to columns missing from the list. The prefilter is approximate, so a few rows for
    known columns may remain.
    """
    limit_arrow_batches(queries.sparkSession)
    parsed = checkpoint(
        queries.select("query_id", select_names("sql_text").alias("read")).select(
            "query_id", "read.*"
        )
    )
    name_variants_expr = (
        f"explode(array(mart_name, '{MART_SCHEMA}.' || mart_name)) AS source"
    )
    marts = marts.selectExpr("mart_name", name_variants_expr)
    marts = marts.withColumn(
        "namesakes", F.count("*").over(Window.partitionBy("source"))
    )
    raw_mentions = _with_unique_id_flag(parsed).selectExpr(
        "query_id", "own_id", "last_step", "inline(mentions)"
    )
    is_only_candidate = F.expr("own_id AND entries = 1 AND coalesce(namesakes, 1) = 1")
    mentions = checkpoint(
        lookup_join(raw_mentions, marts, ["source"])
        .withColumn("alone", is_only_candidate)
        .drop("entries", "namesakes")
    )
    resolved = _resolve_mentions(mentions, known_columns)

    untraced_ids = resolved.where("unclear").select("query_id")
    untraced_sources = mentions.join(untraced_ids, "query_id", "left_semi").select(
        "query_id", "source"
    )
    untraced_sources = untraced_sources.union(
        parsed.selectExpr("query_id", "explode(possible_tables)")
    )
    used_columns = resolved.withColumn(
        "output", F.expr("IF(step = last_step, output, NULL)")
    )
    used_columns = used_columns.where(
        "mart_name IS NOT NULL AND (mart_column <> '*' OR output = '*')"
    )
    if only_lost:
        # The key set stays small at any query volume: queries reuse the same columns, and few of those are missing.
        missing_columns = anti_join(
            used_columns.select(*_COLUMN_KEYS).distinct(), known_columns, _COLUMN_KEYS
        )
        used_columns = prefilter_by_keys(
            used_columns, checkpoint(missing_columns), _COLUMN_KEYS
        )
    traced = (
        used_columns.join(untraced_ids, "query_id", "left_anti")
        .groupBy("query_id", "mart_name", "mart_column")
        .agg(F.expr("collect_set(output) AS outputs"))
        .selectExpr("*", "explode_outer(outputs) AS output_column")
        .withColumn("role", F.expr("IF(output_column IS NULL, 'other', 'output')"))
        .select("query_id", "role", "output_column", "mart_name", "mart_column")
    )
    untraced = lookup_join(untraced_sources, marts, ["source"], "inner").selectExpr(
        "query_id", "'untraced' AS role", "mart_name"
    )
    return traced.unionByName(untraced.distinct(), allowMissingColumns=True)


def _with_unique_id_flag(parsed: DataFrame) -> DataFrame:
    """Add ``own_id``, which is false if ``query_id`` may be duplicated, so step and mention numbers can collide."""
    duplicate_ids = checkpoint(parsed.groupBy("query_id").count().where("count > 1"))
    duplicate_keys = KeySet.of(duplicate_ids, ["query_id"], parsed.schema)
    non_duplicates = duplicate_keys.outside(parsed).withColumn(
        "own_id", F.isnotnull("query_id")
    )
    return non_duplicates.union(
        duplicate_keys.inside(parsed).withColumn("own_id", F.lit(False))
    )


def _resolve_mentions(
    mentions: DataFrame, known_columns: DataFrame | None
) -> DataFrame:
    """Resolve each mention to its source columns or flag it as ``unclear``, with one pass per step ``height``.

    ``sure`` is true if a candidate's source (``owner``) is known to provide the column, and null if known not to.
    A mention's only candidate (``alone``) needs no ranking if it references a table directly, so it skips the shuffle.
    """
    passthrough_cols = [*_MENTION_KEYS, "own_id", "last_step", "step", "distance"]
    table_mentions = mentions.where("source_step IS NULL").selectExpr(
        *passthrough_cols,
        "height",
        "output",
        "source AS owner",
        "mart_name",
        "name AS mart_column",
        "name = '*' AS sure",
        "alone",
    )
    unambiguous = (
        table_mentions.where("alone").drop("alone").withColumn("unclear", F.lit(False))
    )
    table_candidates = table_mentions.where("NOT alone").drop("alone")
    resolved = checkpoint(
        _select_best_candidates(table_candidates.where("height = 0"), known_columns)
    )
    for height in range(1, (mentions.selectExpr("max(height)").first()[0] or 0) + 1):
        # Prune final steps: no step in the same query reads them, and most queries have only that step.
        upstream = resolved.union(unambiguous).where("step <> last_step OR NOT own_id")
        step_outputs = upstream.where("output IS NOT NULL").selectExpr(
            "query_id AS of_query",
            "step AS of_step",
            "struct(output, owner, mart_name, mart_column) AS offer",
        )
        matches_output = F.expr("name IN ('*', offer.output) OR offer.output = '*'")
        step_mentions = mentions.where(f"height = {height} AND source_step IS NOT NULL")
        joined = step_mentions.join(
            step_outputs,
            F.expr("query_id = of_query AND source_step = of_step") & matches_output,
            "left",
        )
        step_candidates = joined.selectExpr(
            *passthrough_cols,
            "height",
            "IF(output = '*', offer.output, output) AS output",
            "IF(offer.output = '*' AND name <> '*', offer.owner, string(of_step)) AS owner",
            "offer.mart_name",
            "IF(offer.output = '*', name, offer.mart_column) AS mart_column",
            "name = '*' OR offer.output <> '*' AS sure",
        )
        candidates = step_candidates.union(table_candidates.where(f"height = {height}"))
        resolved = end_pass(
            resolved.union(_select_best_candidates(candidates, known_columns)), height
        )
    return resolved.union(unambiguous)


def _select_best_candidates(
    candidates: DataFrame, known_columns: DataFrame | None
) -> DataFrame:
    """Select each mention's innermost source that may have the column, preferring one known to have it on ties."""
    if known_columns is None:
        flagged = candidates.withColumns(
            {"listed": F.lit(False), "present": F.lit(False)}
        )
    else:
        flagged = lookup_join(
            candidates,
            known_columns.selectExpr("mart_name", "true AS listed").distinct(),
            ["mart_name"],
        )
        flagged = lookup_join(
            flagged,
            known_columns.withColumn("present", F.lit(True)),
            ["mart_name", "mart_column"],
        )
    has_column = "(sure OR present) IS TRUE"
    sort_key = F.expr(
        f"struct(sure IS NULL, listed IS TRUE AND NOT {has_column}, distance, NOT {has_column})"
    )
    window = Window.partitionBy(*_MENTION_KEYS)
    return (
        flagged.withColumn("place", F.rank().over(window.orderBy(sort_key)))
        .where("place = 1")
        .withColumn(
            "unclear",
            F.isnull("sure")
            | (F.min("owner").over(window) != F.max("owner").over(window)),
        )
        .select(*candidates.columns, "unclear")
    )


def join_element_columns(elements: DataFrame, lineage: DataFrame) -> DataFrame:
    """Join each element to its query's rows from ``trace_query_columns`` on ``sql_query_id``."""
    columns_agg = F.collect_list(F.struct(*lineage.drop("query_id").columns)).alias(
        "columns"
    )
    columns_by_query = lineage.groupBy(F.col("query_id").alias("sql_query_id")).agg(
        columns_agg
    )
    joined = lookup_join(elements, columns_by_query, ["sql_query_id"], "inner")
    return joined.selectExpr(
        "dashboard_id", "element_id", "sql_query_id", "inline(columns)"
    )


def find_broken_columns(
    elements: DataFrame, queries: DataFrame, mart_columns: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per dashboard and referenced column missing from its mart, with ``element_ids`` and ``team``."""
    known_columns = checkpoint(normalize_mart_columns(mart_columns))
    lineage = trace_query_columns(
        queries,
        known_columns.select("mart_name").distinct(),
        known_columns,
        only_lost=True,
    )
    missing_columns = anti_join(
        lineage.where("mart_column <> '*'"), known_columns, known_columns.columns
    )
    broken_references = (
        join_element_columns(elements, missing_columns)
        .groupBy("dashboard_id", "mart_name", "mart_column")
        .agg(F.expr("sort_array(collect_set(element_id)) AS element_ids"))
    )
    return lookup_join(broken_references, teams, ["mart_name"])
