"""Group related dashboards by shared saved queries, or cluster them by subject."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.components import connected_components
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.linear_models import Vocabulary
from martkeeper.operators.picks import top_n_per_key
from martkeeper.sources.workspace import checkpoint


def group_by_shared_queries(export: DataFrame) -> DataFrame:
    """Group one export's dashboards into connected components, linked directly or transitively by shared queries.

    Each query links its dashboards only to the one with the lowest id, which gives the same components as all pairs.
    """
    # Project the two id fields before exploding so the scan can prune the elements' other nested fields.
    query_id_col = "dashboard_elements.query_id"
    look_query_id_col = "dashboard_elements.look.query.id"
    query_ids_expr = f"zip_with({query_id_col}, {look_query_id_col}, (own, of_look) -> coalesce(own, of_look))"
    query_usage = checkpoint(
        export.selectExpr("id AS a", f"explode({query_ids_expr}) AS query_id")
        .dropna()
        .distinct()
    )
    edges = lookup_join(
        query_usage,
        query_usage.groupBy("query_id").agg(F.expr("min(a) AS b")),
        ["query_id"],
    )
    components = connected_components(edges).selectExpr(
        "node AS dashboard_id", "leader"
    )
    group_sizes = components.groupBy(F.col("leader").alias("group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    assignments = (
        export.selectExpr("id AS dashboard_id")
        .distinct()
        .join(components, "dashboard_id", "left")
    )
    assignments = assignments.selectExpr(
        "dashboard_id", "coalesce(leader, dashboard_id) AS group_id"
    )
    return lookup_join(assignments, group_sizes, ["group_id"]).fillna(1, ["group_size"])


def cluster_by_subject(
    dashboard_ids: DataFrame, elements: DataFrame, subjects: int = 16, seed: int = 1
) -> DataFrame:
    """Assign each dashboard a ``cluster_id`` using k-means, and add the cluster's top marts and views.

    Features are the marts and views that a dashboard's ``elements`` read, plus their name prefixes, which by
    convention identify a business area. A dashboard that reads nothing has no cluster. ``top_marts`` shows which
    marts' quality alerts are relevant to a cluster. Set ``subjects``, the number of clusters, on the high side:
    two clusters can be assigned to one team, but one cluster can't be split between two teams.
    """
    sources_expr = """concat(transform(element_uses_marts, name -> struct('mart' AS kind, name AS name)),
                      transform(array_compact(element_view), name -> struct('view' AS kind, name AS name)))"""
    dashboard_sources = checkpoint(
        elements.selectExpr("dashboard_id", f"inline({sources_expr})").distinct()
    )
    assignments = _assign_clusters(dashboard_sources, subjects, seed)

    source_counts = (
        lookup_join(dashboard_sources, assignments, ["dashboard_id"])
        .groupBy("cluster_id", "kind", "name")
        .count()
    )
    top_sources = top_n_per_key(
        source_counts, ["cluster_id", "kind"], [F.desc("count"), "name"], places=5
    )
    labels = top_sources.groupBy("cluster_id").agg(
        *(
            F.expr(
                f"sort_array(collect_list(IF(kind = '{kind}', struct(place, name), NULL))).name AS top_{kind}s"
            )
            for kind in ("mart", "view")
        )
    )
    clusters = labels.join(
        assignments.groupBy("cluster_id").agg(F.expr("count(*) AS cluster_size")),
        "cluster_id",
    )
    clustered = lookup_join(
        dashboard_ids.join(assignments, "dashboard_id", "left"),
        clusters,
        ["cluster_id"],
    )
    return clustered.select(
        "dashboard_id", "cluster_id", "cluster_size", "top_marts", "top_views"
    )


def _assign_clusters(
    dashboard_sources: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    terms_expr = "array(kind || ' ' || name, lower(substring_index(name, '_', 1)))"
    term_weights = checkpoint(
        dashboard_sources.selectExpr("dashboard_id", f"explode({terms_expr}) AS term")
        .groupBy("dashboard_id", "term")
        .agg(F.expr("1 + 2 * log2(count(*)) AS value"))
    )
    vectors = Vocabulary.of(term_weights).vectors(term_weights, ["dashboard_id"])
    features = checkpoint(vectors.sortWithinPartitions("dashboard_id"))
    if features.isEmpty():
        return features.selectExpr("dashboard_id", "0 AS cluster_id")
    stages = [
        Normalizer(inputCol="features", outputCol="direction"),
        # The row solver suits sparse vectors and handles having fewer distinct dashboards than clusters.
        KMeans(
            featuresCol="direction",
            k=num_clusters,
            seed=seed,
            predictionCol="cluster_id",
            tol=1e-2,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    return checkpoint(model.transform(features).select("dashboard_id", "cluster_id"))
