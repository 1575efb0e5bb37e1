"""Apply URL allow/block rules to pages and propagate blocks to URL aliases, using only DataFrame operations.

Redirects and canonical links are edges between URLs of the same page, so each connected component is a set of
aliases. Blocking any URL in a component, crawled or not, blocks every URL in it that no rule explicitly allows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
)
from martkeeper.operators.components import connected_components
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.picks import last_per_key
from martkeeper.sources.workspace import checkpoint


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's key, ``host``, ``path``, matching ``rule``, ``verdict`` and any ``alias_rule`` blocking it.

    See ``with_matching_rule`` for the ``rules`` format. Edges come from canonical links and meta refresh tags anywhere
    in the HTML, and from ``redirects`` (source, target), such as a crawl log; chains and cycles may have any length.
    A page with no matching rule and no blocked alias is allowed. A URL that is null or lacks ``://`` has an empty host
    and path and no aliases; null HTML has no links. Duplicate rows get identical results.
    """
    aliases = extract_alias_urls(F.col(url_col), F.col(html_col))
    pages = checkpoint(
        pages.select(key_col, url_col, aliases).toDF("id", "url", "targets")
    )
    edges = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    components = connected_components(
        edges.select(normalize_url(F.col("url")), normalize_url(F.col("target"))).toDF(
            "a", "b"
        )
    )

    linked_urls = edges.selectExpr(
        "explode(array(url, target)) AS url", "false AS crawled"
    ).distinct()
    urls = pages.selectExpr("id", "url", "true AS crawled").unionByName(
        linked_urls, allowMissingColumns=True
    )
    urls_with_rules = lookup_join(
        with_matching_rule(urls, rules).withColumn("node", normalize_url(F.col("url"))),
        components,
        ["node"],
    )
    urls_with_rules = checkpoint(
        urls_with_rules.withColumn("leader", F.coalesce("leader", "node")).drop(
            "url", "node"
        )
    )

    blocked_components = (
        urls_with_rules.where("action = 'block'")
        .groupBy("leader")
        .agg(F.expr("min(rule) AS blocking"))
    )
    return lookup_join(
        urls_with_rules.where("crawled"), blocked_components, ["leader"]
    ).select(
        F.col("id").alias(key_col),
        "host",
        "path",
        "rule",
        F.expr("coalesce(action, IF(blocking IS NULL, 'allow', 'block')) AS verdict"),
        F.expr("IF(action IS NULL, blocking, NULL) AS alias_rule"),
    )


def with_matching_rule(
    df: DataFrame, rules: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the best matching ``rule`` and its ``action``, if any.

    Each row of ``rules`` (host, path, action: allow or block) matches by path prefix on its host and all subdomains.
    The longest rule takes precedence; ties prefer allow, then the longer host. Rules with a null field, an empty host
    or an unknown action are ignored. Matching uses equi-joins, so it scales to any number of rules.
    """
    rules = (
        rules.where("host <> '' AND path IS NOT NULL AND action IN ('allow', 'block')")
        .groupBy(
            extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
            F.col("path").alias("prefix"),
        )
        .agg(F.expr("min(action) AS action"))
    )
    (max_depth,) = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()
    prefix_lengths = rules.groupBy("domain").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )

    df = df.withColumns(
        {"host": extract_host(F.col(url_col)), "path": extract_path(F.col(url_col))}
    ).drop("rule", "action")
    domains_expr = f"transform(sequence(1, least(size(split(host, '[.]')), {max_depth})), n -> substring_index(host, '.', -n))"
    candidate_domains = df.selectExpr(
        "host", "path", f"explode({domains_expr}) AS domain"
    )
    candidate_keys = lookup_join(
        candidate_domains, prefix_lengths, ["domain"], "inner"
    ).selectExpr(
        "host",
        "path",
        "domain",
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix",
    )
    matches = lookup_join(
        candidate_keys, rules, ["domain", "prefix"], "inner"
    ).withColumn("rule", F.concat("domain", "prefix"))
    best_matches = last_per_key(
        matches,
        ["host", "path"],
        [F.length("rule"), F.col("action") == "allow", F.length("domain")],
    )
    return lookup_join(
        df, best_matches.select("host", "path", "rule", "action"), ["host", "path"]
    )
