"""Test that operators return complete results on skewed data and distribute a hot key's rows across tasks."""

import random
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkeeper.operators import joins
from martkeeper.operators.cooccurrence import count_cooccurrences
from martkeeper.operators.joins import lookup_join, prefilter_by_keys, repeat_rows
from martkeeper.operators.ordered import SortedGroups, exact_medians
from martkeeper.operators.picks import (
    first_per_key,
    last_per_key,
    deduplicate_within_batches,
    top_n_per_key,
)
from martkeeper.operators.substrings import with_names_in_text
from tests.support import assert_rows_equal, get_executed_plan, settings, table

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where half the rows have key 0, a sixth have a null key, and the rest span many keys."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 101 END AS key"
    )
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", key_expr, "pmod(hash(id), 1000) - 500 AS value"
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_allows_skew_splitting_between_aggregations_on_join_key(spark, how):
    df = make_skewed_df(spark, 100_000)
    counts_df = df.where("key < 50").groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        result_df = lookup_join(df, counts_df, ["key"], how).groupBy("key").sum("value")
        assert "skew=true" in get_executed_plan(result_df)
    assert_rows_equal(
        result_df, df.join(counts_df, "key", how).groupBy("key").sum("value")
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(3, "BroadcastHash"), (2, "BroadcastHash"), (1, "SortMergeJoin")],
)
@pytest.mark.parametrize("keys", [["key"], ["key", "text"]])
def test_prefilter_broadcasts_only_up_to_key_limit(
    spark, monkeypatch, keys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    df = make_skewed_df(spark, 1_000).withColumn("text", F.expr("string(value % 2)"))
    keys_df = table(
        spark, "key int, text string", [(0, "1"), (0, "1"), (7, "0"), (None, "0")]
    )
    filtered_df = prefilter_by_keys(df, keys_df, keys)
    assert join in get_executed_plan(filtered_df)
    assert_rows_equal(
        filtered_df.select("id"), df.join(keys_df, keys, "left_semi").select("id")
    )


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts = [("hot", 400_001), ("once", 1), (None, 2)]
    repeated_df = repeat_rows(table(spark, "key string, n bigint", counts), "n")
    assert_rows_equal(repeated_df.groupBy("key").count(), counts)
    assert largest_partition_share(repeated_df) < 0.3


def test_first_last_and_top_n_per_key(spark):
    df = table(
        spark,
        "value int, key string, note string",
        [(2, "a", "x"), (1, "a", None), (5, None, "y"), (3, "a", "z")],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["value"]), [(1, "a", None), (5, None, "y")]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["value"]), [(3, "a", "z"), (5, None, "y")]
    )
    top_n_df = top_n_per_key(df, ["key"], [F.desc("value")], 2).select("value", "place")
    assert_rows_equal(top_n_df, [(3, 1), (2, 2), (5, 1)])
    assert "Partial" in get_executed_plan(top_n_df)


def test_deduplicate_within_batches_keeps_one_copy_per_batch_and_all_distinct_rows(
    spark,
):
    df = make_skewed_df(spark, 8_000).selectExpr("key", "string(key) AS text")
    deduplicated_df = deduplicate_within_batches(df)
    assert (
        deduplicated_df.where("key = 0").count()
        == deduplicated_df.where("key IS NULL").count()
        == 8
    )
    assert_rows_equal(deduplicated_df.distinct(), df.distinct())


def test_sorted_groups_match_window_functions_with_balanced_partitions(spark):
    df = make_skewed_df(spark, 3_000)
    groups = SortedGroups.of(df, ["key"], ["id"])
    assert largest_partition_share(groups.sliced) < 0.2

    ordered_window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.sum("value").over(ordered_window),
        F.sum("value").over(Window.partitionBy("key")),
        F.lag("value").over(ordered_window),
    )
    result = groups.with_running_sum(
        "sum", F.col("value"), total="total"
    ).with_previous("before", F.col("value"))
    assert_rows_equal(result.rows, expected_df)


def test_exact_medians(spark):
    df = make_skewed_df(spark, 3_001).withColumn(
        "value", F.expr("IF(id % 7 = 0, NULL, value / 4)")
    )
    expected_df = df.groupBy("key").agg(
        F.count("value"), F.min("value"), F.median("value"), F.max("value")
    )
    assert_rows_equal(exact_medians(df, ["key"], "value"), expected_df)


@pytest.mark.parametrize(
    ("limit", "sliced_keys"), [(100, {0, None}), (1_000, {0}), (3_001, set())]
)
def test_exact_medians_slices_only_groups_above_size_limit(
    spark, monkeypatch, limit, sliced_keys
):
    actual_sliced_keys = set()
    original_of = SortedGroups.of

    def sorted_groups_spy(rows, keys, order):
        actual_sliced_keys.update(row.key for row in rows.collect())
        return original_of(rows, keys, order)

    df = make_skewed_df(spark, 3_001).withColumn(
        "value", F.expr("IF(id % 7 = 0 OR key = 5, NULL, value / 4)")
    )
    expected_df = exact_medians(df, ["key"], "value")
    monkeypatch.setattr(SortedGroups, "of", sorted_groups_spy)
    result_df = exact_medians(df, ["key"], "value", gather_up_to=limit)
    assert result_df.dtypes == expected_df.dtypes and set(result_df.collect()) == set(
        expected_df.collect()
    )
    assert actual_sliced_keys == sliced_keys


def test_cooccurrences_match_brute_force_pair_counts(spark):
    rng = random.Random(1)
    name_sets = [
        rng.sample(["a", "B", "é", "z_", "z", "😀"], rng.randrange(6))
        for _ in range(200)
    ]
    pairs = [
        pair
        for names in name_sets
        for pair in combinations_with_replacement(sorted(names), 2)
    ]
    df = table(
        spark, "names array<string>", [(names,) for names in [*name_sets, None]]
    ).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_rows_equal(
            count_cooccurrences(df, "names"),
            [(*pair, pairs.count(pair)) for pair in set(pairs)],
        )


@pytest.mark.parametrize("max_inline", [100, 0])
def test_inline_and_join_substring_matching_give_same_results(spark, max_inline):
    names = [
        "ORDERS",
        "ORDERS_DAILY",
        "ORDERS_DAILY_V2",
        "orders",
        "A_B",
        "É",
        "X\nY",
        "ORDERS",
    ]
    texts = [
        "FROM ORDERS_DAILY",
        "AXB É",
        "X\nY orders",
        "",
        None,
        "." * 50_000 + "A_B",
    ]
    result_df = with_names_in_text(
        table(spark, "id int, sql string", enumerate(texts)),
        "id",
        "sql",
        table(spark, "mart string", [(name,) for name in names]),
        max_inline,
    )
    expected = [
        (id, sorted({name for name in names if name in (sql or "")}))
        for id, sql in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("id", "names"), expected)
