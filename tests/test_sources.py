from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import ParseException

from martkeeper.operators import joins
from martkeeper.operators.deltas import MergeRule
from martkeeper.sources import inputs, workspace
from martkeeper.sources.exports import read_delimited, read_json_lines, write_delimited
from martkeeper.sources.published import Table
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    stopped_at_publish,
    table,
    write_parquet,
    write_tables,
)

SCHEMA = "id int, value string"
UPSERT_RULE = MergeRule(["id"])


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "a table, 100%")


def test_missing_table_reads_as_empty_only_if_schema_is_declared(spark, location):
    assert Table(spark, location, SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, location).read()


def test_table_can_be_overwritten_with_data_read_from_itself(spark, location):
    target = Table(spark, location, SCHEMA)
    target.replace(table(spark, "value string, extra int, id tinyint", [("a", 0, 1)]))
    target.append(table(spark, SCHEMA, [(2, "b")]))
    target.replace(target.read().selectExpr("id * 10 AS id", "value"), {"step": 3})

    reopened = Table(spark, location)
    assert_rows_equal(reopened.read(), [(10, "a"), (20, "b")])
    assert reopened.notes == {"step": 3}
    assert len(reopened.unused_folders()) == 2


def test_compaction_preserves_rows_and_metadata(spark, location):
    target = Table(spark, location)
    target.append(spark.range(200, numPartitions=100), {"step": 1})
    target.repack()
    assert len(target.read().inputFiles()) < 100
    assert_rows_equal(target.read(), spark.range(200))
    assert target.notes == {"step": 1}


def test_interrupted_or_failed_write_preserves_previous_version(spark, location):
    target = Table(spark, location, SCHEMA)
    target.replace(table(spark, SCHEMA, [(1, "old")]))
    with stopped_at_publish(1):
        target.replace(table(spark, SCHEMA, [(1, "new")]))
    with pytest.raises(Exception, match="broken row"):
        target.replace(
            spark.range(9).selectExpr(
                "int(id)", "IF(id = 8, raise_error('broken row'), '') AS value"
            )
        )
    assert_rows_equal(Table(spark, location).read(), [(1, "old")])


@pytest.mark.parametrize("limit", [100, 0])
def test_merge_does_not_read_or_rewrite_existing_files(
    spark, location, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    files = [
        Path(
            write_parquet(
                tmp_path / "plain" / f"part {n}.parquet",
                SCHEMA,
                [(key, "old") for key in (n, -n, None)],
            )
        )
        for n in (1, 2)
    ]
    target = Table(spark, location, SCHEMA).start_from(str(tmp_path / "plain"))
    original_bytes = {}
    for file in files:
        original_bytes[file] = file.read_bytes()
        file.write_text("made unreadable for the length of the merge")
    target.merge(
        table(spark, SCHEMA, [(2, "new"), (3, "new"), (3, "new"), (None, "new")]),
        UPSERT_RULE,
    )
    for file in files:
        file.write_bytes(original_bytes[file])

    unchanged = [(1, "old"), (-1, "old"), (-2, "old"), (None, "old"), (None, "old")]
    assert_rows_equal(
        target.read(), [*unchanged, (2, "new"), (3, "new"), (3, "new"), (None, "new")]
    )
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{location}/data")
        .count()
        == 4
    )
    target.drop()
    assert all(file.exists() for file in files)


def test_deltas_are_compacted_and_merged_on_read(spark, location):
    sum_rule = MergeRule(["id"], {"total": "sum(total)"}, live="total <> 0")
    target = Table(spark, location, "total bigint, id int")
    target.append(table(spark, "id int, total int", [(0, 9), (7, 7)]))
    for step in range(9):
        target.merge(
            table(spark, "id int, total int", [(0, -1), (1 + step % 2, 1)]), sum_rule
        )

    expected = [(5, 1), (4, 2), (7, 7)]
    assert len(target.unused_folders()) == 8
    assert_rows_equal(Table(spark, location).read(), expected)
    assert_rows_equal(
        Table(spark, f"{location} copy", "id int").start_from(location).read(),
        [(1,), (2,), (7,)],
    )
    assert_rows_equal(
        target.read_keys(table(spark, "id int", [(0,), (2,)]), ["id"]), [(4, 2)]
    )
    target.merge(table(spark, "id int, total int", [(1, 0)]), UPSERT_RULE)
    target.append(table(spark, "id int, total int", [(1, 1)]))
    assert_rows_equal(target.read(), [(0, 1), (1, 1), *expected[1:]])


def test_shallow_clone_of_partitioned_table_preserves_partition_pruning(
    spark, location, tmp_path
):
    table(spark, SCHEMA, [(1, "a"), (2, "b")]).write.partitionBy("id").parquet(
        str(tmp_path / "x=y" / "plain")
    )
    target = Table(spark, location, SCHEMA).start_from(str(tmp_path / "x=y" / "plain"))
    assert not list(Path(location).rglob("*.parquet"))
    for operation in (
        lambda: target.merge(table(spark, SCHEMA, [(2, "c")]), UPSERT_RULE),
        target.repack,
    ):
        operation()
        assert_rows_equal(target.read(), [(1, "a"), (2, "c")])
        assert "PartitionFilters: [isnotnull(id" in get_executed_plan(
            target.read().where("id = 1")
        )


def test_concurrent_write_conflict_is_detected(spark, location, monkeypatch):
    df = table(spark, SCHEMA, [(1, "a")])
    first_writer = Table(spark, location, SCHEMA)

    def allocate_folder_after_concurrent_write(allocate_folder=first_writer._data.new):
        Table(spark, location, SCHEMA).append(df)
        return allocate_folder()

    monkeypatch.setattr(
        first_writer._data, "new", allocate_folder_after_concurrent_write
    )
    with pytest.raises(FileExistsError):
        first_writer.merge(df, UPSERT_RULE)


def test_drop_deletes_only_data_written_by_same_instance(spark, location):
    Table(spark, location, SCHEMA).append(table(spark, SCHEMA, [(1, "earlier run")]))
    existing_files = set(Path(location).rglob("*.parquet"))
    reopened = Table(spark, location, SCHEMA)
    reopened.append(table(spark, SCHEMA, [(2, "this run")]))

    reopened.truncate()
    assert reopened.exists() and reopened.read().isEmpty()
    reopened.drop()
    assert not Table(spark, location).exists()
    assert set(Path(location).rglob("*.parquet")) == existing_files


def test_delimited_text_round_trip(spark, tmp_path):
    values = [
        " a ",
        "\tb",
        'say "hi"',
        '""',
        '"',
        "a,b",
        "back\\slash\\",
        '\\"',
        "null",
        "#c",
        "é😀",
        "x" * 100_000,
    ]
    values += [
        "two\nlines",
        "return\r",
        "both\r\nends",
        "\n",
        "﻿mark",
        "nul\0",
        "first",
    ]
    write_delimited(
        table(
            spark, "first string, second string", [(v, v) for v in [*values, "", None]]
        ),
        str(tmp_path / "out"),
    )
    result_df = read_delimited(spark, str(tmp_path / "out"), ["first", "second"])
    assert_rows_equal(result_df, [(value, value) for value in [*values, "", ""]])


def test_malformed_json_line_raises(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "lines.json").write_text('{"id": 1}\n{"id": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_json_lines(spark, str(tmp_path / "lines.json"), SCHEMA).collect()


def test_configured_sql_is_read_only(spark, tmp_path):
    data_dir = write_tables(tmp_path, employees=[{"employee_id": 1}])
    warehouse_session = inputs.create_warehouse_session(
        spark, data_dir, ["from EMPLOYEES", None]
    )
    assert_rows_equal(
        inputs.read_query(warehouse_session, 'SELECT "employee_id" FROM employees; \n'),
        [(1,)],
    )
    assert not spark.catalog.tableExists("employees")
    with pytest.raises(ParseException):
        inputs.read_query(warehouse_session, "DROP VIEW employees")


def test_collect_control_rows_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="rules"):
        inputs.collect_control_rows(spark.range(inputs.MAX_CONTROL_ROWS + 1), "rules")


def test_workspace_is_created_under_checkpoint_dir(spark):
    assert workspace.create_workspace(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with workspace.scratch_table(spark.range(3, numPartitions=1)) as scratch_df:
        (file,) = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 3 and file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
