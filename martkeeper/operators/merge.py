"""Merge, upsert and delete operations that take a table and return its new state. Null keys never match."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.times import timestamp_literal
from martkeeper.operators.joins import lookup_join, anti_join


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def delete_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete target rows whose key appears in the batch, then insert the whole batch."""
    return union_batches(anti_join(target, batch, keys), batch)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise a ValueError with an example key if any non-null key is duplicated."""
    duplicate_key = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .where("count > 1")
        .select(*keys)
        .first()
    )
    if duplicate_key is not None:
        raise ValueError(
            f"the snapshot holds the key {duplicate_key.asDict()} more than once"
        )


def merge_snapshot(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    now: date | datetime,
    *,
    retire_absent: bool = True,
    known_unique: bool = False,
) -> DataFrame:
    """Upsert a snapshot into a current-state table that has ``updated_at`` and ``replaced_at`` columns.

    Snapshot values overwrite existing ones, even when null. Upserted rows get ``now`` as ``updated_at`` and a null
    ``replaced_at``. With ``retire_absent``, all other rows are soft-deleted with ``now`` as ``replaced_at``, so it
    records the last time a row was found missing. Duplicate snapshot keys raise an error; ``known_unique`` skips
    that check.
    """
    if not known_unique:
        require_unique_keys(snapshot, keys)
    unmatched = lookup_join(target, snapshot.select(*keys), keys, "left_anti")
    if retire_absent:
        unmatched = unmatched.withColumn("replaced_at", timestamp_literal(now))
    upserts = snapshot.withColumns(
        {
            "updated_at": timestamp_literal(now),
            "replaced_at": F.expr("CAST(NULL AS timestamp_ntz)"),
        }
    )
    return union_batches(unmatched, upserts)


def soft_delete_missing(
    target: DataFrame, snapshot: DataFrame, keys: Sequence[str], now: date | datetime
) -> DataFrame:
    """Set ``replaced_at`` on target rows missing from the snapshot, leaving everything else unchanged."""
    snapshot_keys = (
        snapshot.select(*keys).distinct().withColumn("_present", F.lit(True))
    )
    replaced_at = F.when(F.col("_present"), F.col("replaced_at")).otherwise(
        timestamp_literal(now)
    )
    return (
        lookup_join(target, snapshot_keys, keys)
        .withColumn("replaced_at", replaced_at)
        .drop("_present")
    )


def purge_soft_deleted_references(
    df: DataFrame, foreign_key: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Drop rows whose ``foreign_key`` matches the ``key`` of a soft-deleted ``dimension`` row."""
    return purge_references(
        df, foreign_key, dimension.where("replaced_at IS NOT NULL"), key
    )


def purge_references(
    df: DataFrame, foreign_key: str, deleted_df: DataFrame, key: str
) -> DataFrame:
    """Drop rows whose ``foreign_key`` matches a ``key`` in ``deleted_df``.

    Rows with a null foreign key, often the majority, bypass the join.
    """
    valid_references = anti_join(
        df.dropna(subset=[foreign_key]),
        deleted_df.select(F.col(key).alias(foreign_key)),
        [foreign_key],
    )
    return union_batches(valid_references, df.where(F.col(foreign_key).isNull()))


def with_field_versions(
    updates: DataFrame, fields: Iterable[str], seq_col: str
) -> DataFrame:
    """Add a ``FIELD_seq`` column per field, holding ``seq_col`` where the field is non-null and null otherwise."""
    return updates.selectExpr(
        "*",
        *(
            f"IF(`{name}` IS NULL, NULL, `{seq_col}`) AS `{name}_seq`"
            for name in fields
        ),
    )


def upsert_documents(
    target: DataFrame | None, updates: DataFrame, key: str, seq_col: str
) -> DataFrame:
    """Apply partial updates, keeping each field's non-null value with the highest ``seq_col``.

    Fields without an update keep their value. Each field's sequence number is stored as ``FIELD_seq``, so updates
    are idempotent and may arrive out of order.
    """
    fields = [name for name in updates.columns if name not in (key, seq_col)]
    documents = with_field_versions(updates, fields, seq_col).drop(seq_col)
    if target is not None:
        documents = union_batches(documents, target.select(*documents.columns))
    return documents.groupBy(key).agg(
        *(F.expr(f"max_by(`{name}`, `{name}_seq`) AS `{name}`") for name in fields),
        *(F.expr(f"max(`{name}_seq`) AS `{name}_seq`") for name in fields),
    )
