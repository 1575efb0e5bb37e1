"""Skew-resistant joins and row expansion. Null keys never match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from martkeeper.sources.workspace import checkpoint

MAX_BROADCAST_KEYS = 4_000_000
_BYTES_PER_ENTRY = 32
_COPIES_PER_CHUNK = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. Splitting requires that both sides come directly from the join's own shuffle and that no
    later step relies on the join's partitioning, which fails whenever an adjacent aggregation has the same keys.
    Joining on key expressions that are opaque to the optimizer keeps the join eligible for splitting.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{_opaque_key_expr(key)} = {_opaque_key_expr(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def _opaque_key_expr(name: str) -> str:
    return f"CASE WHEN `{name}` IS NOT NULL THEN `{name}` END"


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``. Either side may be skewed."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def anti_join_small(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, for a much smaller ``other_df``. Broadcast its keys if they fit, to avoid shuffling ``df``."""
    other_df = other_df.select(*keys)
    (estimated_bytes,) = other_df.select(
        F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ENTRY)
    ).first()
    if (estimated_bytes or 0) > _BYTES_PER_ENTRY * MAX_BROADCAST_KEYS:
        return anti_join(df, other_df, keys)
    return lookup_join(df, F.broadcast(other_df), keys, "left_anti")


@dataclass(frozen=True)
class KeySet:
    """A set of keys for filtering a much larger table without shuffling it.

    Keys are stored as 8-byte fingerprints, so a count bounds their size. Up to ``MAX_BROADCAST_KEYS`` are
    broadcast; larger sets fall back to a sort-merge join. False positives occur only on fingerprint collisions,
    which are impossible for a single integer key because it is its own fingerprint.
    """

    fingerprint: Column
    prints: DataFrame

    @classmethod
    def of(
        cls, keys_df: DataFrame, keys: Sequence[str], table_schema: StructType
    ) -> "KeySet":
        """Build a key set from ``keys_df``, which is counted eagerly and may be read again on each use."""
        key_types = [table_schema[key].dataType for key in keys]
        fingerprint_sql = ", ".join(
            f"CAST(`{key}` AS {data_type.simpleString()})"
            for key, data_type in zip(keys, key_types)
        )
        if len(keys) > 1 or not isinstance(key_types[0], IntegralType):
            fingerprint_sql = f"xxhash64({fingerprint_sql})"
        fingerprints = keys_df.dropna(subset=list(keys)).selectExpr(
            f"{fingerprint_sql} AS _print"
        )
        if fingerprints.count() > MAX_BROADCAST_KEYS:
            fingerprints = checkpoint(fingerprints.distinct())
            if fingerprints.count() > MAX_BROADCAST_KEYS:
                return cls(F.expr(fingerprint_sql), fingerprints.hint("merge"))
        return cls(F.expr(fingerprint_sql), F.broadcast(fingerprints))

    def inside(self, df: DataFrame) -> DataFrame:
        return self._divide(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._divide(df, "left_anti")

    def _divide(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.withColumn("_print", self.fingerprint), self.prints, ["_print"], how
        ).drop("_print")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, with rare false positives; see ``KeySet``."""
    return KeySet.of(keys_df, keys, df.schema).inside(df)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Reverse a count aggregation by emitting each row ``count_col`` times. Large counts are spread across tasks."""
    value_cols = [name for name in df.columns if name != count_col]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(
            "_before",
            F.expr(f"explode(sequence(0L, `{count_col}` - 1, {_COPIES_PER_CHUNK}L))"),
        )
        .repartition(num_partitions, *value_cols, "_before")
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(1L, least(`{count_col}` - _before, {_COPIES_PER_CHUNK}L)))"
            ),
        )
        .select(*value_cols)
    )
