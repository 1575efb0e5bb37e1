"""Rules for merging a batch of changes (a *delta*) into existing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.joins import KeySet, lookup_join, anti_join_small


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with equal ``keys``. Expressions are SQL strings, so it can be stored with a table.

    With ``aggregates`` (one per non-key column), each key is reduced to one row. Otherwise the rows with the highest
    ``rank`` are kept, along with all rows that have a null key. Both may reference ``_layer``, which increases with
    each delta, so by default the latest delta replaces earlier rows. Merged rows that fail the ``live`` predicate
    are tombstones, which is how a delta deletes a key.
    """

    keys: list[str]
    aggregates: dict[str, str] | None = None
    rank: str = "_layer"
    live: str = "true"

    def applied(self, target: DataFrame, deltas: DataFrame) -> DataFrame:
        """Merge ``deltas`` into ``target`` and return the live rows.

        Unaffected ``target`` rows are not shuffled as long as the delta keys can be broadcast.
        """
        if not self.aggregates and self.rank == "_layer":
            unchanged = anti_join_small(target, deltas, self.keys)
            candidates = deltas
        else:
            changed_keys = KeySet.of(deltas, self.keys[:1], target.schema)
            unchanged = changed_keys.outside(target)
            candidates = changed_keys.inside(target).union(deltas)
        return unchanged.drop("_layer").union(self.fold(candidates).where(self.live))

    def fold(self, layers: DataFrame) -> DataFrame:
        """Merge rows across ``_layer`` values. Merging adjacent layers first gives the same result."""
        columns = layers.drop("_layer").columns
        if self.aggregates:
            agg_exprs = (
                F.expr(aggregate).alias(name)
                for name, aggregate in self.aggregates.items()
            )
            aggregated = layers.groupBy(*self.keys).agg(*agg_exprs)
            return aggregated.select(*sorted(aggregated.columns, key=columns.index))
        ranked = layers.withColumn("_rank", F.expr(f"struct({self.rank})"))
        max_ranks = ranked.groupBy(*self.keys).agg(F.expr("max(_rank) AS _highest"))
        return (
            lookup_join(ranked, max_ranks, self.keys)
            .where("_highest IS NULL OR _rank = _highest")
            .select(*columns)
        )
