"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and Spark can't overwrite a directory that it is reading. Each change is therefore
written to a new directory under ``data/`` and committed by adding a small manifest under ``versions/`` that
lists the table's data directories. A job that fails at any point leaves the previous version intact.

Merges are merge-on-read: a batch is committed as a delta without rewriting existing rows, and readers apply the
deltas until ``repack`` compacts them.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkeeper.operators.deltas import MergeRule
from martkeeper.operators.joins import prefilter_by_keys
from martkeeper.operators.merge import union_batches
from martkeeper.sources.files import Folder, TempFolderManager

# Tiered compaction: this many deltas of the same tier are compacted into one, which limits write amplification.
_DELTAS_PER_COMPACTION = 8


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partitioning: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    deltas: list[str] = field(default_factory=list)
    merges: int = 0
    rule: dict | None = None
    notes: dict = field(default_factory=dict)

    def emptied(self) -> "_Version":
        return replace(self, folders=[], deltas=[], merges=0, rule=None)


class Table:
    """A published table at ``path``. Supports one writer at a time.

    If ``schema`` is declared, rows are conformed to it on write and a missing table reads as empty.
    ``notes`` are small JSON metadata values committed with the rows, which jobs use to track progress. A note
    persists until it is overwritten, or the table is truncated or dropped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._declared = StructType.fromDDL(schema) if schema else None
        self._versions = Folder(spark, f"{self.path}/versions")
        self._data = TempFolderManager(spark, f"{self.path}/data")
        self._seen: _Version | None = None

    def exists(self) -> bool:
        return self._latest().schema is not None

    @property
    def version(self) -> int:
        """The current version number, incremented by every commit."""
        return self._latest().number

    @property
    def notes(self) -> Mapping:
        return self._latest().notes

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect it, unless they truncate or drop the table."""
        version = self._latest()
        if not version.deltas:
            return self._scan(version, version.folders, self._schema_of(version))
        return (
            MergeRule(**version.rule)
            .applied(*self._stored_and_deltas(version))
            .to(self._schema_of(version))
        )

    def read_keys(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``prefilter_by_keys(read(), keys_df, keys)`` without merging any other rows.

        ``keys`` must be a subset of the merge keys.
        """
        version = self._latest()
        if not version.deltas:
            return prefilter_by_keys(self.read(), keys_df, keys)
        rule = MergeRule(**version.rule)
        layers = union_batches(*self._stored_and_deltas(version))
        return (
            rule.fold(prefilter_by_keys(layers, keys_df, keys))
            .where(rule.live)
            .to(self._schema_of(version))
        )

    def start_from(self, path: str) -> "Table":
        """Shallow-clone the table at ``path`` as the first version, keeping its partitioning. It is never modified."""
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")
        if is_published(self.spark, path):
            initial_version = replace(Table(self.spark, path)._latest(), notes={})
        else:
            df = (
                self.spark.read.schema(self._declared)
                if self._declared
                else self.spark.read
            ).parquet(path)
            folder = Folder(self.spark, path).uri()
            partition_columns = re.findall("/([^/=]+)=", "".join(df.inputFiles()[:1]))[
                folder.count("=") :
            ]
            partition_columns = [
                name for name in partition_columns if name in df.columns
            ]
            initial_version = _Version(
                0, df.schema.jsonValue(), partition_columns, [folder]
            )
        self._publish(replace(initial_version, number=self.version))
        return self

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version, folder = self._write(self._latest().emptied(), df)
        self._publish(replace(version, folders=[folder]), notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df``, creating the table if it doesn't exist."""
        version, folder = self._write(self._ready_for(None), df)
        self._publish(replace(version, folders=[*version.folders, folder]), notes)

    def merge(
        self, batch: DataFrame, rule: MergeRule, notes: Mapping | None = None
    ) -> None:
        """Merge ``batch`` into the table according to ``rule``, writing it as a delta instead of rewriting the table.

        All of a table's deltas share one rule, so changing the rule first compacts the table.
        """
        version, folder = self._write(self._ready_for(asdict(rule)), batch)
        deltas = [*version.deltas, folder]
        merge_count = version.merges + 1
        while merge_count % _DELTAS_PER_COMPACTION == 0:
            compacted = rule.fold(
                self._deltas(version, deltas[-_DELTAS_PER_COMPACTION:])
            )
            deltas[-_DELTAS_PER_COMPACTION:] = [self._write(version, compacted)[1]]
            merge_count //= _DELTAS_PER_COMPACTION
        self._publish(
            replace(
                version, deltas=deltas, merges=version.merges + 1, rule=asdict(rule)
            ),
            notes,
        )

    def note(self, notes: Mapping) -> None:
        """Commit new notes without changing the data."""
        self._publish(self._latest(), notes)

    def repack(self) -> None:
        """Compact the table into fewer files with no deltas. Useful after many appends or merges."""
        self.replace(self.read())

    def truncate(self) -> None:
        """Truncate the table and delete the data files written by this instance."""
        version = self._latest()
        self._publish(
            replace(
                version.emptied(), schema=self._schema_of(version).jsonValue(), notes={}
            )
        )
        self._data.remove_own()

    def drop(self) -> None:
        """Drop the table and delete the data files written by this instance."""
        if self.exists():
            self._publish(_Version(self.version))
        self._data.remove_own()

    def unused_folders(self) -> list[str]:
        """List the data directories that the current version doesn't reference, for a retention job to delete."""
        referenced = {
            folder.rsplit("/", 1)[-1]
            for folder in self._latest().folders + self._latest().deltas
        }
        return [
            f"{self._data.path}/{name}"
            for name in sorted(self._data.names())
            if name not in referenced
        ]

    def _schema_of(self, version: _Version) -> StructType:
        if not (self._declared or version.schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._declared or StructType.fromJson(version.schema)

    def _scan(
        self, version: _Version, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        # Spark's partition discovery supports only one root directory at a time.
        path_groups = (
            [[folder] for folder in folders] if version.partitioning else [folders]
        )
        scans = (
            self.spark.read.schema(schema).parquet(*paths) for paths in path_groups
        )
        return union_batches(*scans).select(*schema.names)

    def _layer(
        self, version: _Version, folders: Sequence[str], index: int
    ) -> DataFrame:
        return self._scan(
            version, folders, StructType.fromJson(version.schema)
        ).withColumn("_layer", F.lit(index))

    def _deltas(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        return union_batches(
            *(
                self._layer(version, [folder], index)
                for index, folder in enumerate(folders, 1)
            )
        )

    def _stored_and_deltas(self, version: _Version) -> tuple[DataFrame, DataFrame]:
        return self._layer(version, version.folders, 0), self._deltas(
            version, version.deltas
        )

    def _ready_for(self, rule: dict | None) -> _Version:
        """Return the current version, compacting first if its deltas use a different merge rule."""
        if self._latest().rule not in (None, rule):
            self.repack()
        return self._latest()

    def _write(self, version: _Version, df: DataFrame) -> tuple[_Version, str]:
        if self._declared or version.folders or version.deltas:
            schema = self._schema_of(version)
            df = df.select(*schema.names).to(schema)
        folder = self._data.new()
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*version.partitioning).parquet(folder)
        return replace(version, schema=df.schema.toNullable().jsonValue()), folder

    def _publish(self, staged: _Version, notes: Mapping | None = None) -> None:
        version = replace(
            staged, number=staged.number + 1, notes={**staged.notes, **(notes or {})}
        )
        self._versions.add_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def _latest(self) -> _Version:
        if self._seen is None:
            manifests = [
                name for name in self._versions.names() if name.endswith(".json")
            ]
            self._seen = self._load(max(manifests)) if manifests else _Version()
        while self._versions.holds(
            next_manifest := _version_filename(self._seen.number + 1)
        ):
            self._seen = self._load(next_manifest)
        return self._seen

    def _load(self, filename: str) -> _Version:
        return _Version(**json.loads(self._versions.read_text(filename)))


def is_published(spark: SparkSession, path: str) -> bool:
    return not path.endswith(".parquet") and Folder(spark, path).holds("versions")


def read_location(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a published table or plain Parquet from ``path``."""
    if is_published(spark, path):
        return Table(spark, path, schema).read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _version_filename(number: int) -> str:
    return f"{number:012d}.json"
