"""Versioned, file-based output tables with atomic commits.

Overwriting a folder in place exposes partial data to readers if a job fails. Instead, each write
goes to a new folder under ``data/`` and is then committed by adding a manifest to ``versions/``
that lists the table's current folders. Nothing is ever overwritten or deleted, so a job can read
the table that it is replacing.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muster.scaling.concurrency import map_concurrently
from muster.scaling.joins import broadcast_if_measured_small, semi_join
from muster.storage.files import SharedPath

# Tiered compaction merges this many folders of one generation into a single folder of the next.
# This keeps the folder count low for readers and write amplification logarithmic.
MERGE_FAN_IN = 16

# Hash bucket count and Parquet row group size (the unit of data skipping) for clustered tables.
N_BUCKETS = 65_536
ROWS_PER_GROUP = 50_000

_VERSION_DIGITS = 12
_VERSION_FILE = "table.json"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a committed table version. Version 0 is the table before its first write."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_step: int = -1


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write: ``rows`` is readable, but not part of the table until ``publish``."""

    rows: DataFrame
    publish: Callable[[], object]


class StoredTable:
    """A versioned table that supports full overwrites and single-writer appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partition_by = partition_by
        self.file_format = file_format
        self._number = 0

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        number = self._number or (self.path / "versions").count(
            "[0-9]" * _VERSION_DIGITS
        )
        while self._version_folder(number + 1).exists():
            number += 1
        self._number = number
        if not number:
            return TableVersion()
        return TableVersion(
            **json.loads((self._version_folder(number) / _VERSION_FILE).read_text())
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version_folder(1).exists()

    def folders(self) -> list[str]:
        """Return the current version's data paths, for non-Spark readers."""
        return [f"{self.path}/{folder}" for folder in self.current().folders]

    def obsolete_folders(self) -> list[str]:
        """List data folders from old versions and aborted writes, for a retention job to delete.

        In-progress writes are listed too, so only delete folders older than the longest run.
        """
        active_folders = {folder.split("/")[1] for folder in self.current().folders}
        data_path = self.path / "data"
        return [
            f"{data_path}/{name}"
            for name in data_path.names("*")
            if name not in active_folders
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._load(self._published())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table, creating it if needed, and read back the new rows."""
        staged_write = self.prepare(df)
        staged_write.publish()
        return staged_write.rows

    def prepare(self, df: DataFrame) -> StagedWrite:
        """Stage a :meth:`replace`, so that a job can write all its tables before committing any."""
        new_folders = self._write(df)
        staged_df = self._load(
            TableVersion(schema=df.schema.jsonValue(), folders=new_folders)
        )
        return StagedWrite(
            staged_df, lambda: self._publish(df.schema, lambda _: new_folders)
        )

    def append(self, df: DataFrame, step: int) -> None:
        """Append rows idempotently. Replaying a step, e.g. after a restart, is a no-op."""
        if step > self.current().last_step:
            new_folders = self._write(df)
            self._publish(df.schema, lambda folders: folders + new_folders, step)

    def compact(self) -> None:
        """Compact appended folders once enough accumulate. Safe to run concurrently with writes."""
        self._compact(self.current())

    def draft(self) -> "StoredTable":
        """Return a staging table for building this table's contents, invisible to its readers."""
        return StoredTable(
            self.spark, f"{self.path}/draft", self.partition_by, self.file_format
        )

    def publish_draft(self) -> DataFrame:
        """Commit the draft as this table's contents without copying data, and return its rows."""
        draft_version = self.draft()._published()
        folders = [f"draft/{folder}" for folder in draft_version.folders]
        return self._load(
            self._publish(StructType.fromJson(draft_version.schema), lambda _: folders)
        )

    def _compact(self, version: TableVersion, generation: int = 0) -> None:
        candidates = [
            name for name in version.folders[1:] if f"/write={generation}-" in name
        ]
        if len(candidates) >= MERGE_FAN_IN:
            compacted = self._write(
                self._merge(self._load(version, candidates)), generation + 1
            )

            def replace_with_compacted(folders: list[str]) -> list[str]:
                remaining = [name for name in folders if name not in candidates]
                return (
                    remaining + compacted
                    if set(candidates) <= set(folders)
                    else folders
                )

            self._compact(
                self._publish(
                    StructType.fromJson(version.schema), replace_with_compacted
                ),
                generation + 1,
            )

    def _merge(self, delta_df: DataFrame) -> DataFrame:
        return delta_df

    def _published(self) -> TableVersion:
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _version_folder(self, number: int) -> SharedPath:
        return self.path / f"versions/{number:0{_VERSION_DIGITS}d}"

    def _load(
        self, version: TableVersion, folders: Sequence[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        folders = version.folders if folders is None else folders
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.option("basePath", paths[0].rpartition("/write=")[0])
        return reader.load(paths, self.file_format, schema).select(*schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)

    def _write(self, df: DataFrame, generation: int = 0) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return the folders to commit."""
        folder = f"data/write={generation}-{uuid4().hex}"
        self._writer(df).save(f"{self.path}/{folder}", self.file_format)
        return [folder] if (self.path / folder).count("[!_.]*") else []

    def _publish(
        self,
        schema: StructType,
        update_folders: Callable[[list[str]], list[str]],
        step: int = -1,
    ) -> TableVersion:
        """Apply ``update_folders`` to the folder list and commit, retrying on a write conflict."""
        while True:
            base = self.current()
            version = TableVersion(
                base.number + 1,
                schema.jsonValue(),
                update_folders(base.folders),
                max(step, base.last_step),
            )
            manifest_json = json.dumps(asdict(version))
            if self._version_folder(version.number).create_folder_with(
                _VERSION_FILE, manifest_json
            ):
                return version


class LabelPartitionedTable(StoredTable):
    """A table partitioned by its ``label`` column that supports per-label overwrites.

    The partition value is a hash of the label. This makes any label path-safe and distinguishes
    null from the empty string, which Spark would otherwise write to the same partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["label_digest"])

    def read(self, labels: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current rows, pruning partitions to ``labels`` if given."""
        if labels is None:
            return super().read()
        version = self._published()
        suffixes = self._partitions(labels)
        return self._load(
            version, [name for name in version.folders if name.endswith(suffixes)]
        )

    def replace_labels(self, df: DataFrame, labels: Iterable[str | None]) -> DataFrame:
        """Atomically overwrite the partitions for ``labels`` and read back the full table.

        A listed label with no new rows is cleared. Other partitions are left untouched.
        """
        new_folders = self._write(df)
        suffixes = self._partitions(labels)
        if not all(name.endswith(suffixes) for name in new_folders):
            raise ValueError("the rows carry a label that is not being replaced")
        version = self._publish(
            df.schema,
            lambda folders: [name for name in folders if not name.endswith(suffixes)]
            + new_folders,
        )
        return self._load(version)

    def _write(self, df: DataFrame, generation: int = 0) -> list[str]:
        digest = F.coalesce(F.sha2("label", 256), F.lit("none"))
        return [
            f"{folder}/{partition}"
            for folder in super()._write(
                df.withColumn("label_digest", digest), generation
            )
            for partition in (self.path / folder).names("label_digest=*")
        ]

    @staticmethod
    def _partitions(labels: Iterable[str | None]) -> tuple[str, ...]:
        digests = (
            "none" if label is None else hashlib.sha256(label.encode()).hexdigest()
            for label in labels
        )
        return tuple(f"/label_digest={digest}" for digest in digests)


class ClusteredTable(StoredTable):
    """A table that supports key lookups without a full scan.

    Rows are sorted by their key's hash bucket and stored in small Parquet row groups. A lookup
    pushes down a bucket predicate so that the scan skips non-matching row groups.
    """

    def __init__(
        self, spark: SparkSession, path: str, cluster_by: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.cluster_by = list(cluster_by)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only``.

        ``only`` must include every ``cluster_by`` column.
        """
        version = self._published()
        return self._lookup(version, only)(version.folders)

    def _lookup(
        self, version: TableVersion, only: DataFrame | None
    ) -> Callable[[list[str]], DataFrame]:
        """Return a function that reads matching rows from a subset of the version's folders."""
        if only is None:
            return lambda folders: self._load(version, folders)
        schema = StructType.fromJson(version.schema)
        keys = only.select(
            *(F.col(key).cast(schema[key].dataType) for key in self.cluster_by)
        )
        (buckets,) = keys.agg(F.collect_set(self._bucket())).first()
        bucket_filter = f"_bucket IN ({', '.join(map(str, buckets or ['NULL']))})"
        bucketed_version = TableVersion(
            schema=schema.add("_bucket", "integer").jsonValue()
        )
        return lambda folders: semi_join(
            self._load(bucketed_version, folders).where(bucket_filter).drop("_bucket"),
            only,
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.cluster_by), F.lit(N_BUCKETS)).cast("int")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
        bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        writer = bucketed_df.sortWithinPartitions("_bucket").write
        return writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP)


class KeyedTable(ClusteredTable):
    """A single-writer, merge-on-read table whose upserts write only the affected keys.

    An upsert appends the new rows and a tombstone for each deleted key, tagged with the step.
    Reads keep the rows from each key's latest step. Keys must not be null. By default, the table
    is clustered by all key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, cluster_by or keys)
        self.keys = list(keys)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        version = self._published()
        read_folders = self._lookup(version, only)
        df = read_folders(version.folders)
        if len(version.folders) > 1:
            df = self._without_superseded(df, read_folders(version.folders[1:]))
        return df.where(~F.col("_is_marker")).drop("_step", "_is_marker")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read back the new rows. ``replace(read())`` fully compacts it."""
        super().replace(self._stamped(df, self.current().last_step))
        return self.read()

    def upsert(
        self, df: DataFrame, step: int, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete any other keys in ``cleared``."""
        delta_df = self._stamped(df, step)
        if cleared is not None:
            tombstones = self._stamped(cleared.select(*self.keys), step, is_marker=True)
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self.append(delta_df, step)

    def _merge(self, delta_df: DataFrame) -> DataFrame:
        return self._without_superseded(delta_df, delta_df)

    def _without_superseded(self, df: DataFrame, delta_df: DataFrame) -> DataFrame:
        latest_steps = delta_df.groupBy(*self.keys).agg(F.max("_step").alias("_newest"))
        return (
            df.join(broadcast_if_measured_small(latest_steps), self.keys, "left")
            .where(F.col("_newest").isNull() | (F.col("_step") == F.col("_newest")))
            .select(*df.columns)
        )

    @staticmethod
    def _stamped(df: DataFrame, step: int, is_marker: bool = False) -> DataFrame:
        return df.withColumns(
            {"_step": F.lit(step).cast("long"), "_is_marker": F.lit(is_marker)}
        )


def replace_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Stage overwrites of a folder's tables concurrently, and commit only if all writes succeed."""
    staged_writes = map_concurrently(
        spark,
        tables,
        lambda name: StoredTable(spark, f"{folder}/{name}").prepare(tables[name]()),
    )
    for staged_write in staged_writes.values():
        staged_write.publish()
    return {name: staged_write.rows for name, staged_write in staged_writes.items()}
