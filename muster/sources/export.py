"""Access to the tables exported from the management database."""

from pyspark.sql import DataFrame, SparkSession

from muster.scaling.concurrency import map_concurrently
from muster.sources.schemas import SCHEMAS, enforce_schema
from muster.storage.files import SharedPath
from muster.storage.tables import StoredTable

CATALOG_PREFIX = "catalog:"


class Export:
    """The source tables of an export, exposed as lazily loaded attributes.

    ``location`` is a directory or ``catalog:<database>``. In a directory, a table is either plain
    Parquet at ``<name>.parquet`` (a file or a directory), or a :class:`StoredTable` at ``<name>``
    as written by the database extract and the load audit. Each table is validated against its
    declared schema on first access, so jobs fail fast on a mismatch.
    """

    app_assets: DataFrame
    change_feed: DataFrame
    code_names: DataFrame
    collections: DataFrame
    devices: DataFrame
    directory_users: DataFrame
    downloads: DataFrame
    memberships: DataFrame
    site_systems: DataFrame
    status_messages: DataFrame
    update_catalog: DataFrame
    update_status: DataFrame

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Export") -> "Export":
        """Open the export at a location, or reuse the given one to avoid relisting its files."""
        return source if isinstance(source, Export) else cls(spark, source)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"an export has no table {name!r}")
        table = self._read(name)
        setattr(self, name, table)
        return table

    def load(self, *names: str) -> dict[str, DataFrame]:
        """Load and validate tables concurrently. Jobs should call this before their first write."""
        return map_concurrently(self.spark, names, lambda name: getattr(self, name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a plain Parquet or catalog table as a stream that also picks up new files."""
        validated_schema = getattr(self, name).schema
        # Spark skips files more than maxFileAge older than the newest; set it so none is skipped.
        reader = self.spark.readStream.option("maxFileAge", "100000000d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if catalog_table := self._catalog_table(name):
            return enforce_schema(reader.table(catalog_table), name)
        path = self._plain_path(name)
        if not path.exists():
            raise ValueError(
                f"a stream cannot follow a stored table; deliver its files to {path}"
            )
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        suffix = "{parquet}" if path.is_file() else "parquet"
        return reader.schema(validated_schema).parquet(
            f"{self.location}/{name}.{suffix}"
        )

    def _catalog_table(self, name: str) -> str | None:
        database = self.location.removeprefix(CATALOG_PREFIX)
        return None if database == self.location else f"{database}.{name}"

    def _plain_path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        if catalog_table := self._catalog_table(name):
            df = self.spark.table(catalog_table)
        elif (path := self._plain_path(name)).exists():
            df = self.spark.read.parquet(str(path))
        else:
            df = StoredTable(self.spark, f"{self.location}/{name}").read()
        return enforce_schema(df, name)
