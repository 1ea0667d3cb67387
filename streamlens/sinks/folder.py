"""The directory that stores a job's outputs and checkpoints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from streamlens import storage
from streamlens.session import driver_side_listing
from streamlens.sinks.tables import KeyedTable, VersionedFolder


class JobFolder:
    """Provides access to a job's outputs by name.

    Pass the ``out_dir`` of a previous execution to resume or update it. Otherwise, the job uses a new
    directory, named after ``label``, under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, label: str) -> None:
        self.spark = spark
        self.root = (out_dir or storage.make_unique_path(spark, label)).rstrip("/")

    @classmethod
    def resumable(
        cls, spark: SparkSession, out_dir: str | None, label: str, **parameters: object
    ) -> "JobFolder":
        """Open the folder of a resumable job, checking that any saved progress has the same ``parameters``.

        Parameters that are column functions are compared by the expression they build.
        """
        folder = cls(spark, out_dir, label)
        signature = " ".join(
            [
                label,
                *(
                    f"{name}={_describe(value)}"
                    for name, value in sorted(parameters.items())
                ),
            ]
        )
        stored_signature = folder.remembered("job", lambda: signature)
        if stored_signature != signature:
            raise ValueError(
                f"{folder.root} holds the progress of '{stored_signature}' and cannot be resumed as '{signature}'"
            )
        return folder

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "JobFolder":
        """Return a subfolder for a group of outputs."""
        return JobFolder(self.spark, self.path(name), name)

    def remembered(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return the value persisted under ``name``, initialising it from ``default_factory`` on first access."""
        return storage.read_or_create_text(
            self.spark, self.path(f"_{name}"), default_factory
        )

    def versioned(self, name: str) -> VersionedFolder:
        """Return the named output as a versioned folder."""
        return VersionedFolder(self.spark, self.path(name))

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return the named output as a table that is updated by key."""
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        version: int | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a full snapshot as Parquet, partitioned by the ``by`` columns, and read it back.

        By default it is committed as the next version, superseding earlier ones. An explicit ``version`` is
        written only once.
        """
        output = self.versioned(name)
        version = output.next_version() if version is None else version
        output.commit(df.write.format("parquet").partitionBy(*by), version)
        with driver_side_listing(self.spark):
            return output.read(df.schema, [version]).select(*df.columns)

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into a keyed table and return the full updated table."""
        table = self.keyed_table(name, df.schema, keys)
        table.upsert(df)
        return table.read()


def _describe(value: object) -> object:
    return value(col("input")) if callable(value) else value
