"""The working directory for the tables, topics and streaming checkpoints of a single plan run."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.streaming.runner import StreamSettings
from tillstream.tables.append import AppendTable
from tillstream.tables.folders import ScratchFolder

# Defaults for plans that depend on a point in time; each plan accepts an override as an argument.
REPORT_TIME = datetime(2024, 4, 8, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)
REPAIR_DAY = date(2024, 3, 20)


class Workspace:
    """A new folder under ``spark.checkpoint.dir``; ``workspace / name`` is a path inside it."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._root = ScratchFolder(spark, prefix)
        self.quarantine = self / "quarantine"
        self.stream = StreamSettings(checkpoint=self / "checkpoint")

    def __truediv__(self, name: str) -> str:
        return self._root / name

    def locations(self, table_names: Iterable[str]) -> dict[str, str]:
        """Map each table name to its path in this workspace."""
        return {name: self / name for name in table_names}

    def remove_replaced_files(self) -> None:
        """Delete the stale data files left behind by this run's table rewrites."""
        self._root.remove("*/_rewrites/*/old")

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        """Read the rows that a job has appended to a table in this workspace."""
        return AppendTable(self._spark, self / table_name, schema).read()
