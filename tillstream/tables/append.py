"""Append-only file tables (Parquet by default) with idempotent loads."""

import posixpath
from collections.abc import Callable, Iterable
from datetime import date
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillstream.operators.frames import empty_dataframe
from tillstream.tables.folders import Folder, StorageUsage, validate_path_segment

# ORC builds column dictionaries as search trees, by default for columns with up to 80% distinct values. For IDs,
# timestamps and addresses this dominates write cost, so limit dictionary encoding to low-cardinality columns.
_WRITE_OPTIONS = {"orc": {"orc.dictionary.key.threshold": "0.02"}}


class AppendTable:
    """A table partitioned as ``[day=<date>/]load=<load_id>/``, compatible with any reader of its file format.

    Each load is staged, moved into its own partitions and then committed with a marker under ``_loads``.
    Loads are therefore idempotent, and streaming and batch jobs can share the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_day: bool = False,
        file_format: str = "parquet",
    ) -> None:
        fields = (
            StructType.fromDDL(schema).fields
            if isinstance(schema, str)
            else schema.fields
        )
        self.schema = StructType(
            [StructField("day", DateType(), nullable=False), *fields]
            if by_day
            else fields
        )
        self.folder = Folder(spark, path)
        self.by_day = by_day
        self._spark = spark
        self._file_format = file_format
        if self.folder.glob("load=*" if by_day else "day=*"):
            raise ValueError(f"{path} is {'not ' if by_day else ''}divided by day")

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        return self.folder.exists(f"_loads/{validate_path_segment(load_id)}")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` unless ``load_id`` is already committed, creating the table if needed."""
        if self.has_load(load_id):
            return
        balanced_df = df.hint("rebalance", "day") if self.by_day else df
        self._swap_in(
            self.folder.stage(
                f"_staging/{load_id}", lambda path: self._write(balanced_df, path)
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist. Uncommitted rewrites are not visible."""
        rewrite_id = self.unfinished_rewrite()
        df = self._read(
            [self.folder.path] if self.folder.exists() else [], without_load=rewrite_id
        )
        if rewrite_id and self.folder.exists(f"_rewrites/{rewrite_id}/old"):
            backup_path = self.folder / f"_rewrites/{rewrite_id}/old"
            df = df.union(self._read([backup_path], base=backup_path))
        return df

    def usage(self) -> StorageUsage:
        """Return the count and total size of the table's data files."""
        usages = [
            self.folder.usage(name)
            for name in self.folder.glob("day=*" if self.by_day else "load=*")
        ]
        return StorageUsage(
            sum(usage.files for usage in usages), sum(usage.bytes for usage in usages)
        )

    def usage_by_day(self) -> dict[str, StorageUsage]:
        """Return the storage usage of each day partition, keyed by date string."""
        return {
            name.removeprefix("day="): self.folder.usage(name)
            for name in self.folder.glob("day=*")
        }

    def rewrite(
        self,
        label: str,
        transform: Callable[[DataFrame, str], DataFrame],
        days: Iterable[date | str] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Replace the rows of ``days``, or all rows, with ``transform(old_df, load_id)``.

        The new files are staged and checked with ``verify(old_df, new_df)`` before they are swapped in.
        The old files are retained under ``_rewrites``, and concurrent loads are unaffected.
        To resume an interrupted rewrite, call again with the same ``label``.
        """
        load_id = (
            self.unfinished_rewrite()
            or f"rewrite{len(self._rewrites()):06d}-{validate_path_segment(label)}"
        )
        if load_id.partition("-")[2] != label:
            raise RuntimeError(f"{self.folder.path} must finish {load_id} first")
        rewrite_dir = f"_rewrites/{load_id}"
        replaced_dirs = self._pin_folders(f"{rewrite_dir}/replaced.txt", days)

        def write_and_verify(path: str) -> None:
            old_df = self._read([self.folder / name for name in replaced_dirs])
            self._write(transform(old_df, load_id), path)
            if verify:
                verify(old_df, self._read([path], base=path))

        self._swap_in(
            self.folder.stage(rewrite_dir, write_and_verify), load_id, replaced_dirs
        )

    def unfinished_rewrite(self) -> str | None:
        """Return the load ID of an interrupted or in-progress rewrite, if any."""
        return next(
            (name for name in self._rewrites()[-1:] if not self.has_load(name)), None
        )

    def leftovers(self) -> list[str]:
        """List the directories of replaced files and failed attempts, which are unused and safe to delete."""
        patterns = ("_rewrites/*/old", "_rewrites/*/attempt-*", "_staging/*/attempt-*")
        matches = (
            name
            for pattern in patterns
            for name in self.folder.glob(pattern)
            if not name.endswith(".ready")
        )
        return [
            self.folder / name for name in matches if self.has_load(name.split("/")[1])
        ]

    def _rewrites(self) -> list[str]:
        return [posixpath.basename(name) for name in self.folder.glob("_rewrites/*")]

    def _swap_in(
        self, staging_dir: str, load_id: str, replaced_dirs: Iterable[str] = ()
    ) -> None:
        """Apply the pending moves one day partition at a time, then write the load's commit marker."""
        moves = [
            (posixpath.dirname(name), name, f"_rewrites/{load_id}/old/{name}")
            for name in replaced_dirs
        ]
        if self.by_day:
            day_dirs = map(posixpath.basename, self.folder.glob(f"{staging_dir}/day=*"))
            moves += [
                (day_dir, f"{staging_dir}/{day_dir}", f"{day_dir}/load={load_id}")
                for day_dir in day_dirs
            ]
        else:
            moves.append(("", staging_dir, f"load={load_id}"))
        for _, source, target in sorted(moves, key=itemgetter(0)):
            if self.folder.exists(source):
                self.folder.move(source, target)
        self._announce(load_id, replaced_dirs)
        self.folder.make(f"_loads/{load_id}")

    def _announce(self, load_id: str, replaced_dirs: Iterable[str]) -> None:
        """Hook for registering partition changes in a catalog. Path-based readers discover them automatically."""

    def _pin_folders(
        self, manifest_path: str, days: Iterable[date | str] | None
    ) -> list[str]:
        """Return the load directories to rewrite, persisted in a manifest so that retries use the same set."""
        if not self.folder.exists(manifest_path):
            patterns = (
                [self._load_pattern()]
                if days is None
                else map(self._load_pattern, days)
            )
            committed = {
                name.removeprefix("_loads/") for name in self.folder.glob("_loads/*")
            }
            load_dirs = (
                name for pattern in patterns for name in self.folder.glob(pattern)
            )
            self.folder.write_text(
                manifest_path,
                "\n".join(d for d in load_dirs if d.rpartition("=")[2] in committed),
            )
        return self.folder.read_text(manifest_path).splitlines()

    def _load_pattern(self, day: date | str = "*", load_id: str = "*") -> str:
        return f"day={day}/load={load_id}" if self.by_day else f"load={load_id}"

    def _read(
        self, paths: list[str], base: str | None = None, without_load: str | None = None
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self.schema)
        reader = self._spark.read.schema(
            StructType([*self.schema, StructField("load", StringType())])
        )
        df = reader.option("basePath", base or self.folder.path).load(
            paths, self._file_format
        )
        return (df.where(col("load") != without_load) if without_load else df).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, path: str) -> None:
        writer = self._enforce_schema(df).write.options(
            **_WRITE_OPTIONS.get(self._file_format.lower(), {})
        )
        writer.save(path, self._file_format, partitionBy="day" if self.by_day else None)

    def _enforce_schema(self, df: DataFrame) -> DataFrame:
        """Reject missing or mistyped columns immediately, and fail at write time on nulls in non-nullable columns."""
        dtypes = dict(df.dtypes)
        invalid_cols = [
            field.name
            for field in self.schema
            if dtypes.get(field.name) != field.dataType.simpleString()
        ]
        if invalid_cols:
            raise TypeError(
                f"columns missing or mistyped for {self.folder.path}: {', '.join(invalid_cols)}"
            )
        null_check = (
            "coalesce(`{0}`, raise_error('required column {0} is null')) AS `{0}`"
        )
        return df.selectExpr(
            *(
                ("`{0}`" if field.nullable else null_check).format(field.name)
                for field in self.schema
            )
        )
