"""Merge-on-read Parquet tables whose write cost scales with the size of the load rather than the table."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.frames import empty_dataframe, union_by_name
from tillstream.operators.ranking import last_per_key
from tillstream.tables.folders import Folder, validate_path_segment


class _Part(NamedTuple):
    """A directory containing the merged rows of versions ``first`` to ``last``, written by ``load``."""

    last: int
    first: int
    attempt: str
    load: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        last, first, attempt_id, load_id = name.split("-", 3)
        return cls(int(last), int(first), attempt_id, load_id)

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.attempt}-{self.load}"


class MergeTable:
    """A table stored as a base part plus a few newer deltas, which are merged by ``merge_fn``.

    Keys such as order IDs are uniformly distributed, so overwriting the affected partitions would
    rewrite the whole table on every load. Instead, each load is stored as a delta, and deltas are
    compacted into an older part once they reach half its size. Each row is therefore rewritten only
    O(log loads) times, and a read merges at most O(log loads) parts.

    ``merge_fn`` merges rows while preserving the schema, and its result must not depend on how the
    rows are split across loads. ``base_filter`` is a predicate selecting the rows to keep in the
    base part, where there are no older rows left to override.

    Only one writer at a time is supported. Parts are immutable and become visible only once the next
    manifest under ``_versions`` lists them, so loads are atomic. Reads and writes never need a full
    directory listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        base_filter: str | None = None,
    ) -> None:
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._spark = spark
        self._combine = merge_fn
        self._base_filter = base_filter

    def version(self) -> int:
        """Return the number of committed loads and compactions."""
        return _count_versions(self._folder)

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        is_latest = any(
            part.load == load_id for part in _read_live_parts(self._folder)[-1:]
        )
        return is_latest or self._folder.exists(
            f"_loads/{validate_path_segment(load_id)}"
        )

    def merge(self, df: DataFrame, load_id: str) -> None:
        """Merge ``df`` into the table unless ``load_id`` is already committed."""
        if not self.has_load(load_id):
            parts = _read_live_parts(self._folder)
            df = df.select(*self.schema.names)
            to_compact = self._due_for_folding(parts)
            self._add_part(
                self._scan(to_compact).union(df) if to_compact else df,
                load_id,
                parts,
                to_compact,
            )

    def compact(self) -> None:
        """Compact all deltas into the base part so that reads become a plain scan."""
        parts = _read_live_parts(self._folder)
        if len(parts) > 1:
            self._add_part(
                self._scan(parts), f"compaction-{parts[-1].last + 1}", parts, parts
            )

    def read(self) -> DataFrame:
        """Return the merged rows."""
        parts = _read_live_parts(self._folder)
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows without applying ``merge_fn`` across parts."""
        return self._scan(_read_live_parts(self._folder))

    def read_newest_part(self) -> DataFrame:
        """Return the rows of the part containing the latest load, which may also include earlier loads."""
        return self._scan(_read_live_parts(self._folder)[-1:])

    def _add_part(
        self, df: DataFrame, load_id: str, parts: list[_Part], to_compact: list[_Part]
    ) -> None:
        version = parts[-1].last + 1 if parts else 0
        new_part = _Part(
            version,
            to_compact[0].first if to_compact else version,
            uuid.uuid4().hex[:12],
            validate_path_segment(load_id),
        )
        merged_df = self._combine(df).select(*self.schema.names)
        if new_part.first == 0 and self._base_filter:
            merged_df = merged_df.where(self._base_filter)
        merged_df.write.parquet(self._folder / new_part.name)
        if parts:
            # The manifest identifies the latest load, so a load needs a marker only once another follows it.
            self._folder.make(f"_loads/{parts[-1].load}")
        live_parts = [*(part for part in parts if part not in to_compact), new_part]
        self._folder.write_text(
            _version_file_path(version), "\n".join(part.name for part in live_parts)
        )

    def _due_for_folding(self, parts: list[_Part]) -> list[_Part]:
        sizes = [self._folder.usage(part.name).bytes for part in parts]
        return next(
            (
                parts[index:]
                for index, size in enumerate(sizes)
                if size <= 2 * sum(sizes[index + 1 :])
            ),
            [],
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return empty_dataframe(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *(self._folder / part.name for part in parts)
        )


def list_superseded_parts(spark: SparkSession, path: str) -> list[str]:
    """List the parts of a merge or upsert table that new readers no longer use, for a retention policy to expire."""
    folder = Folder(spark, path)
    live_parts = _read_live_parts(folder)
    candidates = {
        part
        for part in map(_Part.named, folder.glob("[0-9]*"))
        if live_parts and part.last <= live_parts[-1].last
    }
    return [folder / part.name for part in sorted(candidates - set(live_parts))]


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}"


def _count_versions(folder: Folder) -> int:
    """Count versions in O(log n) lookups using exponential search, which relies on contiguous version numbers."""
    upper = next(
        limit
        for limit in (1 << bits for bits in count())
        if not folder.exists(_version_file_path(limit - 1))
    )
    return bisect_left(
        range(upper - 1),
        True,
        upper // 2,
        key=lambda v: not folder.exists(_version_file_path(v)),
    )


def _read_live_parts(folder: Folder) -> list[_Part]:
    """Return the parts listed in the latest manifest, oldest first."""
    num_versions = _count_versions(folder)
    return (
        list(
            map(
                _Part.named,
                folder.read_text(_version_file_path(num_versions - 1)).split(),
            )
        )
        if num_versions
        else []
    )


class UpsertTable:
    """A :class:`MergeTable` that supports upserts and deletes by primary key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._changes = MergeTable(
            spark,
            path,
            f"{schema}, revision BIGINT, present BOOLEAN",
            self._latest,
            "present",
        )

    def upsert(
        self, df: DataFrame, load_id: str, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``, unless ``load_id`` is already committed."""
        revision_expr = f"{self._changes.version()}L AS revision"
        change_dfs = [df.selectExpr("*", revision_expr, "true AS present")]
        if removed is not None:
            change_dfs.append(
                removed.selectExpr(*self._key, revision_expr, "false AS present")
            )
        self._changes.merge(union_by_name(change_dfs), load_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return (
            self._changes.read()
            .where("present")
            .select(*self._changes.schema.names[:-2])
        )

    def compact(self) -> None:
        """See :meth:`MergeTable.compact`."""
        self._changes.compact()

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self._key, ["revision", "present"])
