"""Change detection for tables derived incrementally from pixel hits.

A new hit can add an event, but it can also supersede a previously loaded duplicate and so remove an
event. Derived tables therefore cannot be append-only. Instead, each event group affected by a load
is recomputed.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tillstream.curated import events
from tillstream.operators.frames import cached, empty_dataframe
from tillstream.operators.lookups import filter_by_keys
from tillstream.session import materialise
from tillstream.tables.fan_out import write_all
from tillstream.tables.merge import MergeTable

_DEDUP_LEDGER_SCHEMA = "copy_hash BIGINT, copy_key STRING, message_id BIGINT"


class AffectedGroups(NamedTuple):
    """The events in the groups affected by a load.

    Attributes:
        current: The events remaining after deduplication, used to recompute each group's rows.
        outdated: All events that the stored rows may have been derived from.
    """

    current: DataFrame
    outdated: DataFrame


class EventLedger:
    """Stores the minimum message ID per deduplication key and, separately, the hits a derived table uses.

    ``select_hits`` selects those hits and adds ``group_columns``. Both tables are sorted by their lookup hash,
    so a load skips most of their data pages and never shuffles historical data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        select_hits: Callable[[DataFrame], DataFrame],
        group_columns: Sequence[str],
    ) -> None:
        self._grouped = lambda hits: select_hits(hits).withColumn(
            "group_hash", xxhash64(*group_columns)
        )
        empty_hits_df = self._grouped(
            empty_dataframe(
                spark, StructType.fromDDL(f"{events.SCHEMA}, copy_hash BIGINT")
            )
        )
        self._hits = MergeTable(
            spark, f"{path}/hits", empty_hits_df.schema.toDDL(), _deduplicate_hits
        )
        self._firsts = MergeTable(
            spark, f"{path}/firsts", _DEDUP_LEDGER_SCHEMA, _min_message_id_per_key
        )

    def merge(self, new_hits_df: DataFrame, load_id: str) -> AffectedGroups:
        """Record new hits and return the groups that contain one of them or a duplicate of one."""
        with cached(
            new_hits_df.withColumn("copy_hash", xxhash64("copy_key"))
        ) as batch_df:
            write_all(
                [
                    (self._firsts.merge, batch_df),
                    (self._hits.merge, self._grouped(batch_df)),
                ],
                load_id,
            )
            hits = self._hits.read_unmerged()
            affected_df = materialise(
                filter_by_keys(
                    hits, filter_by_keys(hits, batch_df, "copy_hash"), "group_hash"
                ).distinct()
            )
        min_ids_df = _min_message_id_per_key(
            filter_by_keys(self._firsts.read_unmerged(), affected_df, "copy_hash")
        )
        return AffectedGroups(
            affected_df.join(min_ids_df, ["copy_key", "message_id"], "left_semi"),
            affected_df,
        )


def _deduplicate_hits(hits: DataFrame) -> DataFrame:
    return hits.distinct().sortWithinPartitions("group_hash")


def _min_message_id_per_key(copies: DataFrame) -> DataFrame:
    min_ids_df = copies.groupBy("copy_hash", "copy_key").agg(
        F.min("message_id").alias("message_id")
    )
    return min_ids_df.sortWithinPartitions("copy_hash")
