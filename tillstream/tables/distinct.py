"""A table that deduplicates rows across all loads, however late the duplicates arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillstream.operators.lookups import filter_by_keys
from tillstream.session import materialise
from tillstream.tables.merge import MergeTable


class DeduplicatedTable:
    """Distinct rows, stored with a row hash and sorted by ``cluster``, a BIGINT such as an hour or a key hash.

    Each load reads only the clusters it touches and is compared only against stored rows with a matching hash.
    Shuffle volume therefore scales with the size of the load rather than the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, cluster: Column
    ) -> None:
        storage_schema = f"{schema}, cluster BIGINT, digest BIGINT, load STRING"
        self._table = MergeTable(
            spark,
            path,
            storage_schema,
            lambda df: df.sortWithinPartitions("cluster", "digest"),
        )
        self._columns = self._table.schema.names[:-3]
        self._keys = {"cluster": cluster, "digest": xxhash64(*self._columns)}

    def add(self, df: DataFrame, load_id: str) -> DataFrame:
        """Insert and return the rows not already in the table. Replaying the latest load returns the same rows."""
        if not self._table.has_load(load_id):
            new_df = df.select(*self._columns).distinct().withColumns(self._keys)
            if self._table.version():
                new_df = materialise(new_df)
                candidates_df = filter_by_keys(
                    filter_by_keys(self._table.read_unmerged(), new_df, "cluster"),
                    new_df,
                    "digest",
                )
                new_df = new_df.subtract(candidates_df.select(*new_df.columns))
            self._table.merge(new_df.withColumn("load", lit(load_id)), load_id)
        return (
            self._table.read_newest_part()
            .where(col("load") == load_id)
            .select(*self._columns)
        )

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read_unmerged().select(*self._columns)

    def read_clusters(self, df: DataFrame) -> DataFrame:
        """Return the stored rows in the same clusters as ``df``, each with the ``load`` that inserted it."""
        matched_df = filter_by_keys(
            self._table.read_unmerged(), df.withColumns(self._keys), "cluster"
        )
        return matched_df.select(*self._columns, "load")
