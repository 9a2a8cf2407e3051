"""Data quality checks on the tables written by the ingestion jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from tillstream.functions import json_text
from tillstream.operators.frames import union_by_name

# Key columns of the shipment tables as (table, column, entity, role). The entity is what the ID identifies, and the
# role names its count column: "keys" for a primary key, anything else for a foreign key.
_KEY_COLUMNS = [
    ("booking_orders", "OrderId", "order", "keys"),
    ("booking_shipments", "OrderIdRef", "order", "shipments"),
    ("booking_shipments", "ShipmentId", "shipment", "keys"),
    ("booking_labels", "ShipmentIdRef", "shipment", "labels"),
    ("booking_details", "ShipmentIdRef", "shipment", "details"),
]


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(target, problem, id, row_count)`` for IDs that would drop or duplicate rows when joining the four tables.

    A foreign key with no matching primary key is an ``orphan``. An unreferenced primary key is reported as
    ``no_shipments``, ``no_labels`` or ``no_details``. A duplicate primary key is ``repeated`` if its rows are identical
    and ``conflicting`` otherwise. All checks derive from per-ID aggregates, so they need one aggregation and no join.
    """

    def select_keys(table: str, column: str, entity: str, role: str) -> DataFrame:
        row_hash = (
            sha2(json_text.to_json_line(struct("*")), 256)
            if role == "keys"
            else lit(None).cast("string")
        )
        return (
            tables[table]
            .select(lit(entity), column, lit(role), row_hash)
            .toDF("names", "id", "role", "content")
        )

    role_counts = (
        count_if(col("role") == role).alias(role)
        for role in dict.fromkeys(role for *_, role in _KEY_COLUMNS)
    )
    rows_identical = (F.min("content") == F.max("content")).alias("alike")
    key_stats_df = (
        union_by_name(select_keys(*spec) for spec in _KEY_COLUMNS)
        .groupBy("names", "id")
        .agg(*role_counts, rows_identical)
    )
    parent_tables = {
        entity: table for table, _, entity, role in _KEY_COLUMNS if role == "keys"
    }
    checks = []
    for table, _, entity, role in _KEY_COLUMNS:
        if role == "keys":
            rules = [
                (table, "repeated", role, "keys > 1 AND alike"),
                (table, "conflicting", role, "NOT alike"),
            ]
        else:
            rules = [
                (table, "orphan", role, "keys = 0"),
                (parent_tables[entity], f"no_{role}", "keys", f"{role} = 0"),
            ]
        checks += [
            f"'{target}', '{problem}', {count_col}, names = '{entity}' AND {count_col} > 0 AND {condition}"
            for target, problem, count_col, condition in rules
        ]
    results_df = key_stats_df.selectExpr(
        "id",
        f"stack({len(checks)}, {', '.join(checks)}) AS (target, problem, row_count, found)",
    )
    return results_df.where("found").select("target", "problem", "id", "row_count")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ``data_type`` and exact row, null and distinct counts, including for empty tables."""

    def unpivot_table(table_index: int, df: DataFrame) -> DataFrame:
        # Adding zero normalises -0.0 to 0.0.
        values = (
            col(name) + 0 if dtype == "double" else col(name)
            for name, dtype in df.dtypes
        )
        string_values = array(*(value.cast("string") for value in values))
        return df.select(
            lit(table_index).alias("table"),
            posexplode(string_values).alias("position", "value"),
        )

    # Group by table index rather than name: the key is hashed and compared for every cell, and an integer is cheaper.
    frequency = col("count")
    column_key = ["table", "position"]
    value_counts_df = (
        union_by_name(
            unpivot_table(*indexed_df) for indexed_df in enumerate(tables.values())
        )
        .groupBy(*column_key, "value")
        .count()
    )
    stats_df = value_counts_df.groupBy(*column_key).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(isnull("value"), frequency)).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    column_metadata = [
        struct(*map(lit, (table_index, position, table, name, dtype)))
        for table_index, (table, df) in enumerate(tables.items())
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    metadata_df = stats_df.sparkSession.range(1).select(inline(array(column_metadata)))
    columns_df = metadata_df.toDF(*column_key, "table_name", "column_name", "data_type")
    return columns_df.join(stats_df, column_key, "left").drop(*column_key).fillna(0)
