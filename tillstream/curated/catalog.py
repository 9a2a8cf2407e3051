"""Product catalogue and its SCD Type 2 history. Each export is a full category snapshot of the products in it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    max_by,
    row_number,
    unix_micros,
)

from tillstream.operators import categories, quality
from tillstream.operators.ranking import last_per_key

SCHEMA = "product_id STRING, category_id STRING, arbo STRING, doc_id STRING, updated_at TIMESTAMP"
LISTING_SCHEMA = f"{SCHEMA}, file_name STRING, line_no BIGINT"
HISTORY_SCHEMA = "product_id STRING, category_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, exports ARRAY<TIMESTAMP>"


def listings(lines: DataFrame) -> DataFrame:
    """Parse export lines into product-category rows, normalising product ids to match the pixel feed."""
    listings_df = quality.accepted(categories.decode(lines)).selectExpr(
        "lower(trim(productId)) AS product_id",
        "categoryId AS category_id",
        "arbo",
        "docId AS doc_id",
        "file_time AS updated_at",
        "file_name",
        "line_no",
    )
    return listings_df.where(
        "product_id NOT IN ('', 'productid') AND category_id != ''"
    )


def current(listed: DataFrame) -> DataFrame:
    """Return each product's categories as of its latest export.

    Rows are deduplicated first, so each product's window partition has at most one row per category.
    """
    latest_df = last_per_key(
        listed, ["product_id", "category_id"], ["updated_at", "file_name", "line_no"]
    )
    latest_export_time = F.max("updated_at").over(Window.partitionBy("product_id"))
    return (
        latest_df.withColumn("is_current", col("updated_at") == latest_export_time)
        .where("is_current")
        .drop("is_current")
    )


def history(listed: DataFrame) -> DataFrame:
    """Build one validity interval per product, category and run of consecutive ``exports`` (gaps and islands)."""
    product_window = Window.partitionBy("product_id").orderBy(
        unix_micros("updated_at").desc()
    )
    category_window = Window.partitionBy("product_id", "category_id").orderBy(
        desc("updated_at")
    )
    runs_df = (
        listed.select("product_id", "category_id", "updated_at")
        .distinct()
        .withColumn(
            "next_export",
            F.min("updated_at").over(
                product_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("version", dense_rank().over(product_window))
        .withColumn("run", col("version") - row_number().over(category_window))
    )
    return (
        runs_df.groupBy("product_id", "category_id", "run")
        .agg(
            F.min("updated_at").alias("valid_from"),
            max_by("next_export", "updated_at").alias("valid_to"),
            collect_list("updated_at").alias("exports"),
        )
        .drop("run")
    )


def to_validity_intervals(listed: DataFrame) -> DataFrame:
    """Convert each listing to an open-ended validity interval starting at its export time."""
    interval_exprs = (
        "updated_at AS valid_from",
        "CAST(NULL AS TIMESTAMP) AS valid_to",
        "array(updated_at) AS exports",
    )
    return listed.selectExpr("product_id", "category_id", *interval_exprs)


def join_histories(intervals: DataFrame) -> DataFrame:
    """Merge partial histories. Intervals store their export times, so a late-arriving export can still split one."""
    return history(intervals.withColumn("updated_at", explode("exports")))
