"""Streaming tables for product views, cart additions and checkouts. None of them drops late messages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.curated import events
from tillstream.functions.text import split_pipe_list
from tillstream.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    add_duration,
    time_bucket,
    utc_hour,
)
from tillstream.jobs.ledger import EventLedger
from tillstream.operators import pixel, shipments
from tillstream.operators.frames import union_by_name
from tillstream.operators.lookups import filter_by_keys
from tillstream.operators.ranking import top_n_per_key
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import StreamSettings, start_foreach_batch
from tillstream.tables.append import AppendTable
from tillstream.tables.distinct import DeduplicatedTable
from tillstream.tables.merge import MergeTable, UpsertTable

# Kept low because the join fans out: each checkout is paired with every booking for its order ID.
_CHECKOUTS_PER_TASK = 1_000


class TrendingProductsTable:
    """The most viewed products per site and hour. Each batch updates the counts and re-ranks the affected groups."""

    def __init__(self, spark: SparkSession, path: str, top_n: int = 5) -> None:
        group_schema = "hour_start TIMESTAMP, site STRING"
        product_schema = f"{group_schema}, product_id STRING"
        hour_bucket = time_bucket(col("hour_start"), HOUR)
        self._views = DeduplicatedTable(
            spark, f"{path}/views", f"{product_schema}, message_id BIGINT", hour_bucket
        )
        self._counts = MergeTable(
            spark,
            f"{path}/counts",
            f"{product_schema}, place_hash BIGINT, views BIGINT",
            self._add_up,
        )
        self._ranking = UpsertTable(
            spark,
            f"{path}/ranking",
            f"{group_schema}, rank INT, product_id STRING, views BIGINT",
            ["hour_start", "site", "rank"],
        )
        self._spark = spark
        self._top = top_n

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the ranking from the pixel log."""
        details_df = pixel.table_rows(
            pixel.decode(source.stream(self._spark)),
            "product_details",
            "message_id",
            "publish_time",
        )
        views_df = details_df.where(col("PRODUCT_ID") != "").select(
            utc_hour(col("publish_time")).alias("hour_start"),
            col("HOST_EXTENSION").alias("site"),
            col("PRODUCT_ID").alias("product_id"),
            "message_id",
        )
        return start_foreach_batch(views_df, self._write, settings)

    def read(self) -> DataFrame:
        """Return one row per hour, site and rank."""
        return self._ranking.read()

    def _write(self, views_df: DataFrame, load_id: str) -> None:
        group_cols = ["hour_start", "site"]
        new_views_df = self._views.add(views_df, load_id).withColumns(
            {"place_hash": xxhash64(*group_cols), "views": lit(1)}
        )
        self._counts.merge(new_views_df, load_id)
        affected_df = self._add_up(
            filter_by_keys(self._counts.read_unmerged(), new_views_df, "place_hash")
        )
        self._ranking.upsert(
            top_n_per_key(
                affected_df, group_cols, [desc("views"), "product_id"], self._top
            ),
            load_id,
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(
            "place_hash", "hour_start", "site", "product_id"
        ).agg(F.sum("views").alias("views"))
        return totals_df.sortWithinPartitions("place_hash")


class AbandonedCartsTable:
    """Cart additions that the same user did not check out within ``timeout``.

    The table holds every addition not yet purchased. A matching checkout deletes it, however late that arrives.
    """

    _GROUP = ("user_id", "product_id", "period")

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = DAY
    ) -> None:
        schema = "message_id BIGINT, user_id STRING, product_id STRING, site STRING, added_at TIMESTAMP"
        self._unbought = UpsertTable(spark, f"{path}/unbought", schema, ["message_id"])
        self._spark = spark
        self._patience = timeout
        self._ledger = EventLedger(
            spark, f"{path}/ledger", self._by_period, self._GROUP
        )

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the table from the pixel log."""
        return start_foreach_batch(
            events.deliveries(source.stream(self._spark)), self._write, settings
        )

    def read(self, cutoff_time: datetime) -> DataFrame:
        """Return the unpurchased additions whose timeout expired before ``cutoff_time``."""
        deadline = add_duration(col("added_at"), self._patience)
        return self._unbought.read().where(deadline < timestamp_literal(cutoff_time))

    def _write(self, batch_df: DataFrame, load_id: str) -> None:
        current_df, outdated_df = self._ledger.merge(batch_df, load_id)
        self._unbought.upsert(
            self._unbought_among(current_df), load_id, removed=outdated_df
        )

    def _by_period(self, events_df: DataFrame) -> DataFrame:
        """Bucket events into periods of length ``timeout``; a purchase applies to its own and the previous period."""
        is_addition = col("kind") == "cart"
        product_ids = when(is_addition, array("product_id")).otherwise(
            array_distinct(split_pipe_list(col("product_ids")))
        )
        periods_back = sequence(lit(0), when(is_addition, 0).otherwise(1))
        return (
            events.filter_by_kind(events_df, "cart", "checkout", having=("user_id",))
            .withColumn("product_id", explode(array_compact(product_ids)))
            .withColumn("periods_back", explode(periods_back))
            .withColumn(
                "period",
                time_bucket(col("event_time"), self._patience) - col("periods_back"),
            )
        )

    def _unbought_among(self, bucketed_df: DataFrame) -> DataFrame:
        """Return the unpurchased additions. Only two purchases per group matter, which avoids a many-to-many join."""
        event_time = col("event_time")
        periods_back = col("periods_back")
        group_key = struct(*self._GROUP).alias("group")
        purchases_df = (
            events.filter_by_kind(bucketed_df, "checkout")
            .groupBy(group_key)
            .agg(
                F.max(when(periods_back == 0, event_time)).alias("last_in_period"),
                F.min(when(periods_back == 1, event_time)).alias("first_in_next"),
            )
        )
        is_purchased = (col("last_in_period") >= event_time) | (
            col("first_in_next") <= add_duration(event_time, self._patience)
        )
        additions_df = events.filter_by_kind(bucketed_df, "cart").select(
            group_key, "message_id", "site", event_time
        )
        unpurchased_df = salted_join(additions_df, purchases_df, "group", "left").where(
            ~is_purchased.eqNullSafe(True)
        )
        return unpurchased_df.select(
            "group.*", "message_id", "site", event_time.alias("added_at")
        )


class CheckoutBookingsTable:
    """Checkouts joined to the carrier bookings published up to ``max_delay`` after them.

    Spark's stream-stream outer join requires a watermark and drops late data. Instead, both sides are
    stored clustered by order ID hash, and each batch computes only the pairs that involve a new row.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = DAY
    ) -> None:
        seen_schema = "is_checkout BOOLEAN, message_id BIGINT, publish_time TIMESTAMP, order_id STRING, carrier STRING"
        self._seen = DeduplicatedTable(
            spark, f"{path}/seen", seen_schema, xxhash64("order_id")
        )
        matches_schema = (
            "checkout_message_id BIGINT, booking_message_id BIGINT, order_id STRING, "
            "checkout_time TIMESTAMP, booking_time TIMESTAMP, booking_carrier STRING"
        )
        self._matches = UpsertTable(
            spark,
            f"{path}/matches",
            matches_schema,
            ["checkout_message_id", "booking_message_id"],
        )
        self._spark = spark
        self._wait = max_delay

    def start(
        self,
        pixel_topic: Topic,
        booking_topic: Topic,
        settings: StreamSettings,
        namespace: str = shipments.NAMESPACE,
    ) -> StreamingQuery:
        """Start a query that updates the matches from the pixel log and the shipment feed."""
        metadata_cols = ("message_id", "publish_time")
        baskets_df = pixel.table_rows(
            pixel.decode(pixel_topic.stream(self._spark)), "basket", *metadata_cols
        )
        bookings_df = shipments.table_rows(
            shipments.decode(booking_topic.stream(self._spark), namespace),
            "booking_orders",
            *metadata_cols,
        )
        streams = [
            baskets_df.where(col("ORDER_ID") != "").selectExpr(
                "true AS is_checkout", *metadata_cols, "ORDER_ID AS order_id"
            ),
            bookings_df.selectExpr(
                "false AS is_checkout",
                *metadata_cols,
                "OrderId AS order_id",
                "CarrierName AS carrier",
            ),
        ]
        return start_foreach_batch(union_by_name(streams), self._write, settings)

    def read(self) -> DataFrame:
        """Return one row per match, plus one row with null booking columns per checkout that is still unmatched."""
        return self._matches.read()

    def _write(self, batch_df: DataFrame, load_id: str) -> None:
        related_df, row_count = materialise_with_count(
            self._seen.read_clusters(self._seen.add(batch_df, load_id))
        )
        new_df = related_df.where(col("load") == load_id)
        existing_df = related_df.where(col("load") != load_id)
        pairs_df = materialise(
            self._pairs(new_df, related_df, row_count).union(
                self._pairs(existing_df, new_df, row_count)
            )
        )
        matched_ids_df = pairs_df.select("checkout_message_id").distinct()
        unmatched_df = _select_checkouts(new_df).join(
            matched_ids_df, "checkout_message_id", "left_anti"
        )
        delete_keys_df = matched_ids_df.withColumn(
            "booking_message_id", lit(None).cast("bigint")
        )
        self._matches.upsert(
            union_by_name([pairs_df, unmatched_df]), load_id, removed=delete_keys_df
        )

    def _pairs(
        self,
        checkout_source_df: DataFrame,
        booking_source_df: DataFrame,
        row_count: int,
    ) -> DataFrame:
        """Join checkouts to bookings on order ID and a time bucket of length ``max_delay``, salting any hot keys."""
        checkout_time = col("checkout_time")
        booking_time = col("booking_time")

        def build_join_key(time_col: Column, bucket_offset: int = 0) -> Column:
            return struct(
                "order_id",
                (time_bucket(time_col, self._wait) + bucket_offset).alias("period"),
            )

        checkout_keys = explode(
            array(build_join_key(checkout_time), build_join_key(checkout_time, 1))
        )
        keyed_bookings_df = booking_source_df.where("NOT is_checkout").withColumn(
            "meeting", build_join_key(col("publish_time"))
        )
        bookings_df = keyed_bookings_df.selectExpr(
            "meeting",
            "message_id AS booking_message_id",
            "publish_time AS booking_time",
            "carrier AS booking_carrier",
        )
        checkouts_df = _select_checkouts(checkout_source_df).withColumn(
            "meeting", checkout_keys
        )
        candidates_df = salted_join(
            checkouts_df,
            bookings_df,
            "meeting",
            "inner",
            2 * row_count,
            rows_per_salt=_CHECKOUTS_PER_TASK,
        )
        return candidates_df.where(
            booking_time.between(checkout_time, add_duration(checkout_time, self._wait))
        ).drop("meeting")


def _select_checkouts(messages_df: DataFrame) -> DataFrame:
    return messages_df.where("is_checkout").selectExpr(
        "message_id AS checkout_message_id", "order_id", "publish_time AS checkout_time"
    )


class CategorisedCartsTable:
    """Cart additions enriched with their product's catalogue categories, one row per category."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "message_id BIGINT, USER_ID STRING, PRODUCT_ID STRING, category_id STRING, department STRING"
        self._table = AppendTable(spark, path, schema)
        self._spark = spark

    def start(
        self, source: Topic, catalog_df: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start a query that joins cart additions to the static ``catalog_df``, which may be too large to broadcast."""
        lookup_df = catalog_df.select(
            col("product_id").alias("product"),
            "category_id",
            substring_index("arbo", "/", 1).alias("department"),
        )
        cart_df = pixel.table_rows(
            pixel.decode(source.stream(self._spark)), "add_to_cart", "message_id"
        )
        additions_df = cart_df.select(
            "message_id", "USER_ID", "PRODUCT_ID", lower("PRODUCT_ID").alias("product")
        )

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            # Add a unique row ID so that even identical redeliveries get different salts.
            numbered_df = batch_df.withColumn("delivery", monotonically_increasing_id())
            self._table.append(
                salted_join(numbered_df, lookup_df, "product", "left"), load_id
            )

        return start_foreach_batch(additions_df, write_batch, settings)

    def read(self) -> DataFrame:
        """Return the enriched additions. A product missing from the catalogue yields one row with null categories."""
        return self._table.read()
