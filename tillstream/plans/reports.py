"""Plans that run the reports on the archive. The underlying functions take their thresholds as arguments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import feeds, logistics, products, sales, search, visitors
from tillstream.curated import register, sessions
from tillstream.operators import pixel, shipments
from tillstream.operators.frames import run_concurrently
from tillstream.plans.entities import EntityArchive
from tillstream.plans.workspace import REPORT_TIME, Workspace
from tillstream.session import materialise
from tillstream.sources.archive import FEEDS, Archive
from tillstream.tables.append import AppendTable


def feed_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile received message counts with accepted, rejected and written counts, per feed and day."""
    return feeds.reconcile_counts(
        {feed: Archive(spark, archive_dir).read(feed) for feed in FEEDS}
    )


def feed_reject_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rejected records by job and reason."""
    archive = Archive(spark, archive_dir)
    inputs = {
        table: archive.read(table)
        for table in (*FEEDS, "tracking_files", "category_lines")
    }
    return feeds.summarise_rejects(
        inputs | {"manifests": archive.scan("shipment_feed")}
    )


def feed_schema_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List every key path and type observed in the two JSON feeds, and when it appeared."""
    return feeds.detect_schema_drift(
        {
            feed: Archive(spark, archive_dir).read(feed)
            for feed in ("pixel_log", "navigation_feed")
        }
    )


def feed_volume_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the hours in which a feed's volume dropped or spiked compared with the previous week."""
    return feeds.detect_volume_anomalies(
        {feed: Archive(spark, archive_dir).scan(feed) for feed in FEEDS}
    )


def approx_ingest_lag(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between event time and publish time."""
    archive = Archive(spark, archive_dir)
    return feeds.compute_ingest_lag(
        archive.read("pixel_log"),
        archive.read("navigation_feed"),
        archive.read("shipment_feed"),
    )


def approx_heavy_hitters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the users, products and search terms that account for the most traffic."""
    return feeds.find_heavy_hitters(Archive(spark, archive_dir).read("pixel_log"))


def pixel_platform_traffic(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count daily hits on web, mobile and other hosts."""
    return feeds.compute_platform_traffic(Archive(spark, archive_dir).read("pixel_log"))


def pixel_param_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the parameters that each template sends, to audit page tagging."""
    return feeds.profile_parameters(Archive(spark, archive_dir).read("pixel_log"))


def visitor_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sessionise each visitor's clickstream."""
    return sessions.from_events(EntityArchive(spark, archive_dir).events())


def checkout_funnel(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the sessions that progress from product view to checkout, by day and site."""
    return visitors.compute_checkout_funnel(EntityArchive(spark, archive_dir).events())


def robot_visitors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect bots: visitors whose hit rate is too high to be human."""
    return visitors.detect_bots(EntityArchive(spark, archive_dir).events())


def visitor_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count returning and purchasing visitors for each weekly cohort."""
    return visitors.compute_cohort_retention(EntityArchive(spark, archive_dir).events())


def referrer_attribution(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Attribute sessions, orders and revenue to the referring site."""
    return visitors.compute_referrer_attribution(
        EntityArchive(spark, archive_dir).navigation_deliveries()
    )


def visitor_identities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve sessions and changing browser ids to one identity per visitor."""
    return visitors.resolve_identities(
        EntityArchive(spark, archive_dir).navigation_deliveries()
    )


def approx_unique_visitors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Persist one compact sketch per site and day, and merge them to estimate distinct visitors over longer periods."""
    sketch_table = AppendTable(
        spark, Workspace(spark, "unique-visitors") / "sketches", visitors.SKETCH_SCHEMA
    )
    sketch_table.append(
        visitors.build_daily_sketches(EntityArchive(spark, archive_dir).events()),
        "archive",
    )
    return visitors.estimate_unique_visitors(sketch_table.read())


def product_conversion(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per product."""
    return products.compute_conversion(EntityArchive(spark, archive_dir).events())


def listing_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Roll up listing views and visitors over the category hierarchy."""
    return products.roll_up_listing_views(EntityArchive(spark, archive_dir).events())


def category_demand(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count views and cart additions by the product's categories as of the event time."""
    entities = EntityArchive(spark, archive_dir)
    return products.compute_category_demand(
        entities.events(), entities.catalog_history()
    )


def uncatalogued_products(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find products that receive traffic but are missing from the category exports."""
    entities = EntityArchive(spark, archive_dir)
    return products.find_uncatalogued(entities.events(), entities.catalog())


def product_families(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group products into families using the variant lists on their pages."""
    decoded = pixel.decode(Archive(spark, archive_dir).read("pixel_log"))
    return products.find_families(pixel.table_rows(decoded, "product_details"))


def product_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank products by their centrality in the browsing graph."""
    return products.rank(EntityArchive(spark, archive_dir).events())


def approx_similar_products(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find pairs of products viewed by largely the same visitors."""
    return products.find_similar_pairs(EntityArchive(spark, archive_dir).events())


def revenue_cube(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate orders and revenue per site for every combination of day, shipping, payment and promo code."""
    return sales.build_revenue_cube(EntityArchive(spark, archive_dir).orders())


def bought_together_rules(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Mine association rules for products that are bought together."""
    return sales.mine_association_rules(EntityArchive(spark, archive_dir).orders())


def transaction_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile orders from the pixel log with transactions from the navigation tracker."""
    entities = EntityArchive(spark, archive_dir)
    return sales.reconcile_transactions(
        entities.orders(), entities.navigation_deliveries().distinct()
    )


def top_search_keywords(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top twenty search phrases per site and week."""
    return search.rank_top_phrases(EntityArchive(spark, archive_dir).events())


def search_outcomes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarise what visitors do after searching for each phrase."""
    return search.summarise_outcomes(EntityArchive(spark, archive_dir).events())


def search_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Suggest spelling corrections for rare search phrases that are one edit away from a common phrase."""
    return search.suggest_corrections(EntityArchive(spark, archive_dir).events())


def order_fulfilment(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Track each web order from checkout through booking and dispatch to delivery."""
    entities = EntityArchive(spark, archive_dir)
    input_loaders = [
        lambda: materialise(entities.orders().select("order_id", "order_time")),
        lambda: materialise(
            entities.register().select(
                "order_id", "shipment_id", "type", "consignment", "booked_at"
            )
        ),
        entities.scan_reports,
    ]
    orders, booked_shipments, scans = run_concurrently(spark, input_loaders)
    return logistics.order_fulfilment(
        orders, booked_shipments, entities.manifests(), scans
    )


def carrier_delivery_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare carriers and services by delivery time and failed attempts."""
    entities = EntityArchive(spark, archive_dir)
    return logistics.carrier_delivery_times(
        entities.register(), entities.scan_reports()
    )


def dispatch_delays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure the delay between booking a shipment and handing it over to the carrier."""
    entities = EntityArchive(spark, archive_dir)
    return logistics.dispatch_delays(entities.register(), entities.manifests())


def parcel_dwell_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure parcel dwell time between consecutive tracking statuses."""
    return logistics.dwell_times(EntityArchive(spark, archive_dir).scan_reports())


def stalled_parcels(
    spark: SparkSession, archive_dir: str, check_time: datetime = REPORT_TIME
) -> DataFrame:
    """Find booked parcels that are neither delivered nor returned and have not moved for three days."""
    entities = EntityArchive(spark, archive_dir)
    return logistics.stalled_parcels(
        entities.register(), entities.scan_reports(), check_time
    )


def consignment_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile consignment numbers across bookings, manifests and tracking."""
    entities = EntityArchive(spark, archive_dir)
    bookings = register.bookings(shipments.decode(entities.read("shipment_feed")))
    return logistics.consignment_reconciliation(
        bookings, entities.manifests(), entities.scan_reports()
    )


def article_return_rates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare shipped and returned quantities per article."""
    return logistics.return_rates(EntityArchive(spark, archive_dir).register("lines"))
