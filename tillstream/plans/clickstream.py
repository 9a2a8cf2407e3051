"""Plans that build the clickstream tables and their intermediate stages from the archived pixel log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.jobs.writers import quarantine_table
from tillstream.operators import pixel, quality
from tillstream.plans.workspace import Workspace
from tillstream.schemas import PIXEL_CONTEXT_COLUMNS
from tillstream.session import materialise
from tillstream.sources.archive import Archive
from tillstream.sources.topics import TextTopic


def _read_pixel_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Archive(spark, archive_dir).read("pixel_log")


def pixel_requests(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the lower-cased URL, user agent and receive time of every logged request with a query string."""
    requests = pixel.parse_requests(_read_pixel_log(spark, archive_dir))
    return requests.selectExpr(
        "message_id", "url", "USER_AGENT AS user_agent", "DATE AS receive_timestamp"
    )


def pixel_params(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the decoded query parameters of every request."""
    return pixel.parameters(
        pixel.filter_valid_queries(_read_pixel_log(spark, archive_dir)), "message_id"
    )


def pixel_hits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return requests from the main web hosts, with their page type and common context columns."""
    return pixel.extract_hits(_read_pixel_log(spark, archive_dir)).select(
        "message_id", "page_type", "STEP", *PIXEL_CONTEXT_COLUMNS
    )


def pixel_add_to_cart(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the products that visitors added to the cart."""
    return pixel.table_rows(
        pixel.decode(_read_pixel_log(spark, archive_dir)), "add_to_cart"
    )


def pixel_basket(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return hits on the four checkout steps, each with its step-specific fields."""
    return pixel.table_rows(pixel.decode(_read_pixel_log(spark, archive_dir)), "basket")


def pixel_product_details(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return product views with their country site."""
    return pixel.table_rows(
        pixel.decode(_read_pixel_log(spark, archive_dir)), "product_details"
    )


def pixel_product_list(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return listing views with the breadcrumb split into six category columns."""
    return pixel.table_rows(
        pixel.decode(_read_pixel_log(spark, archive_dir)), "product_list"
    )


def pixel_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return search hits with their keywords."""
    return pixel.table_rows(pixel.decode(_read_pixel_log(spark, archive_dir)), "search")


def pixel_rejects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Quarantine every message that is not routed to a table, with its reject reason and raw payload."""
    quarantine = quarantine_table(spark, Workspace(spark, "pixel-rejects").quarantine)
    quarantine.append(
        quality.build_quarantine_rows(
            pixel.decode(_read_pixel_log(spark, archive_dir))
        ),
        "archive",
    )
    return quarantine.read().select("message_id", "reason", "payload")


def pixel_extra_templates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return home-page, login and search-engine result hits, which the default rules reject."""
    hits = pixel.extract_hits(
        _read_pixel_log(spark, archive_dir), pixel.PixelRules(extra_templates=True)
    )
    extra_hits = pixel.with_page_parameters(
        hits.where(col("template").isin(*pixel.EXTRA_PAGE_TYPES))
    )
    return extra_hits.select(
        "message_id", "page_type", *PIXEL_CONTEXT_COLUMNS, "IS_SERP", "KEYWORDS"
    )


def pixel_landing(
    spark: SparkSession, archive_dir: str, template: str = "landing"
) -> DataFrame:
    """Return landing hits, classified as listing or product pages by their referer."""
    hits = pixel.extract_hits(
        _read_pixel_log(spark, archive_dir), pixel.PixelRules(landing_template=template)
    )
    return hits.where(col("template") == template).select(
        "message_id", "page_type", *PIXEL_CONTEXT_COLUMNS
    )


def pixel_json(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the accepted hits to a directory as typed events in JSON Lines format."""
    events = pixel.to_json_events(pixel.decode(_read_pixel_log(spark, archive_dir)))
    events = materialise(events.select("message_id", "page_type", "value"))
    TextTopic(Workspace(spark, "pixel-json") / "events").publish(events, "archive")
    return events
