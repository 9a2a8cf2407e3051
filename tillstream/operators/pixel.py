"""Decodes tracking-pixel request logs into the five clickstream tables.

Each step is a narrow transformation of a batch or streaming DataFrame with a ``value`` column.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    lit,
    lower,
    substring_index,
    when,
)

from tillstream.functions import json_text, urls
from tillstream.functions.numbers import parse_finite_double, parse_strict_int
from tillstream.functions.text import (
    capitalise,
    empty_to_null,
    null_to_empty,
    split_fields,
    strip_trailing,
    lookup_value,
)
from tillstream.operators.frames import built_once, evaluate_once
from tillstream.operators.json_payloads import with_json_object
from tillstream.operators.quality import (
    REASON,
    accepted,
    any_null,
    first_failure_reason,
    get_required_columns,
)
from tillstream.schemas import CATEGORY_LEVEL_COLUMNS, PIXEL_TABLE_SCHEMAS

# Map values of the env_template parameter to basket steps and page types.
BASKET_STEPS = {
    "basket, step 1": "FirstStep",
    "basket, delivery selection": "DeliverySelectionStep",
    "basket, payment selection": "PaymentSelectionStep",
    "basket, checkout": "Checkout",
}
PAGE_TYPES = {
    "plp": "ProductListPage",
    "pdp": "ProductDetailPage",
    "add to cart": "AddToCart",
    "search": "SearchResultPage",
    **dict.fromkeys(BASKET_STEPS, "BasketPage"),
}
EXTRA_PAGE_TYPES = {"hp": "HomePage", "login": "LoginPage", "serp": "SearchResultPage"}

# Maps the first path segment of a landing page to its page type.
LANDING_SEGMENTS = {"pplp": "ProductListPage", "ppdp": "ProductDetailPage"}

# Maps the first label of a shop's hostname to its platform.
PLATFORMS = {"www": "Web", "m": "Mobile"}

TABLE_PAGE_TYPES = {
    "add_to_cart": "AddToCart",
    "basket": "BasketPage",
    "product_details": "ProductDetailPage",
    "product_list": "ProductListPage",
    "search": "SearchResultPage",
}

_LOG_ENTRY_SCHEMA = "httpRequest STRUCT<requestUrl VARIANT, userAgent VARIANT>, receiveTimestamp VARIANT, insertId VARIANT"


@dataclass(frozen=True)
class PixelRules:
    """Rules that determine which requests count as hits.

    Attributes:
        host_labels: Allowed values for the first hostname label, or None to allow any.
        extra_templates: Whether to also classify home-page, login and search-engine result hits.
        landing_template: A template whose hits are classified by their referer instead.
    """

    host_labels: tuple[str, ...] | None = ("www",)
    extra_templates: bool = False
    landing_template: str | None = None


DEFAULT_RULES = PixelRules()


def parse_requests(messages: DataFrame) -> DataFrame:
    """Return log entries that have a query string in ``url``, a ``USER_AGENT`` and a receive time (``DATE``)."""
    return accepted(_parse_log_entries(messages)).where(~any_null("USER_AGENT", "DATE"))


def filter_valid_queries(messages: DataFrame) -> DataFrame:
    """Return the requests whose query string (``pairs``) can be decoded."""
    return parse_requests(messages).where(~urls.has_invalid_pair(col("pairs")))


def query_param(name: str) -> Column:
    """Return the decoded value of the named query parameter."""
    return urls.get_query_parameter(col("pairs"), name)


def parameters(queries_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode :func:`filter_valid_queries` output into one row per parameter: ``extra_columns``, ``name``, ``value``."""
    raw_params_df = queries_df.select(
        *extra_columns,
        inline(urls.extract_raw_parameters(col("pairs"))).alias("name", "value"),
    )
    return raw_params_df.withColumn("value", urls.decode_pair_value(col("value")))


def classify(messages: DataFrame, rules: PixelRules = DEFAULT_RULES) -> DataFrame:
    """Add ``page_type``, ``STEP`` and the context columns shared by all clickstream tables."""
    return (
        _parse_log_entries(messages)
        .withColumns(_host_and_template())
        .withColumns(_context_columns(rules))
        .withColumn(REASON, _hit_reject_reason(rules))
        .drop("url", "host")
    )


def extract_hits(messages: DataFrame, rules: PixelRules = DEFAULT_RULES) -> DataFrame:
    """Return requests with an allowed host and a known template. Page parameters are not validated."""
    return accepted(classify(messages, rules))


def with_page_parameters(classified_df: DataFrame) -> DataFrame:
    """Add the columns specific to each page type, without validating them."""
    return (
        classified_df.withColumns(_page_parameters())
        .withColumns(_typed_parameters())
        .withColumns(_category_levels())
    )


def decode(messages: DataFrame, rules: PixelRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per message with the columns of all five tables, and a reject reason if it fits none."""
    pages_df = with_page_parameters(classify(messages, rules)).withColumn(
        REASON, _page_reject_reason()
    )
    return pages_df.drop("pairs", "template", "breadcrumb", "product_count")


def table_rows(
    decoded_df: DataFrame, table: str, *extra_columns: str | Column
) -> DataFrame:
    """Return the rows of one clickstream table, with any ``extra_columns`` prepended."""
    return (
        accepted(decoded_df)
        .where(_belongs_to_table(table))
        .select(*extra_columns, *PIXEL_TABLE_SCHEMAS[table].names)
    )


def to_json_events(decoded_df: DataFrame) -> DataFrame:
    """Return accepted hits with ``value`` replaced by a JSON event whose attributes depend on the page type."""

    def build_event(**attributes: Column) -> Column:
        return json_text.to_json_line(
            json_text.make_struct(
                type=col("page_type"),
                userId=col("USER_ID"),
                userAgent=col("USER_AGENT"),
                hostExtension=col("HOST_EXTENSION"),
                platform=col("PLATFORM"),
                date=col("DATE"),
                attributes=json_text.make_struct(**attributes),
            )
        )

    def split_ids(column_name: str) -> Column:
        return coalesce(split_fields(empty_to_null(col(column_name)), "|"), array())

    basket_attrs = {
        "step": col("STEP"),
        "promoCode": col("PROMO_CODE"),
        "price": col("PRICE"),
        "orderedProductsNumber": col("PRODUCT_NUMBER"),
        "orderedProducts": split_ids("PRODUCT_IDS"),
    }
    payment_attrs = basket_attrs | {"shippingMethod": col("SHIPPING_METHOD")}
    checkout_attrs = payment_attrs | {
        "paymentMethod": col("PAYMENT_METHOD"),
        "orderId": col("ORDER_ID"),
    }
    product_id = col("PRODUCT_ID")
    event_json = (
        when(_belongs_to_table("add_to_cart"), build_event(productId=product_id))
        .when(
            _belongs_to_table("product_details"),
            build_event(
                productId=product_id, multiProductIds=split_ids("MULTI_PRODUCT_IDS")
            ),
        )
        .when(
            _belongs_to_table("product_list"),
            build_event(isLanding=col("IS_LANDING"), categories=col("categories")),
        )
        .when(
            _belongs_to_table("search"),
            build_event(keywords=col("KEYWORDS"), isSerp=col("IS_SERP")),
        )
        .when(col("STEP") == "Checkout", build_event(**checkout_attrs))
        .when(col("STEP") == "PaymentSelectionStep", build_event(**payment_attrs))
        .otherwise(build_event(**basket_attrs))
    )
    return accepted(decoded_df).withColumn("value", event_json)


def _parse_log_entries(messages: DataFrame) -> DataFrame:
    """Extract the fields of each log entry and reject entries without a query string."""
    field_columns, query_columns = _entry_columns()
    return (
        with_json_object(messages, "entry", _LOG_ENTRY_SCHEMA)
        .withColumns(field_columns)
        .withColumns(query_columns)
        .drop("entry")
    )


@built_once
def _entry_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    field_paths = {
        "url": "httpRequest.requestUrl",
        "USER_AGENT": "httpRequest.userAgent",
        "DATE": "receiveTimestamp",
        "insert_id": "insertId",
    }
    field_columns = {
        name: json_text.get_string_value(col(f"entry.fields.{path}"))
        for name, path in field_paths.items()
    }
    field_columns["url"] = evaluate_once(lower(field_columns["url"]))
    reason = first_failure_reason(
        (isnull("entry"), "malformed"),
        (isnull("url"), "missing_field"),
        (instr("url", "?") <= 1, "no_query"),
    )
    query_columns = {
        "pairs": evaluate_once(urls.extract_query_pairs(col("url"))),
        REASON: reason,
    }
    return field_columns, query_columns


@built_once
def _host_and_template() -> dict[str, Column]:
    """Build the ``host`` and ``template`` columns. Some pages double-encode the template, so it is decoded twice."""
    template = urls.percent_decode(lower(query_param("env_template")))
    return {
        "host": strip_trailing(query_param("host"), "."),
        "template": evaluate_once(template),
    }


@built_once
def _context_columns(rules: PixelRules) -> dict[str, Column]:
    template = col("template")
    page_type = lookup_value(
        template, PAGE_TYPES | EXTRA_PAGE_TYPES if rules.extra_templates else PAGE_TYPES
    )
    if rules.landing_template is not None:
        referer = from_json("value", "httpRequest STRUCT<referer VARIANT>")[
            "httpRequest"
        ]["referer"]
        segment = urls.extract_first_path_segment(
            urls.percent_decode(lower(json_text.get_string_value(referer)))
        )
        landing_type = coalesce(
            lookup_value(lower(segment), LANDING_SEGMENTS), lit("Unknown")
        )
        page_type = when(template == rules.landing_template, landing_type).otherwise(
            page_type
        )
    platform = lookup_value(lower(substring_index("host", ".", 1)), PLATFORMS)
    return {
        "page_type": page_type,
        "STEP": lookup_value(template, BASKET_STEPS),
        "USER_ID": query_param("user_id"),
        "HOST_EXTENSION": capitalise(substring_index("host", ".", -1)),
        "PLATFORM": coalesce(platform, lit("Other")),
    }


@built_once
def _hit_reject_reason(rules: PixelRules) -> Column:
    is_host_allowed = isnotnull("host") & col("host").contains(".")
    if rules.host_labels is not None:
        is_host_allowed &= substring_index("host", ".", 1).isin(*rules.host_labels)
    reason = first_failure_reason(
        (urls.has_invalid_pair(col("pairs")), "bad_param"),
        (~is_host_allowed, "bad_host"),
        (isnull("page_type"), "unknown_template"),
        (any_null("USER_AGENT", "DATE"), "missing_field"),
    )
    return evaluate_once(coalesce(REASON, reason))


@built_once
def _belongs_to_table(table: str) -> Column:
    return col("page_type") == TABLE_PAGE_TYPES[table]


@built_once
def _page_parameters() -> dict[str, Column]:
    """Build the parameter columns for each page type. They are null on other page types, even if sent."""
    is_add_to_cart, is_basket, is_product_details, is_product_list, is_search = map(
        _belongs_to_table, TABLE_PAGE_TYPES
    )
    step = col("STEP")
    is_checkout = step == "Checkout"
    product_ids = strip_trailing(query_param("order_product_id"), "|")
    return {
        "PRODUCT_ID": when(is_product_details, query_param("product_id")).when(
            is_add_to_cart, query_param("add_product_id")
        ),
        "MULTI_PRODUCT_IDS": when(
            is_product_details, strip_trailing(query_param("product_multi_ids"), "|")
        ),
        "breadcrumb": when(is_product_list, query_param("page_breadcrumb_id")),
        "IS_LANDING": when(is_product_list, col("template") != "plp"),
        "KEYWORDS": when(is_search, query_param("search_keywords")),
        "IS_SERP": when(is_search, col("template") == "serp"),
        "PRODUCT_IDS": when(step == "FirstStep", null_to_empty(product_ids)).when(
            is_basket, product_ids
        ),
        "product_count": when(is_basket, query_param("order_products_number")),
        "PRICE": when(is_basket, query_param("order_amount_tf_without_sf")),
        "PROMO_CODE": when(is_basket, query_param("order_promo_code")),
        "SHIPPING_METHOD": when(
            is_checkout | (step == "PaymentSelectionStep"),
            query_param("order_shipping_method"),
        ),
        "PAYMENT_METHOD": when(is_checkout, query_param("order_payment_methods")),
        "ORDER_ID": when(is_checkout, query_param("order_id")),
    }


@built_once
def _typed_parameters() -> dict[str, Column]:
    breadcrumb = col("breadcrumb")
    return {
        "PRICE": parse_finite_double(col("PRICE")),
        "PRODUCT_NUMBER": parse_strict_int(col("product_count")),
        # evaluate_once also starts a new codegen method; the JVM does not JIT-compile methods over 8,000 bytes.
        "categories": evaluate_once(
            when(~breadcrumb.rlike(r"\A\|++\z"), split_fields(breadcrumb, "|"))
        ),
    }


@built_once
def _category_levels() -> dict[str, Column]:
    return {
        name: get("categories", level)
        for level, name in enumerate(CATEGORY_LEVEL_COLUMNS)
    }


@built_once
def _page_reject_reason() -> Column:
    schema_violations = [
        _belongs_to_table(table) & any_null(*get_required_columns(schema))
        for table, schema in PIXEL_TABLE_SCHEMAS.items()
    ]
    reason = first_failure_reason(
        (~col("page_type").isin(*TABLE_PAGE_TYPES.values()), "no_table"),
        (_belongs_to_table("product_list") & isnull("categories"), "missing_field"),
        (
            _belongs_to_table("basket") & any_null("product_count", "PRODUCT_IDS"),
            "missing_field",
        ),
        (_belongs_to_table("basket") & isnull("PRODUCT_NUMBER"), "bad_number"),
        (reduce(or_, schema_violations), "contract"),
    )
    return evaluate_once(coalesce(REASON, reason))
