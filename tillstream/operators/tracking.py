"""Decodes parcel-tracking XML from messages or export files into one row per tracking entry.

Both decoders return one row per document with a ``bookings`` array and a ``reject_reason``, so
all downstream steps are shared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    format_string,
    inline,
    isnull,
    length,
    lit,
    struct,
    substr,
    transform,
    when,
)

from tillstream.functions import xml_text
from tillstream.functions.arrays import bind
from tillstream.operators import quality
from tillstream.operators.frames import (
    built_once,
    evaluate_once,
    with_sequential_columns,
)
from tillstream.operators.quality import REASON
from tillstream.schemas import BOOKING_KEY_COLUMNS, TRACKING_ENTRY_COLUMNS

_ENTRY_SCHEMA = ", ".join(f"{name}: STRING" for name in TRACKING_ENTRY_COLUMNS)
_BOOKING_SCHEMA = ", ".join(f"{name}: STRING" for name in BOOKING_KEY_COLUMNS)
_BOOKING_SCHEMA += (
    f", trackingHistories: STRUCT<trackingHistory: ARRAY<STRUCT<{_ENTRY_SCHEMA}>>>"
)
_BOOKING_LIST_SCHEMA = f"booking: ARRAY<STRUCT<{_BOOKING_SCHEMA}>>"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages whose ``value`` is a single ``booking`` or a ``bookings`` list, and reject all others."""
    return with_sequential_columns(messages, _build_message_decode_steps()).drop(
        "document", "root"
    )


@built_once
def _build_message_decode_steps() -> dict[str, Column]:
    value = col("value")
    document = col("document")
    root = col("root")
    reason = quality.first_failure_reason(
        (~xml_text.is_well_formed(value, document), "malformed"),
        (~root.isin("booking", "bookings"), "wrong_root"),
    )
    single_booking_array = array(
        struct(
            *(
                f"document.root.{name}"
                for name in (*BOOKING_KEY_COLUMNS, "trackingHistories")
            )
        )
    )
    parsed_bookings = when(root == "booking", single_booking_array).otherwise(
        col("document.root.booking")
    )
    return {
        "document": evaluate_once(
            xml_text.parse_xml_document(
                value, f"{_BOOKING_SCHEMA}, {_BOOKING_LIST_SCHEMA}"
            )
        ),
        "root": xml_text.root_name(value),
        REASON: evaluate_once(reason),
        "bookings": evaluate_once(when(isnull(REASON), parsed_bookings)),
    }


def decode_exports(files_df: DataFrame) -> DataFrame:
    """Decode export files whose ``content`` is a ``bookings`` list.

    If a file is truncated or malformed, the complete bookings before the error are recovered and
    ``value`` holds the rejected remainder. Empty files produce no rows.
    """
    decoded_df = with_sequential_columns(
        files_df.where(col("content").rlike(r"\S")), _build_export_decode_steps()
    )
    return decoded_df.drop("content", "document", "is_list", "pieces", "parsed")


@built_once
def _build_export_decode_steps() -> dict[str, Column]:
    content = col("content")
    is_list = col("is_list")
    reason = col(REASON)
    checks = (~xml_text.is_well_formed(content, col("document")), "malformed"), (
        ~is_list,
        "wrong_root",
    )
    first_malformed_position = array_position(transform("parsed", isnull), True).cast(
        "int"
    )
    valid_fragment_count = when(
        first_malformed_position > 0, first_malformed_position - 1
    ).otherwise(array_size("parsed"))
    recovered_bookings = flatten(F.slice("parsed", 1, valid_fragment_count))
    remainder = substr(
        content, length(array_join(F.slice("pieces", 1, valid_fragment_count), "")) + 1
    )
    return {
        "document": evaluate_once(
            xml_text.parse_xml_document(content, _BOOKING_LIST_SCHEMA)
        ),
        "is_list": xml_text.root_name(content) == "bookings",
        REASON: evaluate_once(quality.first_failure_reason(*checks)),
        "pieces": when(
            is_list & reason.isNotNull(),
            xml_text.split_after_element(content, "booking"),
        ),
        "parsed": transform(
            "pieces",
            lambda fragment, index: parse_fragment_bookings(
                fragment, opens_root=index == 0
            ),
        ),
        "value": when(reason.isNotNull(), coalesce(remainder, content)),
        "bookings": evaluate_once(
            when(reason.isNull(), col("document.root.booking")).otherwise(
                recovered_bookings
            )
        ),
    }


def parse_fragment_bookings(fragment: Column, opens_root: Column) -> Column:
    """Parse the bookings in an XML fragment that ends between two children of the root. Return null if malformed."""

    def parse_xml(xml: Column) -> Column:
        def extract_bookings(document: Column) -> Column:
            return when(
                xml_text.is_well_formed(xml, document),
                coalesce(document["root"]["booking"], array()),
            )

        return bind(
            xml_text.parse_xml_document(xml, _BOOKING_LIST_SCHEMA), extract_bookings
        )

    return bind(
        concat(
            when(opens_root, "").otherwise("<bookings>"), fragment, lit("</bookings>")
        ),
        parse_xml,
    )


def bookings(decoded_df: DataFrame) -> DataFrame:
    """Return one row per ``booking``. A booking without ``trackingHistories`` is rejected without affecting its siblings."""
    bookings_df = decoded_df.select("*", explode("bookings").alias("booking")).drop(
        "bookings"
    )
    return bookings_df.withColumn(
        REASON, when(isnull("booking.trackingHistories"), "incomplete")
    )


def table_rows(decoded_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return the rows of the tracking table, with any ``extra_columns`` prepended."""
    key_columns = (f"booking.{name}" for name in BOOKING_KEY_COLUMNS)
    return bookings(decoded_df).select(
        *extra_columns,
        *key_columns,
        inline("booking.trackingHistories.trackingHistory"),
    )


def quarantine(decoded_df: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected documents and bookings. ``decoded_df`` is read twice, so cache it first."""
    rejected_documents_df = quality.quarantine(
        decoded_df,
        "file" if "file_name" in decoded_df.columns else "message",
        col("value"),
    )
    return rejected_documents_df.unionByName(
        quality.quarantine(bookings(decoded_df), "booking", as_xml(col("booking")))
    )


def as_xml(booking: Column) -> Column:
    """Serialise a booking as an XML message that round-trips through :func:`decode_messages`."""
    return xml_text.serialize_xml(booking, "booking")


def as_text(booking: Column) -> Column:
    """Format a booking as ``Booking(bookingId=..., ..., trackingHistories=[...])``, with ``null`` for missing values."""

    def format_record(type_name: str, fields: dict[str, Column]) -> Column:
        return format_string(
            f"{type_name}({', '.join(f'{name}=%s' for name in fields)})",
            *fields.values(),
        )

    history_wrapper = booking["trackingHistories"]
    formatted_entries = transform(
        coalesce(history_wrapper["trackingHistory"], array()),
        lambda entry: format_record(
            "TrackingHistory", {name: entry[name] for name in TRACKING_ENTRY_COLUMNS}
        ),
    )
    formatted_history = when(
        history_wrapper.isNotNull(),
        concat(lit("["), array_join(formatted_entries, ", "), lit("]")),
    )
    return format_record(
        "Booking",
        {name: booking[name] for name in BOOKING_KEY_COLUMNS}
        | {"trackingHistories": formatted_history},
    )
