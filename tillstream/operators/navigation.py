"""Decodes JSON navigation events, which may contain a nested transaction, into flat rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    isnull,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

from tillstream.functions import json_text
from tillstream.functions.arrays import bind
from tillstream.functions.numbers import INTEGER_PATTERN, plain_decimal
from tillstream.operators.frames import built_once, evaluate_once
from tillstream.operators.json_payloads import with_json_object
from tillstream.operators.quality import (
    REASON,
    accepted,
    any_null,
    first_failure_reason,
)
from tillstream.schemas import NAVIGATION_SCHEMA

# Mappings from table column name to source JSON key.
_REQUIRED_FIELDS = {
    "date": "date",
    "url": "url",
    "sessionId": "sessionId",
    "userAgent": "userAgent",
}
_OPTIONAL_FIELDS = {"referer": "referer", "type": "type", "localUid": "localuid"}
_TRANSACTION_FIELDS = {"transactionAmount": "amount", "transactionId": "tx_id"}

_STRING_FIELDS = _REQUIRED_FIELDS | _OPTIONAL_FIELDS
_EVENT_SCHEMA = ", ".join(f"{key}: VARIANT" for key in _STRING_FIELDS.values())
_EVENT_SCHEMA += ", transaction: STRUCT<amount: VARIANT, tx_id: VARIANT>"


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message into the navigation table columns and a ``reject_reason``."""
    fields, reason = _columns()
    decoded = (
        with_json_object(messages, "event", _EVENT_SCHEMA)
        .withColumns(fields)
        .withColumn(REASON, reason)
    )
    columns = (
        f"transaction.{name}" if name in _TRANSACTION_FIELDS else name
        for name in NAVIGATION_SCHEMA.names
    )
    return decoded.select(*messages.columns, *columns, REASON)


@built_once
def _columns() -> tuple[dict[str, Column], Column]:
    payload = col("event.fields")
    fields = {
        name: json_text.get_string_value(payload[key])
        for name, key in _STRING_FIELDS.items()
    }
    may_have_transaction = payload["transaction"].isNotNull() | ~col("event.fits")
    fields["transaction"] = evaluate_once(
        when(may_have_transaction, _parse_transaction())
    )
    type_mismatches = (
        isnull(name) & ~json_text.is_missing_or_null(payload[key])
        for name, key in _OPTIONAL_FIELDS.items()
    )
    reason = first_failure_reason(
        (isnull("event"), "malformed"),
        (any_null(*_REQUIRED_FIELDS), "missing_field"),
        (reduce(or_, type_mismatches) | col("transaction.is_no_object"), "wrong_type"),
        (col("transaction.has_bad_number"), "bad_number"),
    )
    return fields, evaluate_once(reason)


def _parse_transaction() -> Column:
    """Parse the transaction from the raw JSON, since VARIANT may round numbers and cannot distinguish 12 from 12.0."""

    def parse_numbers(raw: Column) -> Column:
        values = transform(
            array(*(raw[key] for key in _TRANSACTION_FIELDS.values())),
            _to_decimal_string,
        )
        return bind(values, lambda parsed: validate_numbers(raw, parsed))

    def validate_numbers(raw: Column, parsed: Column) -> Column:
        parse_failures = (
            raw[key].isNotNull() & parsed[index].isNull()
            for index, key in enumerate(_TRANSACTION_FIELDS.values())
        )
        columns = {
            name: parsed[index] for index, name in enumerate(_TRANSACTION_FIELDS)
        }
        return json_text.make_struct(
            has_bad_number=reduce(or_, parse_failures), **columns
        )

    def parse_object(text: Column) -> Column:
        transaction = bind(
            from_json(text, "amount STRING, tx_id STRING"), parse_numbers
        )
        return bind(
            transaction,
            lambda fields: fields.withField("is_no_object", ~text.startswith("{")),
        )

    return bind(
        from_json(json_text.tag_value_types(col("value")), "transaction STRING")[
            "transaction"
        ],
        parse_object,
    )


def _to_decimal_string(tagged: Column) -> Column:
    """Format a type-tagged JSON number or numeric string in plain decimal notation; return null for anything else.

    Quoted numbers and integers keep their digits. Other numbers drop trailing zeros but keep at least one decimal.
    """
    untagged = substr(tagged, lit(2))

    def trim_trailing_zeros(number: Column) -> Column:
        with_decimal_point = when(number.contains("."), number).otherwise(
            concat(number, lit(".0"))
        )
        trimmed = regexp_replace(with_decimal_point, r"(?<=[0-9])0+\z", "")
        return when(
            tagged.startswith("s") | untagged.rlike(INTEGER_PATTERN), number
        ).otherwise(trimmed)

    return bind(bind(untagged, plain_decimal), trim_trailing_zeros)


def table_rows(decoded: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select any ``extra_columns``, then the navigation table columns, from the accepted rows."""
    return accepted(decoded).select(*extra_columns, *NAVIGATION_SCHEMA.names)
