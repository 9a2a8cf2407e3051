"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def deduplicate_by_key(entries: Column) -> Column:
    """Keep the last entry per key in an array of ``(key, value)`` structs. Sorting keeps this fast on large arrays."""

    def add_position(entry: Column, position: Column) -> Column:
        return struct(entry["key"].alias("key"), position, entry.alias("entry"))

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda item, index: ~item["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )

    return bind(sort_array(transform(entries, add_position)), keep_last_per_key)[
        "entry"
    ]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in ``O(n log n)`` by doubling (Hillis-Steele)."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda item, index: when(
                index >= offset, combine(acc[index - offset], item)
            ).otherwise(item),
        )

    return bind(
        values, lambda items: aggregate(_powers_of_two(size(items)), items, scan_step)
    )


def bisect_left(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search.

    Both arguments are re-evaluated at every step, so pass cheap expressions or wrap them with :func:`bind`.
    """

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + _pow2(exponent)
        return when(get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(_highest_bit_index(size(sorted_values)), lit(0)), lit(0), search_step
    )


def _powers_of_two(limit: Column) -> Column:
    return transform(sequence(lit(0), _highest_bit_index(limit)), _pow2)


def _highest_bit_index(number: Column) -> Column:
    return log2(number + 1.5).cast("int")


def _pow2(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
