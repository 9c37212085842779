"""Helpers for building native column expressions over arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is used, so inside a lambda it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in O(n log n) steps by doubling the stride."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(powers, lambda power: F.pow(2.0, power).cast("int")),
            items,
            apply_stride,
        )

    return let(values, scan)
