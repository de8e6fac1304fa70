"""Places of pattern matches in texts, as DataFrame expressions.

A span has a ``start`` and an ``end`` (exclusive), counted in characters from 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start: long, end: long, value: string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(steps: Column) -> Column:
    """Sums of an array's elements up to and including each one.

    Sums of whole blocks are worked out first, so that an array of n elements
    takes about n * sqrt(n) additions and no intermediate copies of itself.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda done, x: done + x)

    def within(xs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(xs))).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / size).cast("int")), lambda k: total(F.slice(xs, F.lit(1), k * size))
        )

        def up_to(before: Column) -> Column:
            def one(_: Column, i: Column) -> Column:
                block = F.floor(i / size).cast("int")
                return F.get(before, block) + total(F.slice(xs, block * size + 1, i % size + 1))

            return F.transform(xs, one)

        return F.when(F.size(xs) > 0, bound(blocks, up_to)).otherwise(F.array().cast("array<bigint>"))

    return bound(steps, within)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value), leftmost first and not overlapping."""

    def placed(values: Column) -> Column:
        def steps(gaps: Column) -> Column:
            return F.transform(values, lambda value, i: (F.length(F.get(gaps, i)) + F.length(value)).cast("long"))

        ends = running_sums(bound(F.split(text, pattern, -1), steps))
        spans = bound(
            ends,
            lambda at: F.transform(
                values,
                lambda value, i: F.struct(
                    (F.get(at, i) - F.length(value)).alias("start"), F.get(at, i).alias("end"), value.alias("value")
                ),
            ),
        )
        return F.when(F.size(values) > 0, spans.cast(MATCHES)).otherwise(F.array().cast(MATCHES))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
