"""Column-level building blocks.

All of these are plain Catalyst expressions, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of multi-valued attributes in the clean table.
SEP = "|"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_names(items: Column | str) -> Column:
    """Names of a list of objects joined by '|', in order, keeping repeats.

    Entries that are not objects, and NULL or empty names, are skipped; a list
    with nothing left (or no list at all) gives NULL.
    """
    names = F.filter(F.transform(_col(items), lambda e: e["name"]), lambda n: n.isNotNull() & (n != ""))
    return F.nullif(F.array_join(names, SEP), F.lit(""))


def top_names(items: Column | str, n: int = 10) -> Column:
    """Named entries among the first ``n`` of a list, joined by '|'.

    The cut is taken before nameless entries are dropped.  A NULL or empty list
    gives NULL; entries without any name among the first ``n`` give ''.
    """
    items = _col(items)
    names = F.filter(
        F.transform(F.slice(items, 1, n), lambda e: e["name"]), lambda x: x.isNotNull() & (x != "")
    )
    return F.when(F.array_size(items) > 0, F.array_join(names, SEP))


def directors(crew: Column | str, job: str = "Director") -> Column:
    """Non-empty names of crew members whose job is exactly ``job``, joined by '|'."""
    chosen = F.filter(
        _col(crew), lambda m: (m["job"] == F.lit(job)) & m["name"].isNotNull() & (m["name"] != "")
    )
    return F.nullif(F.array_join(F.transform(chosen, lambda m: m["name"]), SEP), F.lit(""))


#: A decimal number, with or without an exponent, between spaces.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Amounts below this are summed exactly; larger ones are added as floating-point numbers.
EXACT_BELOW = 1e12


def _is_exact(c: Column) -> Column:
    return F.abs(c) < EXACT_BELOW


def double_or_null(text: Column | str) -> Column:
    """Text to double; invalid text, NaN and infinities give NULL."""
    d = F.when(_col(text).cast("string").rlike(NUMBER), _col(text).try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def int_or_null(text: Column | str) -> Column:
    """Text parsed as a double and truncated toward zero into an int.

    Invalid text, NaN, infinities and values outside the int range give NULL,
    so '97.7' gives 97 and 3,000,000,000 gives NULL.
    """
    d = double_or_null(text)
    in_range = (d > F.lit(_INT_MIN - 1.0)) & (d < F.lit(_INT_MAX + 1.0))
    return F.when(in_range, d.cast("int"))


def to_millions(usd: Column | str) -> Column:
    """Whole USD to millions, rounded half up to 2 decimals on the shortest decimal form."""
    return F.round(_col(usd) / F.lit(1_000_000.0), 2)


def strict_date(text: Column | str) -> Column:
    """A date only when the text is exactly yyyy-MM-dd and names a real day."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def placeholder_to_null(text: Column | str, placeholder: str = "no data") -> Column:
    """NULL for blank text (spaces only) or for the untrimmed, lower-cased placeholder."""
    t = _col(text)
    return F.when((F.trim(t) != "") & (F.lower(t) != F.lit(placeholder)), t)


def label(title: Column | str, width: int = 15) -> Column:
    """Chart label: the title, or its first ``width`` characters followed by '...'."""
    t = _col(title)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)


def money_sum(c: Column | str) -> Column:
    """Exact sum of 2-decimal amounts (as DECIMAL, so partitioning cannot change it)."""
    value = _col(c)
    exact = F.sum(F.when(_is_exact(value), value).cast("decimal(18,2)")).cast("double")
    large = F.sum(F.when(~_is_exact(value), value))
    return F.coalesce(exact + large, exact, large)


def money_mean_half_up(c: Column | str) -> Column:
    """Mean of 2-decimal amounts, rounded half up to 2 decimals, computed exactly.

    The sum is kept in whole cents and the half-up rounding of cents / count is
    done with integer arithmetic, so no floating-point summation order can flip
    a digit.  NULL when there are no values.
    """
    value = _col(c)
    cents = F.sum(F.when(_is_exact(value), F.round(value * 100)).cast("long"))
    k = F.count(_col(c))
    a = F.abs(cents) * 2 + k
    b = k * 2
    rounded = (a - F.pmod(a, b)) / b
    exact = F.when(k > 0, F.signum(cents) * rounded / F.lit(100.0))
    return F.when(F.max(F.abs(value)) >= EXACT_BELOW, F.round(F.avg(value), 2)).otherwise(exact)


def mean_half_up(c: Column | str, digits: int = 2) -> Column:
    """Mean of non-NULL values rounded half up; NULL without values.

    The values are summed as DECIMAL(38, 10), so the sum is exact and a mean
    that lies exactly on a half (5.945) rounds up whatever the summation order;
    a floating-point mean can land just below it.
    """
    value = _col(c)
    exact = F.round(F.avg(F.when(_is_exact(value), value).cast("decimal(38,10)")), digits).cast("double")
    return F.when(F.max(F.abs(value)) >= EXACT_BELOW, F.round(F.avg(value), digits)).otherwise(exact)
