"""Column expressions with the exact arithmetic the scoring model needs.

Rates are rounded from the exact fraction with integer arithmetic, scores are
rounded half up with a 1e-9 tolerance, and every division that can meet a zero
divisor yields null instead of raising, because a null carries meaning here: it
selects the default score.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Booking status spellings that count as an outcome; matched exactly.
CONFIRMED = "Confirmed"
CANCELLED = "Cancelled"

# Tolerance for rounding half up: a double within this of a midpoint rounds up.
MIDPOINT_TOLERANCE = 1e-9


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 decimals, from the exact fraction.

    Uses long arithmetic: floor((20000 * part + whole) / (2 * whole)) / 100.  The
    integer quotient is taken as (n - pmod(n, d)) / d so no double rounding can
    move a value across a rounding boundary.  Yields 0.0 when ``whole`` is 0.
    """
    part, whole = col_of(part).cast("long"), col_of(whole).cast("long")
    numerator = part * F.lit(20000) + whole
    divisor = whole * F.lit(2)
    hundredths = (numerator - F.pmod(numerator, divisor)) / divisor
    return F.when(whole > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def half_up_units(x: Column | str, digits: int = 2) -> Column:
    """A double rounded half up, as a whole number of units of its last digit: 29.625 gives 2963."""
    return F.floor(col_of(x) * F.lit(float(10**digits)) + F.lit(0.5 + MIDPOINT_TOLERANCE))


def round_half_up(x: Column | str, digits: int = 2) -> Column:
    """Round a double half up, so 29.625 gives 29.63 and 1.005 gives 1.01."""
    return half_up_units(x, digits) / F.lit(float(10**digits))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Double division that is null for a zero or null divisor."""
    denominator = col_of(denominator).cast("double")
    return F.when(denominator != F.lit(0.0), col_of(numerator).cast("double") / denominator)


def mean_from_sum(total: Column | str, count: Column | str, empty: float | None = 0.0) -> Column:
    """Exact decimal sum turned into a double mean; ``empty`` when there is nothing to average."""
    mean = col_of(total).cast("double") / col_of(count).cast("double")
    return F.when(col_of(count) > 0, mean).otherwise(F.lit(empty).cast("double"))


def agent_name(first: Column | str = "FirstName", last: Column | str = "LastName") -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def status_is(status: Column | str, value: str, collation: str | None = None) -> Column:
    """True exactly when the status equals ``value``; a null status is false."""
    status = col_of(status)
    if collation:
        status = F.collate(status, collation)
    return F.coalesce(status == F.lit(value), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def json_key(*cols: str) -> Column:
    """A non-null string key that is equal exactly when all columns are equal, nulls included.

    ``to_json`` leaves null fields out, so a null value and any string differ,
    which a plain ``concat`` could not guarantee.  Joining and partitioning on one
    non-null key avoids null-safe join rewrites that defeat partition reuse.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


@F.pandas_udf(T.StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    """Spelling key: trim, collapse inner white space to one space, full Unicode case folding.

    A vectorised helper over distinct values only; Spark's ``lower`` is not full
    case folding (it keeps 'ß', for instance), which is why this runs in Python.
    """
    return values.map(lambda v: None if v is None else " ".join(v.split()).casefold())
