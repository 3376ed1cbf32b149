"""Column helpers shared by the analyses: safe ratios, exact rounding, period labels."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """`num / den` as a double; NULL when either side is NULL or `den` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def element_count(arr: Column) -> Column:
    """Number of elements of an array, 0 when the array is NULL.

    `size` of a NULL array is -1 or NULL depending on the session's ANSI and
    legacy settings; this count is the same under all of them.
    """
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """`num / den` rounded half away from zero to `places` decimals, computed exactly.

    Both arguments are whole numbers.  The rounded quotient is the integer
    `(2|n|·10^k + |d|) div 2|d|`, signed afterwards, then divided by `10^k`, so
    no floating-point value is ever rounded and `-0.0` cannot appear.  NULL when
    either side is NULL or `den` is 0.
    """
    n = num.cast("long")
    d = den.cast("long")
    scale = 10**places
    a = F.abs(n) * (2 * scale) + F.abs(d)
    b = F.abs(d) * 2
    q = (a - F.pmod(a, b)) / b
    negative = (n < 0) != (d < 0)
    signed = F.when(q == 0, F.lit(0.0)).when(negative, -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(float(scale)))


# English three-letter month abbreviations, January to December, as in `Sep 2011`.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_year_label(ts: Column) -> Column:
    """English three-letter month, a space and the four-digit year: `Sep 2011`.

    Built from `month` and `year` rather than a date formatter, so it needs no
    time-zone conversion and stays inside generated code.
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(ts)), F.lit(" "), year_text(ts))


def year_text(ts: Column) -> Column:
    """Four-digit year as text: `2011`."""
    return F.lpad(F.year(ts).cast("string"), 4, "0")


def parse_compact_date(text: Column) -> Column:
    """`YYYYMMDD` text to a date; NULL when the text is not a valid date."""
    return F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")


def year_month_text(date_text: Column) -> Column:
    """`YYYYMM` from `YYYYMMDD` text, without parsing."""
    return F.substring(date_text, 1, 6)


def year_week_text(day: Column) -> Column:
    """Year followed by the two-digit Monday-based week of the year.

    Days before the year's first Monday are week 00, as C's `%W`
    (2017-01-01 gives `201700`, 2017-06-05 gives `201723`).
    """
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")
    return F.concat(F.date_format(day, "yyyy"), F.lpad(week.cast("string"), 2, "0"))


def _ntz(year: int, month: int = 1) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-{month:02d}-01 00:00:00'")


def in_year(ts: Column, year: int) -> Column:
    """`ts` falls in calendar `year`, as a half-open range the scan can use."""
    return (ts >= _ntz(year)) & (ts < _ntz(year + 1))


def in_months(ts: Column, first: tuple[int, int], months: int) -> Column:
    """`ts` falls in the `months` calendar months starting at `(year, month)`."""
    y, m = first
    end_index = y * 12 + (m - 1) + months
    return (ts >= _ntz(y, m)) & (ts < _ntz(end_index // 12, end_index % 12 + 1))


def decimal_key(text: Column) -> Column:
    """A text key read as a decimal number and kept when it is whole ('12.0' is 12).

    Text that is not a number, or a number with a fraction, gives NULL and so
    matches no dimension row.
    """
    value = text.try_cast("decimal(38,9)")
    return F.when(value == F.floor(value), value.try_cast("long"))


def least_count(share: float, total: int) -> int:
    """The smallest whole number that is at least `share` of `total`, free of rounding errors."""
    return max(1, ceil(Decimal(str(share)) * total))
