"""Rendering grades, dates, times and amounts as report text.

All renderings are built-in expressions; none depends on the session's time
zone or locale: times are rendered from their zone-free text and numbers are
spliced from their digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_grade(label: Column | str) -> Column:
    """A label starting with a decimal digit (any script) becomes that digit.

    Other labels stay as they are, white space and case included; NULL becomes ''.
    ``'10'`` gives ``'1'``, ``'3B'`` gives ``'3'``, ``'NR'`` stays ``'NR'``.
    """
    label = _col(label)
    return (
        F.when(label.isNull(), F.lit(""))
        .when(label.rlike(r"^\p{Nd}"), F.substring(label, 1, 1))
        .otherwise(label)
    )


def _local_text(ts: Column) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss[.fraction]`` with trailing fraction zeros dropped.

    Casting a timestamp without time zone to text never consults the session
    time zone, unlike ``date_format``, which shifts wall times that fall into a
    daylight-saving gap of the session zone.
    """
    return ts.cast("timestamp_ntz").cast("string")


def expire_review(review: Column | str, today: dt.date) -> Column:
    """A review date as text: '' when due on or before ``today``, else dd-MM-yyyy.

    NULL stays NULL; the time of day is ignored.
    """
    review = _col(review)
    return F.when(review.isNull(), F.lit(None).cast("string")).when(
        F.to_date(review) <= F.lit(today), F.lit("")
    ).otherwise(day_month_year(review))


def figure_time(ts: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss plus '.' and the fraction without trailing zeros.

    A whole second prints no '.': ``2024-01-05 10:00:00``, ``2024-01-05 10:00:00.1205``.
    """
    return _local_text(_col(ts))


def placeholder_time(ts: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss.SSSSSS, always six fraction digits."""
    text = _local_text(_col(ts))
    fraction = F.substring(text, 21, 6)
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def day_month_year(ts: Column | str) -> Column:
    """dd-MM-yyyy."""
    text = _local_text(_col(ts))
    return F.concat_ws("-", F.substring(text, 9, 2), F.substring(text, 6, 2), F.substring(text, 1, 4))


def truncated_amount(amount: Column | str) -> Column:
    """A decimal truncated toward zero to two places, printed with two decimals.

    No grouping, '.' as separator, '-' only for a negative result:
    ``1234.567`` gives ``'1234.56'``, ``-0.001`` gives ``'0.00'``. NULL stays NULL.
    """
    amount = _col(amount)
    scaled = amount * 100
    cents = F.when(amount >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    plain = F.abs(cents).cast("string")
    # At least three digits so there is always a digit before the point
    # (lpad alone would also cut longer strings down to three).
    digits = F.when(F.length(plain) < 3, F.lpad(plain, 3, "0")).otherwise(plain)
    size = F.length(digits)
    text = F.concat(
        F.when(cents < 0, F.lit("-")).otherwise(F.lit("")),
        F.substring(digits, F.lit(1), size - 2),
        F.lit("."),
        F.substring(digits, size - 1, F.lit(2)),
    )
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(text)


def compat_amount_text(text: Column | str) -> Column:
    """An amount written as text, rendered the way older reports did, byte for byte.

    With more than two characters after the last '.' (the whole text when there
    is no '.') the final character is dropped: ``'1234.567'`` gives
    ``'1234.56'``, ``'1200'`` gives ``'120'``. Otherwise trailing zeros are
    stripped and the number is printed with two decimals: ``'50'`` gives
    ``'5.00'``, ``'1234.5'`` gives ``'1234.50'``. Text that leaves no number
    (``'0'``) gives NULL, as older reports could not render it.
    """
    text = _col(text)
    after_dot = F.substring_index(text, ".", -1)
    shortened = F.substring(text, F.lit(1), F.length(text) - 1)
    stripped = F.regexp_replace(text, "0+$", "").try_cast("decimal(38,2)")
    return F.when(F.length(after_dot) > 2, shortened).otherwise(truncated_amount(stripped))


def compat_amount(amount: Column | str) -> Column:
    """A decimal rendered the way older reports did (see ``compat_amount_text``).

    The decimal is printed at its declared scale first; at scale 3 this drops the
    last digit: ``1200`` prints ``1200.000`` and becomes ``'1200.00'``, ``-0.001``
    becomes ``'-0.00'``.
    """
    return compat_amount_text(_col(amount).cast("string"))
