"""Column-to-column helpers. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time layouts a feed may use: the usual slash form with one- or two-digit
# month, day and hour and optional seconds, and the ISO form.
EVENT_TIME_FORMATS = ["yyyy/M/d H:mm[:ss]", "yyyy-MM-dd HH:mm:ss"]

# The single layout of the strict parser used when rebuilding the cleaned table.
STRICT_EVENT_TIME_FORMAT = "yyyy/M/d H:m"

# Category value given to a blank or missing format or currency.
UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_from_text(text: Column | str) -> Column:
    """Parse a feed time to a timestamp after trimming surrounding spaces.

    Impossible dates and unknown layouts give NULL rather than failing the job.
    """
    t = F.trim(_col(text))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in EVENT_TIME_FORMATS])


def strict_event_time_from_text(text: Column | str) -> Column:
    """Parse with the single slash layout only, untrimmed; anything else is NULL."""
    return F.try_to_timestamp(_col(text), F.lit(STRICT_EVENT_TIME_FORMAT))


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (``trim`` strips spaces only)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def default_category(c: Column | str) -> Column:
    """Trimmed category text; NULL or empty becomes ``UNKNOWN``. Case is kept."""
    return F.coalesce(F.nullif(trim_space(c), F.lit("")), F.lit(UNKNOWN))


def positive(c: Column | str) -> Column:
    """True when the amount is above zero. NaN compares above every number in Spark,
    so it is excluded explicitly; NULL gives NULL, which filters drop."""
    x = _col(c)
    return (x > 0) & ~F.isnan(x)


def amount_text(amount: Column | str) -> Column:
    """An amount with exactly six decimals and no exponent, from the shortest decimal that
    reads back as the same double. Amounts too large for Spark's decimals are whole numbers,
    whose digits are filled up with zeros."""
    x = _col(amount)
    shown = x.cast("string")
    digits = F.regexp_replace(F.substring_index(shown, "E", 1), r"\.", "")
    whole = F.rpad(digits, F.substring_index(shown, "E", -1).try_cast("int") + 1, "0")
    return F.coalesce(x.try_cast("decimal(38,6)").cast("string"), F.concat(whole, F.lit(".000000")), shown)


def transaction_key(
    sender: Column | str, receiver: Column | str, amount: Column | str, time: Column | str
) -> Column:
    """Lower-case hex MD5 of ``sender|receiver|amount|time``.

    The amount is written with exactly six decimals and the time as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` so the text, and hence the key, does not depend on
    how an engine prints a double.
    """
    time_text = F.date_format(_col(time), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.md5(F.concat_ws("|", _col(sender), _col(receiver), amount_text(amount), time_text))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half up to ``digits`` places; values within 1e-6 (in units of the last
    place) of a half round up. Plain ``round`` on doubles is exposed to binary
    representation error, so 1.005 may round either way."""
    scale = float(10**digits)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5 + 1e-6)) / F.lit(scale)
