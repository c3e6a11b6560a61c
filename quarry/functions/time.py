"""Day and week labels over the log's textual ``query_time``.

The time column stays text because malformed values must survive into the
results (they form their own day rows, or the ``problem`` week). Dates are
parsed leniently: ``yyyy-M-d`` at the start of the day, with out-of-range
months and days rolled over from 1 January, the way a lenient
``SimpleDateFormat`` reads them.

Weeks follow US rules: they run Sunday to Saturday and week 1 contains
1 January, so the week number is ``ceil(day_of_year(saturday) / 7)``. Spark's
``weekofyear`` is ISO-8601 and cannot be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day prefix accepted by the lenient parser: four-digit year, then one or two
# digits of month and of day; anything may follow.
LENIENT_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"

# A well-formed time: exactly yyyy-MM-dd HH:mm:ss.
STRICT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PROBLEM = "problem"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_label(time: Column | str) -> Column:
    """Text before the first space (all of it when there is none)."""
    return F.substring_index(_col(time), " ", 1)


def lenient_date(day: Column | str) -> Column:
    """Date of a ``yyyy-M-d...`` day with rollover; null when it does not match."""
    d = _col(day)
    y = F.regexp_extract(d, LENIENT_DAY, 1)
    m = F.regexp_extract(d, LENIENT_DAY, 2)
    dd = F.regexp_extract(d, LENIENT_DAY, 3)
    base = F.make_date(y.cast("int"), F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(base, m.cast("int") - 1), dd.cast("int") - 1)
    return F.when(d.rlike(LENIENT_DAY), date)


def week_saturday(date: Column) -> Column:
    """The Saturday that closes the Sunday-to-Saturday week of ``date``."""
    return F.date_add(date, 7 - F.dayofweek(date))


def us_week_number(date: Column) -> Column:
    """US week of year: week 1 holds 1 January, weeks start on Sunday."""
    return F.floor((F.dayofyear(week_saturday(date)) + 6) / 7).cast("int")


def week_label(time: Column | str) -> Column:
    """``<year text>_<week>``, or ``problem`` when the day does not parse.

    The year is the day's own first four characters, so 2006-12-31 (in
    week 1 of 2007) is labelled ``2006_1``.
    """
    day = day_label(time)
    date = lenient_date(day)
    label = F.concat(F.substring(day, 1, 4), F.lit("_"), us_week_number(date).cast("string"))
    return F.coalesce(F.when(date.isNotNull(), label), F.lit(PROBLEM))


def week_year_label(time: Column | str) -> Column:
    """``<year of the week's Saturday>_<week>``, or ``problem``.

    Unlike :func:`week_label` this never merges the last days of December
    into the first week of the same year.
    """
    date = lenient_date(day_label(time))
    sat = week_saturday(date)
    label = F.concat(
        F.lpad(F.year(sat).cast("string"), 4, "0"),
        F.lit("_"),
        us_week_number(date).cast("string"),
    )
    return F.coalesce(F.when(date.isNotNull(), label), F.lit(PROBLEM))


def strict_timestamp(time: Column | str) -> Column:
    """TIMESTAMP_NTZ of an exact ``yyyy-MM-dd HH:mm:ss`` naming a real instant.

    Anything else (wrong widths, 30 February, hour 24, trailing text) is null.
    """
    t = _col(time)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    # Rebuild as a wall-clock value so no session time zone is involved.
    ntz = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("int"),
    )
    return F.when(t.rlike(STRICT_TIME) & parsed.isNotNull(), ntz)


def strict_day(day: Column | str) -> Column:
    """Date of an exact ``yyyy-MM-dd`` naming a real calendar date, else null."""
    d = _col(day)
    return F.when(d.rlike(STRICT_DAY), F.try_to_date(d, "yyyy-MM-dd"))


def event_time(time: Column | str) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` read as a UTC instant (TIMESTAMP), else null.

    Watermarks need a zoned timestamp; reading the wall-clock text as UTC
    keeps the result independent of the session time zone.
    """
    t = _col(time)
    valid = t.rlike(STRICT_TIME) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    # Seconds since the epoch of the wall-clock text read as UTC, by integer
    # arithmetic on its fields: no per-row time-zone lookup, and the costly
    # validation above appears once (expressions inside CASE branches are not
    # shared between references).
    day = F.substring(t, 1, 10).try_cast("date")
    seconds = (
        F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.substring(t, 12, 2).cast("long") * 3600
        + F.substring(t, 15, 2).cast("long") * 60
        + F.substring(t, 18, 2).cast("long")
    )
    return F.when(valid, F.timestamp_seconds(seconds))
