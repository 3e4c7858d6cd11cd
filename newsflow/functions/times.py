"""Parsing and formatting of the time strings carried by articles.

Articles store time as compact strings.  Feed dates are free-form (RFC 822 or
ISO 8601); the wall-clock fields as written are kept and the zone is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in RFC 822 dates.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# English weekday abbreviations accepted before the day of month.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

RFC822_PATTERN = (
    r"^(?:(?:" + "|".join(WEEKDAYS) + r"), )?(\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4}) "
    r"(\d{2}):(\d{2}):(\d{2}) (?:[A-Za-z]{1,5}|[+-]\d{4})$"
)
ISO8601_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})$"

COMPACT_FORMAT = "yyyyMMddHHmmss"


def feed_time_fields(raw: Column) -> Column:
    """Struct of year, month, day, hour, minute, second written in a feed date, or NULL.

    Leading and trailing white space is ignored; impossible dates and times give NULL.
    Each accepted form is rewritten once into ``year month day hour minute second``
    and split, so the date costs two pattern tests and one rewrite per row.
    """
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    rfc = s.rlike(RFC822_PATTERN)
    iso = s.rlike(ISO8601_PATTERN)
    spaced = (F.when(rfc, F.regexp_replace(s, RFC822_PATTERN, "$3 $2 $1 $4 $5 $6"))
              .when(iso, F.regexp_replace(s, ISO8601_PATTERN, "$1 $2 $3 $4 $5 $6")))
    parts = F.split(spaced, " ")
    months = F.create_map(*[x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(i))])
    month = F.when(rfc, F.element_at(months, parts[1])).otherwise(parts[1].cast("int"))
    year, day, hour, minute, second = (parts[i].cast("int") for i in (0, 2, 3, 4, 5))
    padded = F.format_string("%04d%02d%02d%02d%02d%02d", year, month, day, hour, minute, second)
    valid = spaced.isNotNull() & F.try_to_timestamp(padded, F.lit(COMPACT_FORMAT)).isNotNull()
    return F.when(valid, F.struct(
        year.alias("year"), month.alias("month"), day.alias("day"),
        hour.alias("hour"), minute.alias("minute"), second.alias("second")))


def padded_time(fields: Column) -> Column:
    """yyyyMMddHHmmss, 14 digits, from a struct made by :func:`feed_time_fields`."""
    return F.format_string("%04d%02d%02d%02d%02d%02d", fields["year"], fields["month"], fields["day"],
                           fields["hour"], fields["minute"], fields["second"])


def unpadded_time(fields: Column) -> Column:
    """The six fields as decimals with no zero padding, joined (so Jan 11 and Nov 1 collide)."""
    return F.concat(*[fields[f].cast("string") for f in ("year", "month", "day", "hour", "minute", "second")])


def feed_time(raw: Column, padded: bool = True) -> Column:
    """Compact time string of a feed date; NULL when absent or unparseable."""
    fields = feed_time_fields(raw)
    return F.when(fields.isNotNull(), padded_time(fields) if padded else unpadded_time(fields))


def archive_date(raw: Column) -> Column:
    """First ten characters read strictly as yyyy-MM-dd, as yyyyMMdd000000; else NULL."""
    head = F.substring(raw, 1, 10)
    parsed = F.try_to_timestamp(head, F.lit("yyyy-MM-dd"))
    ok = head.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull()
    return F.when(ok, F.concat(F.date_format(parsed, "yyyyMMdd"), F.lit("000000")))
