"""Time conversions between text, epoch seconds, UTC and local wall clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "2099-12-31 00:00:00"


def utc_to_local(ts: Column, zone: Column | str) -> Column:
    """A zoneless UTC wall-clock time shown as wall-clock time in ``zone``.

    ``zone`` is an IANA name or a legacy alias (``US/Central``); daylight
    saving applies; a NULL zone gives NULL.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, ts)


def to_text(ts: Column, fmt: str) -> Column:
    return F.date_format(ts, fmt)


def text_to_epoch(text: Column, fmt: str) -> Column:
    """Epoch seconds of text in ``fmt`` read as UTC; unparseable gives NULL."""
    return F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +00:00")),
                                             F.lit(fmt + " XXX")))


def date_prefix(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The date in the first ten characters of ISO text; NULL if it does not parse."""
    return F.try_to_date(F.substring(text, 1, 10), F.lit(fmt))


def open_end(col: Column) -> Column:
    """A validity end where NULL means open, read as the far-future date."""
    return F.coalesce(col, F.lit(OPEN_END).cast("timestamp_ntz"))
