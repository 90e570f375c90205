"""Date and time helpers. Times are UTC (see ``quarry.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_LABEL = "yyyy/MM/dd/HH"
HOUR_FOLDER = "yyyy-MM-dd-HH"


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside the range of 64-bit microseconds."""
    most = (2**63 - 1) // 1000
    return F.when(ms.between(-most, most), F.timestamp_millis(ms))


def millis_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss UTC``."""
    return F.concat(F.date_format(millis_to_timestamp(ms), "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hour_label(ts: Column) -> Column:
    """``yyyy/MM/dd/HH`` of an instant."""
    return F.date_format(ts, HOUR_LABEL)


def previous_hour_label(ts: Column) -> Column:
    """``yyyy/MM/dd/HH`` of the hour before, across day, month and year ends."""
    return F.date_format(ts - F.expr("INTERVAL 1 HOUR"), HOUR_LABEL)


def hour_folder(ts: Column) -> Column:
    """Sortable folder value of an instant's hour, ``yyyy-MM-dd-HH``."""
    return F.date_format(ts, HOUR_FOLDER)


def year_of(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Calendar year of a timestamp text; null when it does not parse."""
    return F.year(F.try_to_timestamp(text, F.lit(pattern)))
