"""Time expressions: forecast target times, hour buckets and forecast issue slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hours at which forecast issues are published: 02, 05, ..., 23.
ISSUE_HOURS = (2, 5, 8, 11, 14, 17, 20, 23)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(value) -> Column:
    """A column or Python time as a zone-less timestamp.

    Python times are passed as text: as literals they would shift by the time zone of the host.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is not None and not isinstance(value, str):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def forecast_timestamp(date="fcst_date", time="fcst_time") -> Column:
    """``yyyyMMdd`` date text plus ``HHmm`` time text as a zone-less timestamp.

    NULL when either part is NULL; text that does not parse fails the job under ANSI.
    """
    return F.to_timestamp_ntz(F.concat(_c(date), _c(time)), F.lit("yyyyMMddHHmm"))


def try_forecast_timestamp(date="fcst_date", time="fcst_time") -> Column:
    """As :func:`forecast_timestamp`, but NULL for text that is not a valid time."""
    return F.try_to_timestamp(F.concat(_c(date), _c(time)), F.lit("yyyyMMddHHmm")).cast(
        "timestamp_ntz"
    )


def hour_bucket(ts="created_at") -> Column:
    """Truncate to the hour, keeping the zone-less type."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def issue_slot(ts="polled_at") -> Column:
    """The latest issue hour (02, 05, ..., 23) at or before ``ts``'s hour.

    Minutes and seconds are ignored; before 02:00 it is 23:00 of the previous day.
    Returns ``struct<slot_date: yyyyMMdd, slot_time: HH00>``.
    """
    hour_start = F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")
    back = F.pmod(F.hour(hour_start) - F.lit(2), F.lit(3))
    slot = hour_start - F.make_dt_interval(hours=back)
    return F.struct(
        F.date_format(slot, "yyyyMMdd").alias("slot_date"),
        F.date_format(slot, "HH00").alias("slot_time"),
    )
