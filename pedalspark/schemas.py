"""Explicit schemas of every table the engine reads or writes; nothing is inferred."""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Raw station readings, one row per listing of a station in a snapshot.
BIKE_STATUS = _struct(
    ("rack_cnt", I), ("station_name", S), ("bike_cnt", I), ("shared", I),
    ("latitude", D), ("longitude", D), ("station_id", S),
    ("execution_date", TS), ("created_at", TS),
)

#: Legacy history kept before the raw table was typed: every number is text.
BIKE_BACKLOG = _struct(
    ("rack_cnt", S), ("station_name", S), ("bike_cnt", S), ("shared", S),
    ("latitude", S), ("longitude", S), ("station_id", S), ("execution_date", TS),
)

#: Landed station-feed responses.
STATION_PAGES = _struct(
    ("page_id", L), ("feed", S), ("snapshot_at", TS), ("page_start", I),
    ("page_end", I), ("fetched_at", TS), ("body", S),
)

#: Raw forecast rows: issue time, target time, category, value and grid cell.
FORECAST_ITEMS = _struct(
    ("base_date", S), ("base_time", S), ("fcst_date", S), ("fcst_time", S),
    ("category", S), ("fcst_value", S), ("nx", I), ("ny", I), ("created_at", TS),
)

#: Landed forecast responses, one per poll of an issue and cell.
FORECAST_PAGES = _struct(
    ("page_id", L), ("nx", I), ("ny", I), ("base_date", S), ("base_time", S),
    ("polled_at", TS), ("body", S),
)

TABLES = {
    "bike_status": BIKE_STATUS,
    "bike_backlog": BIKE_BACKLOG,
    "station_pages": STATION_PAGES,
    "forecast_items": FORECAST_ITEMS,
    "forecast_pages": FORECAST_PAGES,
}

#: One element of rentBikeStatus.row, every field read as text.
STATION_ROW = _struct(
    ("rackTotCnt", S), ("stationName", S), ("parkingBikeTotCnt", S), ("shared", S),
    ("stationLatitude", S), ("stationLongitude", S), ("stationId", S),
)

#: One element of response.body.items.item.
FORECAST_ITEM = _struct(
    ("baseDate", S), ("baseTime", S), ("fcstDate", S), ("fcstTime", S),
    ("category", S), ("fcstValue", S), ("nx", S), ("ny", S),
)
