"""Declared schemas of the raw transit feeds.

Every record field of the open-data feeds arrives as text, so the raw tables are all-string apart
from the landing bookkeeping (`landed_at`).  Reading with a declared schema keeps the layout fixed
even when a landed file lacks a column (it reads as NULL) and lets Parquet prune and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_LANDING = _text("run_date", "chunk")
_LANDED_AT = [StructField("landed_at", TimestampNTZType(), True)]

# Record fields of each feed, in the order the feed sends them.
SUBWAY_HOURLY_FIELDS = (
    "transit_timestamp", "transit_mode", "station_complex_id", "station_complex", "borough",
    "payment_method", "fare_class_category", "ridership", "transfers", "latitude", "longitude",
    "georeference",
)
BUS_HOURLY_FIELDS = (
    "transit_timestamp", "bus_route", "payment_method", "fare_class_category", "ridership",
    "transfers",
)
DAILY_RIDERSHIP_FIELDS = (
    "date", "subways_total_estimated_ridership", "subways_of_comparable_pre_pandemic_day",
    "buses_total_estimated_ridersip", "buses_of_comparable_pre_pandemic_day",
    "lirr_total_estimated_ridership", "lirr_of_comparable_pre_pandemic_day",
    "metro_north_total_estimated_ridership", "metro_north_of_comparable_pre_pandemic_day",
    "access_a_ride_total_scheduled_trips", "bridges_and_tunnels_total_traffic",
    "staten_island_railway_total_estimated_ridership",
)
BRIDGES_TUNNELS_FIELDS = (
    "plaza", "collection_date", "day_of_week", "holiday", "total", "class_1", "class_2",
    "class_3", "class_4",
)
STATIONS_FIELDS = (
    "complex_id", "is_complex", "number_of_stations_in_complex", "stop_name", "display_name",
    "constituent_station_names", "borough", "cbd", "daytime_routes", "structure_type",
    "latitude", "longitude", "ada", "ada_notes",
)

RAW_SUBWAY_HOURLY = StructType(_text(*SUBWAY_HOURLY_FIELDS) + _LANDING + _LANDED_AT)
RAW_BUS_HOURLY = StructType(_text(*BUS_HOURLY_FIELDS) + _LANDING + _LANDED_AT)
RAW_DAILY_RIDERSHIP = StructType(_text(*DAILY_RIDERSHIP_FIELDS) + _LANDING + _LANDED_AT)
RAW_BRIDGES_TUNNELS = StructType(_text(*BRIDGES_TUNNELS_FIELDS) + _LANDING + _LANDED_AT)
RAW_STATIONS = StructType(_text(*STATIONS_FIELDS) + _LANDING)

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_subway_hourly": RAW_SUBWAY_HOURLY,
    "raw_subway_hourly_2023": RAW_SUBWAY_HOURLY,
    "raw_bus_hourly": RAW_BUS_HOURLY,
    "raw_daily_ridership": RAW_DAILY_RIDERSHIP,
    "raw_bridges_tunnels": RAW_BRIDGES_TUNNELS,
    "raw_stations": RAW_STATIONS,
}

# Stamp column of each dated feed; it decides the event month of a landed row.
STAMP_COLUMN: dict[str, str | None] = {
    "raw_subway_hourly": "transit_timestamp",
    "raw_subway_hourly_2023": "transit_timestamp",
    "raw_bus_hourly": "transit_timestamp",
    "raw_daily_ridership": "date",
    "raw_bridges_tunnels": "collection_date",
    "raw_stations": None,
}

# Short feed names used by the extraction log, the API pages and landing folders.
DATASET_TABLE: dict[str, str] = {
    "subway_hourly": "raw_subway_hourly",
    "bus_hourly": "raw_bus_hourly",
    "daily_ridership": "raw_daily_ridership",
    "bridges_tunnels": "raw_bridges_tunnels",
    "stations": "raw_stations",
}
