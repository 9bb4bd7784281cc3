"""Small input tables built inside tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from roadrisk.sources.tables import ACCIDENT_SCHEMA

_DEFAULTS = {
    "id": "A-1",
    "source": "Source1",
    "severity": "2",
    "start_time": "2020-01-03 10:00:00",
    "end_time": "2020-01-03 11:00:00",
    "start_lat": 40.0,
    "start_lng": -80.0,
    "end_lat": None,
    "end_lng": None,
    "distance_mi": "0.5",
    "description": "made-up accident",
    "street": "Main St",
    "city": "Elmtown",
    "county": "Elm",
    "state": "OH",
    "zipcode": "12345",
    "timezone": "US/Eastern",
    "weather_timestamp": None,
    "temperature_f": "50",
    "humidity_pct": "50",
    "visibility_mi": "10",
    "wind_speed_mph": "5",
    "precipitation_in": "0",
    "weather_condition": "Fair",
    "sunrise_sunset": "Day",
    "ingested_at": dt.datetime(2020, 1, 3, 12, 0),
}


def accident(**overrides):
    row = dict(_DEFAULTS)
    row.update(overrides)
    return tuple(row[f.name] for f in ACCIDENT_SCHEMA.fields)


def accidents(spark, rows):
    return spark.createDataFrame([accident(**r) for r in rows], ACCIDENT_SCHEMA)


def grid(spark, files):
    """files: {name: [cells of sheet row 0, row 1, ...]} -> cell grid."""
    rows = [(name, i, cells) for name, sheet in files.items() for i, cells in enumerate(sheet)]
    return spark.createDataFrame(rows, "file string, row_idx bigint, cells array<string>")
