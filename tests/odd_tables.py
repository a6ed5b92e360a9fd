"""Small input tables covering a range of data quality issues. All data is synthetic."""

import datetime as dt
import math
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kilocast.columns import HOUR_COLUMNS
from kilocast.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

SEASON_DATES = [
    dt.date(2008, 4, 25) + dt.timedelta(days=offset) for offset in range(44)
]
EDGE_CASE_DATES = [
    dt.date(1, 1, 1),
    dt.date(1582, 10, 10),
    dt.date(2007, 6, 3),
    dt.date(2007, 12, 31),
    dt.date(2008, 1, 1),
]
INVALID_DATE_KEYS = [
    {"year": None},
    {"month": 13},
    {"month": 2, "day": 30},
    {"day": 0},
    {"year": 10_000},
    {"day": None},
]
INVALID_READINGS = [None, math.nan, math.inf, -math.inf, -9999.0, 1e7]
# Message arrival delays in hours from the start of the event date; anything over 96 is late.
DELAYS = [25, 25, 30, 96, 97, 300]

HOT_ZONE = 500
# Zone ID -> (base load in kW, slope in kW per degree, primary weather station).
ZONES = {
    -7: (300, -8.0, 2),
    120: (20_000, 150.0, 1),
    121: (21_000, -140.0, 3),
    HOT_ZONE: (90_000, 700.0, 2),
}
CONSTANT_ZONE = 800
NULL_ZONE = 801
UNKNOWN_ZONE = 999

CSV_HEADER = ",".join(["zone_id", "year", "month", "day", *HOUR_COLUMNS])
CSV_HOURLY_ONES = ",".join(["1"] * 24)
# Synthetic CSV files, deliberately malformed.
UPLOADS = [
    f"{CSV_HEADER}\n1,2008,2,30,{CSV_HOURLY_ONES}\n1,2008,2,30,{CSV_HOURLY_ONES}\n",
    f'\N{BYTE ORDER MARK}{CSV_HEADER}\r\n 2 ,2008,01,"2",{CSV_HOURLY_ONES}\r\n\r\n{CSV_HEADER}\r\n3,2008,1,1,{CSV_HOURLY_ONES}',
    f"note,{','.join(reversed(CSV_HEADER.split(',')))}\n\"a \"\"b\"\", é\",{CSV_HOURLY_ONES},5,4,2008,9\n5\" pipe,{CSV_HOURLY_ONES},6,4,2008,9\n",
    f'{CSV_HEADER}\n4,2008,1,1,NA,inf,"12,480",,1e3, -2.5 ,.5,7.,+3,1e999,0x10,1d,٣,NaN,1 2,"8",{CSV_HOURLY_ONES[:15]}\n',
    f"{CSV_HEADER}\n-1,2008,1,1,{CSV_HOURLY_ONES}\n1,3000000000,1,1,{CSV_HOURLY_ONES}\n1.0,2008,1,1,{CSV_HOURLY_ONES}\n1,2008,1,1,{CSV_HOURLY_ONES},\n1,2008\n",
    f"{CSV_HEADER.upper()}\n5,2008,1,1,{CSV_HOURLY_ONES}\n",
    f"{CSV_HEADER},h3\n6,2008,1,1,{CSV_HOURLY_ONES},1\n",
    f"{CSV_HEADER},x,x\n7,2008,1,1,{CSV_HOURLY_ONES},,\n",
    CSV_HEADER,
    "",
    None,
]


def synthetic_temperature(station: int, date: dt.date, hour: int) -> float:
    """Return a synthetic hourly temperature. Station 4 uses station 1's signal; station 5 is constant."""
    if station == 5:
        return 61.3
    phase = 1 if station == 4 else station
    return round(
        55
        + 9 * math.sin(date.toordinal() / (2 + phase))
        - 7 * math.cos((hour - phase) / 3.8),
        station % 2,
    )


def load(rng: random.Random, zone: int, date: dt.date, hour: int) -> float | None:
    if zone not in ZONES:
        return None if zone == NULL_ZONE else 0.1
    base_load, slope, station = ZONES[zone]
    weighted_temp = 0.7 * synthetic_temperature(
        station, date, hour
    ) + 0.3 * synthetic_temperature(station % 3 + 1, date, hour)
    value = (
        round(
            2
            * (base_load + slope * (weighted_temp - 55) + rng.gauss(0, abs(slope) * 2))
        )
        / 2
    )
    return max(0.0, value - base_load) if zone < 0 else value


def _maybe_corrupt(rng: random.Random, value: float | None) -> float | None:
    return (
        rng.choice(INVALID_READINGS)
        if value is not None and rng.random() < 0.04
        else value
    )


def _date_parts(date: dt.date) -> dict[str, int]:
    return {"year": date.year, "month": date.month, "day": date.day}


def _build_table_with_faults(
    rng: random.Random,
    table_name: str,
    rows: list[dict],
    id_col: str,
    faults: list[dict],
) -> pa.Table:
    """Add rows with invalid keys, assign IDs independent of arrival order, and add duplicates unless IDs must be unique."""
    rows += [{**rng.choice(rows), **fault} for fault in faults]
    rng.shuffle(rows)
    rows = [{**row, id_col: row_id} for row_id, row in enumerate(rows)]
    if id_col != "request_id":
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, schema(table_name))


def _build_history_table(
    rng: random.Random,
    table_name: str,
    id_col: str,
    day_keys: list[tuple[int, dt.date]],
    value_fn,
) -> pa.Table:
    rows = [
        {
            id_col: series_id,
            **_date_parts(date),
            **{
                column: value_fn(series_id, date, hour)
                for hour, column in enumerate(HOUR_COLUMNS, start=1)
            },
            "received_at": dt.datetime(2008, 6, 9, microsecond=rng.randrange(3)),
        }
        for series_id, date in day_keys + rng.sample(day_keys, len(day_keys) // 8)
    ]
    return _build_table_with_faults(
        rng, table_name, rows, "delivery_id", [{id_col: None}, *INVALID_DATE_KEYS]
    )


def schema(table_name: str) -> pa.Schema:
    return pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )


@cache
def build() -> dict[str, pa.Table]:
    rng = random.Random(7)
    invalid_hour_keys = [
        {"zone_id": None},
        {"hour": 0},
        {"hour": 25},
        {"hour": None},
        *INVALID_DATE_KEYS,
    ]

    zone_days = [
        (zone, date)
        for zone in ZONES
        for date in SEASON_DATES + EDGE_CASE_DATES
        if rng.random() < 0.93
    ]
    zone_days += [
        (zone, date)
        for zone in (CONSTANT_ZONE, NULL_ZONE)
        for date in SEASON_DATES[30:40]
    ]
    zone_days += [(HOT_ZONE, SEASON_DATES[3])] * 120 + [(121, dt.date(9999, 12, 31))]

    def generate_history_load(zone: int, date: dt.date, hour: int) -> float | None:
        is_placeholder = zone in ZONES and date in SEASON_DATES[-7:]
        return (
            0.0 if is_placeholder else _maybe_corrupt(rng, load(rng, zone, date, hour))
        )

    station_days = [
        (s, date)
        for s in range(1, 6)
        for date in SEASON_DATES + EDGE_CASE_DATES
        if rng.random() < 0.9
    ]
    station_days = [
        (station, date) for station, date in station_days if date != SEASON_DATES[9]
    ] + [(6, SEASON_DATES[0])]

    def generate_history_temp(station: int, date: dt.date, hour: int) -> float | None:
        return (
            (50.0 if hour == 1 else None)
            if station == 6
            else _maybe_corrupt(rng, synthetic_temperature(station, date, hour))
        )

    def generate_messages(
        zones: list[int],
        value_col: str,
        time_col: str,
        fraction: float,
        value_fn,
        **extra_fields,
    ) -> list[dict]:
        hour_keys = [
            (z, date, h)
            for z in zones
            for date in SEASON_DATES[-10:-4]
            for h in range(1, 25)
            if rng.random() < fraction
        ]
        return [
            {
                "zone_id": zone,
                **_date_parts(date),
                "hour": hour,
                value_col: _maybe_corrupt(rng, value_fn(zone, date, hour)),
                time_col: dt.datetime.combine(date, dt.time())
                + dt.timedelta(hours=rng.choice(DELAYS)),
                **extra_fields,
            }
            for zone, date, hour in hour_keys
            + rng.choices(hour_keys, k=len(hour_keys) // 6)
            + hour_keys[-1:] * (len(hour_keys) // 3)
        ]

    def generate_clean_load(zone: int, date: dt.date, hour: int) -> float | None:
        return load(rng, zone, date, hour)

    zone_ids = [UNKNOWN_ZONE, CONSTANT_ZONE, *ZONES]
    feed = generate_messages(zone_ids, "load", "received_at", 0.85, generate_clean_load)
    forecasts = [
        row
        for name, fraction in {
            "persistence": 0.5,
            "Persistence ": 0.01,
            "météo blend": 0.4,
        }.items()
        for row in generate_messages(
            zone_ids,
            "predicted_load",
            "issued_at",
            fraction,
            generate_clean_load,
            forecaster=name,
        )
    ]
    requests = generate_messages(
        zone_ids,
        "temperature",
        "requested_at",
        0.1,
        lambda *_: rng.randrange(40, 240) / 2,
    )
    uploads = [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "content": content,
            "received_at": dt.datetime(2008, 6, 1),
        }
        for file_id, content in enumerate(UPLOADS)
    ]
    return {
        "load_history": _build_history_table(
            rng, "load_history", "zone_id", zone_days, generate_history_load
        ),
        "temp_history": _build_history_table(
            rng, "temp_history", "station_id", station_days, generate_history_temp
        ),
        "load_feed": _build_table_with_faults(
            rng, "load_feed", feed, "reading_id", invalid_hour_keys
        ),
        "outside_forecasts": _build_table_with_faults(
            rng, "outside_forecasts", forecasts, "forecast_id", invalid_hour_keys
        ),
        "forecast_requests": _build_table_with_faults(
            rng, "forecast_requests", requests, "request_id", invalid_hour_keys
        ),
        "load_uploads": pa.Table.from_pylist(uploads, schema("load_uploads")),
    }


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
