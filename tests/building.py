"""Builders of test input. Every device, position and request here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from odflow.sources.tables import create_small_df, with_date

DAY = dt.date(2021, 1, 15)
NEXT_DAY = dt.date(2021, 1, 16)

A = "0900200010010"
E = "0900200010025"
B = "090030001003A"
C = "1503300010044"
U = "0200400010059"
LISTED_ZONES = (A, E, B, C)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_POSITION_FIELDS = {"latitude": _DOUBLE, "longitude": _DOUBLE}
_PING_FIELDS = {
    **{
        "caid": _TEXT,
        "utc_timestamp": _LONG,
        "cve_ent": _INT,
        "cve_mun": _INT,
        "cvegeo": _TEXT,
    },
    **_POSITION_FIELDS,
    **{"horizontal_accuracy": _DOUBLE, "source_info": _TEXT},
    **{"year": _INT, "month": _INT, "day": _INT},
}
SCHEMAS = {
    "pings": _PING_FIELDS,
    "late_pings": {**_PING_FIELDS, "delivered_at": pa.timestamp("us", "UTC")},
    "zone_list": {"cvegeo": _TEXT, "area": _TEXT, "note": _TEXT},
    "window_requests": {
        **{"request_id": _LONG, "run_date": _TEXT, "time_window": _TEXT, "area": _TEXT},
        **{"dwell": _INT, "suffix": _TEXT},
    },
    "census_zones": {
        **{"cvegeo": _TEXT, "population": _LONG, "land_use": _TEXT, **_POSITION_FIELDS},
        "boundary": pa.list_(pa.struct({"lon": _DOUBLE, "lat": _DOUBLE})),
    },
    "municipalities": {
        **{
            "cve_mun_full": _TEXT,
            "nom_mun": _TEXT,
            "nom_ent": _TEXT,
            "population": _LONG,
        },
        **_POSITION_FIELDS,
    },
}


def to_epoch(time_of_day: str | int, day: dt.date = DAY) -> int:
    """Convert a UTC time string, or seconds since midnight, on `day` to epoch seconds."""
    if isinstance(time_of_day, int):
        return to_epoch("00:00", day) + time_of_day
    return int(dt.datetime.fromisoformat(f"{day}T{time_of_day}+00:00").timestamp())


def ping(
    caid: str | None,
    zone: str | None,
    time_of_day: str | int,
    day: dt.date = DAY,
    **overrides,
) -> dict:
    """Build a ping in the `day` partition, with state and municipality codes taken from `zone`."""
    geo_codes = (
        {"cve_ent": int(zone[:2]), "cve_mun": int(zone[2:5]), "cvegeo": zone}
        if zone
        else {}
    )
    partition = {"year": day.year, "month": day.month, "day": day.day}
    return {
        "caid": caid,
        "utc_timestamp": to_epoch(time_of_day, day),
        **geo_codes,
        **partition,
        **overrides,
    }


def with_delivered_at(row: dict, day_of_month: int) -> dict:
    return {
        **row,
        "delivered_at": dt.datetime(2021, 2, day_of_month, tzinfo=dt.timezone.utc),
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_pings_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_date(make_df(spark, "pings", rows))


def make_zones_df(spark: SparkSession, zones=LISTED_ZONES) -> DataFrame:
    return create_small_df(spark, [(zone,) for zone in zones], "cvegeo string")


def write_tables(output_dir: Path, **rows: list) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_archive(root: Path, rows: list[dict]) -> str:
    """Write pings to year/month/day partitions without using the code under test."""
    for day in {dt.date(row["year"], row["month"], row["day"]) for row in rows}:
        partition_dir = root / day.strftime("year=%Y/month=%m/day=%d")
        partition_dir.mkdir(parents=True, exist_ok=True)
        day_rows = [
            row for row in rows if (row["month"], row["day"]) == (day.month, day.day)
        ]
        table = make_arrow_table("pings", day_rows).drop_columns(
            ["year", "month", "day"]
        )
        pq.write_table(table, partition_dir / "pings.parquet")
    return str(root)


# Each device exercises one network construction rule.
GOLDEN_TRAJECTORIES = {
    "back and forth": [(A, "07:00"), (B, "07:10"), (A, "08:00"), (B, "09:00")],
    "gaps of 300 and 301 seconds": [(A, "07:00"), (B, "07:05"), (C, "07:10:01")],
    "arrives in the next band": [(A, "09:50"), (C, "10:30")],
    "passes an unlisted zone": [(A, "11:00"), (U, "11:04"), (B, "11:08")],
    "unlocated on the way": [(A, "15:00"), (None, "15:30"), (B, "16:00")],
    "leaves at midnight": [(A, "00:00"), (B, "01:00")],
    "leaves on a band's edge": [(B, "06:00"), (C, "06:30")],
    "seen once": [(U, "18:00")],
    "within one municipality": [(A, "18:00"), (E, "19:00")],
    "out late": [(C, "23:59:59")],
    None: [(A, "22:00"), (B, "22:30")],
}
GOLDEN_ROWS = [
    *(
        ping(caid, *point)
        for caid, trajectory in GOLDEN_TRAJECTORIES.items()
        for point in trajectory
    ),
    ping("out late", A, "00:10", NEXT_DAY),
]


def make_golden_pings_df(spark: SparkSession) -> DataFrame:
    return make_pings_df(spark, GOLDEN_ROWS)


def generate_dirty_tables(seed: int = 7) -> dict[str, list]:
    """Generate dirty rows for every table, skewed so one device ID has over a third of the pings."""
    rng = random.Random(seed)
    mun_codes = ["02004", "09002", "09003", "15033", "15034", "32999"]
    zones = [
        f"{mun_code}0001{suffix}"
        for mun_code in mun_codes
        for suffix in ("0010", "002A", "")
    ]
    centres = {
        zone: (10 + i // 3 * 0.07, -0.05 + i % 3 * 0.04) for i, zone in enumerate(zones)
    }
    days = [
        dt.date(2020, 12, 30) + dt.timedelta(n) for n in (0, 1, 2, 3, 5, 7, 8, 9, 19)
    ]
    boundary_times = [
        0,
        1,
        21600,
        21601,
        36000,
        36001,
        50400,
        61200,
        75600,
        75601,
        82800,
        86399,
        86400,
        -1,
    ]

    def generate_ping(
        caid: str | None, day: dt.date, candidate_zones: list[str]
    ) -> dict:
        candidate_times = [
            rng.choice(boundary_times),
            300 * rng.randrange(288),
            rng.randrange(21500, 22400),
        ]
        time_of_day = rng.choices([*candidate_times, -1_700_000_000], [15, 55, 29, 1])[
            0
        ]
        zone = rng.choice(candidate_zones)
        jittered = [degrees + rng.uniform(-0.03, 0.03) for degrees in centres[zone]]
        position = rng.choices(
            [jittered, (0, 0), (95, 1), (float("nan"), 1)], [94, 2, 2, 2]
        )[0]
        row = ping(
            caid,
            zone,
            time_of_day,
            day,
            **dict(zip(_POSITION_FIELDS, position)),
            source_info="kit",
        )
        row["cvegeo"] = rng.choices([zone, rng.choice(zones), ""], [95, 4, 1])[0]
        nullable_columns = ("cve_ent", "cve_mun", "cvegeo", "latitude")
        return {
            **row,
            **{name: None for name in nullable_columns if rng.random() < 0.05},
        }

    pings = [generate_ping("shared", day, zones) for day in days for _ in range(70)]
    for caid in [None, *(f"device {n}" for n in range(24))]:
        device_zones = rng.sample(zones[:9], 2) + [rng.choice(zones)]
        for day in rng.sample(days, rng.randint(1, len(days))):
            pings += [
                generate_ping(caid, day, device_zones)
                for _ in range(rng.randint(1, 14))
            ]
    pings += [generate_ping(None, dt.date(2021, 1, 5), zones) for _ in range(12)]
    pings += rng.sample(pings, 60) + [ping("shared", zones[4], "08:00", days[2])] * 150
    rng.shuffle(pings)

    late_days = [days[1], dt.date(2021, 1, 3)]
    redelivered = rng.sample([row for row in pings if row["day"] in (1, 31)], 25)
    relocated = [
        {**row, "cvegeo": rng.choice([None, *zones]), "cve_mun": 3}
        for row in redelivered * 2
    ]
    new_pings = [
        generate_ping(c, day, zones)
        for c in (None, "device 1", "new") * 4
        for day in late_days
    ]

    def make_ring(lat: float, lon: float, clockwise: bool) -> list[dict]:
        concave_offsets = [
            (-0.025, -0.03),
            (0.025, -0.03),
            (0.025, 0.03),
            (0, 0),
            (-0.025, 0.03),
        ]
        points = [
            {"lon": lon + x, "lat": lat + y}
            for x, y in [*concave_offsets, concave_offsets[0]]
        ]
        return points[::-1] if clockwise else points

    run_dates = [
        *map(str, days[:4] * 4),
        "2021-01-05",
        "2021-02-30",
        "2021-1-1",
        "2021-01-01\n",
        None,
    ]
    windows = ["00:00-23:59", "06:00-10:00", "06:03-06:10"] * 4
    windows += ["06:00-06:00", "10:00-06:00", "6:00-10:00", "18:00-24:00", "", None]
    return {
        "pings": pings,
        "late_pings": [
            with_delivered_at(row, rng.randint(1, 2))
            for row in redelivered + relocated + new_pings
        ],
        "zone_list": [
            *(
                (zone, "valle", 'a "quoted",\nbroken note\\')
                for zone in zones[:10] + zones[:2]
            ),
            *((zone, "cañadas", "\r\n") for zone in zones[6:14]),
            (zones[15], None, None),
            *(
                (key, "valle", None)
                for key in (f" {zones[16]}", zones[16].lower(), "9.002E+11")
            ),
            *((key, "blank", None) for key in ("", None)),
        ],
        "window_requests": [
            (
                request_id,
                rng.choice(run_dates),
                rng.choice(windows),
                rng.choice(["valle", "cañadas"] * 4 + ["blank", "Valle", None]),
                rng.choice([300, 300, 0, -1, 3600, None]),
                rng.choice(
                    [None, "", " \t", " hora-pico ", "corte_07:30", "Revisión", "../up"]
                ),
            )
            for request_id in range(90)
        ],
        "census_zones": [
            (
                zone,
                10,
                [None, "residential", "leisure"][i % 3],
                *centre,
                make_ring(*centre, clockwise=i % 2),
            )
            for i, (zone, centre) in enumerate(list(centres.items())[:-2])
        ],
        "municipalities": [
            (mun_code, "Peñón", "Estado", population, 10 + i * 0.07, 0.01 * i * i)
            for i, (mun_code, population) in enumerate(
                [
                    *zip(mun_codes, (5000, 800, 120, None, 0)),
                    ("31001", 40),
                    ("31002", 7000),
                ]
            )
        ],
    }
