"""Small input tables made up for the tests, including their deliberately corrupted JSON.

Values are drawn from short lists of boundary cases, so that ties, nulls, NaN, repeated rows, a
dominant zone and customer, midnight, the skipped summer-time hour and dates before 1970 all meet.
"""

import copy
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hailstone import schemas

ONE_MICROSECOND = timedelta(microseconds=1)
SPECIAL_FLOATS = [None, math.nan, math.inf, -0.0]
DESCRIPTIONS = ["voilé", "voilé", "Voilé ", "pluie", "Pluie", " ", "", "x" * 300, None]
SUN_TIMES = [
    *(
        "00:00:00",
        "02:30:00",
        "07:00:00",
        "07:00:00",
        "11:00:01",
        "23:59:59",
        "04:59:59",
    ),
    *(
        "9:05:00",
        "24:00:00",
        "11:42",
        "07:00:60",
        "07:00:00\n",
        " 07:00:00",
        "xx",
        "",
        None,
    ),
]
DAYS = [datetime(2023, 3, day) for day in (11, 12, 12, 13, 14, 19)] + [
    datetime(2023, 1, 31)
]
OUTLIER_DAYS = [datetime(1969, 12, 31), datetime(2032, 2, 29)]

ARROW_SCHEMAS = {
    "taxi_trips": to_arrow_schema(schemas.TRIPS_SCHEMA),
    "trip_corrections": to_arrow_schema(schemas.CORRECTIONS_SCHEMA),
    "customer_data": to_arrow_schema(schemas.BILLS_SCHEMA),
    "weather_responses": to_arrow_schema(schemas.WEATHER_RESPONSES_SCHEMA),
    "weather_files": to_arrow_schema(schemas.WEATHER_FILES_SCHEMA),
    "dim_weather": to_arrow_schema(schemas.WEATHER_TABLE_SCHEMA),
    "weather_history": to_arrow_schema(schemas.WEATHER_TABLE_SCHEMA),
    "weather_legacy_files": pa.schema(
        {"file_path": pa.string(), "content": pa.string()}
    ),
    "zones": pa.schema(
        {"zone_id": pa.int64(), "zone_name": pa.string(), "borough": pa.string()}
    ),
    "trip_archive": pa.schema(
        {
            schemas.PICKUP: pa.timestamp("us"),
            schemas.DROPOFF: pa.timestamp("us"),
            "passenger_count": pa.float64(),
            "trip_distance": pa.float64(),
            "pulocationid": pa.int64(),
            "dolocationid": pa.int64(),
            "payment_type": pa.int32(),
            "fare_amount": pa.float64(),
            "tip_amount": pa.float64(),
            "total_amount": pa.float64(),
        }
    ),
}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `data_dir` as Parquet; any omitted from `tables` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(
    data_dir: Path, name: str, rows: list[dict], subdir: str = ""
) -> None:
    """Add a Parquet file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet" / subdir
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[name]), file_path)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomRowGenerator(seed)
    trips = [rng.trip(trip_id) for trip_id in range(-5, 900)]
    trips += [
        rng.look_alike(rng.choice(trips[:12]), trip_id) for trip_id in range(900, 990)
    ]
    zone_names = ["Quay", "Quay", "quay", "Quay ", None, "", 'Côte, "Haute"']
    return {
        "taxi_trips": rng.with_copies(trips) + [trips[20]] * 300,
        "trip_corrections": rng.with_copies([rng.correction(i) for i in range(200)]),
        "trip_archive": rng.with_copies([rng.archived_trip() for _ in range(100)]),
        "customer_data": rng.with_copies(
            [rng.bill(rng.choice(trips)) for _ in range(900)]
        ),
        "zones": [
            {
                "zone_id": zone_id,
                "zone_name": name,
                "borough": rng.choice(["North", "South", None]),
            }
            for zone_id, name in enumerate(zone_names)
        ],
        "weather_responses": [rng.response(i) for i in range(400)],
        "weather_files": [rng.landed_file(i) for i in range(100)] + rng.resent_files(),
        "weather_legacy_files": [rng.legacy_file(i) for i in range(100)],
        "dim_weather": [rng.reading(i) for i in range(40)],
        "weather_history": [*map(rng.reading, range(-3, 300)), *rng.stored_again()],
    }


class _RandomRowGenerator(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.08
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        hour = timedelta(hours=self.choice([0, 1, 2, 2, 3, 6, 7, 18, 23]))
        offset = (
            self.choice([0, 0, 1, 900_000, 1_800_000_000, 3_599_999_999])
            * ONE_MICROSECOND
        )
        return self.mostly(DAYS, OUTLIER_DAYS) + hour + offset

    def meter(self) -> dict:
        pickup = self.time()
        seconds = self.mostly(
            [59, 60, 600.5, 1800, 3600, 10_800], [0, -0.5, 10_801, 345_600], 0.2
        )
        return {
            "vendor_code": self.choice([1, None]),
            schemas.PICKUP: self.mostly([pickup], [None]),
            schemas.DROPOFF: self.mostly([pickup + timedelta(seconds=seconds)], [None]),
            "passenger_count": self.choice([0, 1, 4, None]),
            "trip_distance": self.mostly(
                [0.7, 2.0, 2.01, 5.0, 200.0], [-1, 201, *SPECIAL_FLOATS], 0.2
            ),
            "rate_code": self.mostly([1, 1, 2], [99, None]),
            "store_and_fwd_flag": self.choice(["N", "Y ", "", None]),
            "pickup_location_id": self.mostly([1, 1, 1, 0, 2, 3, 4, 5], [None, 99]),
            "dropoff_location_id": self.mostly([1, 2, 2, 3, 6], [None, -7]),
            "payment_type": self.choice([1, 1, 1, 2, 3, 4, 0, 2**32 + 1, None]),
            "fare_amount": self.mostly(
                [10.0, 10.0, 10.125, 11.0], [0, 0.01, -10.0, 500.0, None], 0.2
            ),
            "extra": self.mostly([0.0, 0.5], SPECIAL_FLOATS),
            "tip_amount": self.mostly([0.0, 1.5, 2.0, 3.0], [-1.0, 90.0, None]),
            "tolls_amount": None,
            "total_amount": self.mostly([12.0, 24.0, 30.125], [-30.125, None]),
        }

    def trip(self, trip_id: int) -> dict:
        file_name = self.choice(
            ["a.parquet"] * 4 + ["A.parquet", "007", "", "été/x=1 %"]
        )
        trip = {
            "trip_id": trip_id,
            "received_at": self.time(),
            "source_file": file_name,
        }
        trip |= self.meter()
        if trip_id % 150 == 149:
            amount_column = self.choice(["fare_amount", "tip_amount", "total_amount"])
            trip[amount_column] = self.choice([math.nan, math.inf])
        return trip

    def look_alike(self, trip: dict, trip_id: int) -> dict:
        fare = (trip["fare_amount"] or 0) * self.choice([1, -1, -1, -0.5])
        return {**trip, "trip_id": trip_id, "fare_amount": fare}

    def correction(self, correction_id: int) -> dict:
        change_kind = self.choice(["upsert", "upsert", "delete", "DELETE"])
        return {
            "correction_id": correction_id,
            "trip_id": self.choice([20, self.randrange(60), self.randrange(980, 1010)]),
            "issued_at": self.choice(DAYS),
            "change_kind": change_kind,
            **({} if change_kind == "delete" else self.meter()),
        }

    def archived_trip(self) -> dict:
        meter = self.meter()
        zone_ids = meter["pickup_location_id"], meter["dropoff_location_id"]
        payment_type = self.choice([1, 2, 6, None])
        return {
            **meter,
            "pulocationid": zone_ids[0],
            "dolocationid": zone_ids[1],
            "payment_type": payment_type,
        }

    def bill(self, trip: dict) -> dict:
        delay = (
            self.choice([-1, 0, 300_000_000, 3_600_000_000, 3_600_000_001])
            * ONE_MICROSECOND
        )
        return {
            "trip_id": self.mostly([trip["trip_id"]], [20, 5000]),
            "customer_id": self.mostly(
                [7, self.randrange(12), self.randrange(400)], [None]
            ),
            "passenger_count": self.choice([1, 3, None]),
            "total_spent": self.mostly(
                [12.0, 24.0, 30.125, 30.125, -30.125], SPECIAL_FLOATS, 0.02
            ),
            "billed_at": self.mostly(
                [(trip[schemas.DROPOFF] or self.time()) + delay], [None]
            ),
        }

    def weather(self, edge_cases: list) -> dict:
        record = {
            name: self.mostly([0.0, 0.0, 0.4, 7.125, -2.665, 280], edge_cases)
            for name in schemas.WEATHER_RECORD_SCHEMA.names
        }
        record["description_temps"] = self.choice(DESCRIPTIONS)
        return record | {
            name: self.choice(SUN_TIMES) for name in (schemas.SUNRISE, schemas.SUNSET)
        }

    def reading(self, index: int) -> dict:
        return {
            "id": index * 3,
            **self.weather(SPECIAL_FLOATS),
            "date_insertion": self.time(),
        }

    def stored_again(self) -> list[dict]:
        reading = self.reading(0)
        duplicates = [
            {**reading, "id": 1000 + i, "date_insertion": self.time()}
            for i in range(12)
        ]
        return [*duplicates, {"id": 2000, "date_insertion": self.time()}]

    def json_record(self) -> dict:
        record = self.weather([None, "n/a", True, [1], {"value": 1}, ""])
        return {name: value for name, value in record.items() if self.random() > 0.05}

    def damaged(self, text: str) -> str:
        truncated = text[: self.randrange(len(text))]
        malformed = [
            truncated,
            text + "x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
            "null",
            "{}",
        ]
        return self.mostly(
            [text, f" {text}\t"], [*malformed, "", " \t", "<html>", '"text"'], 0.25
        )

    def landed_file(self, index: int) -> dict:
        lines = [
            self.damaged(
                json.dumps(self.json_record() | {"Temperature": 1}, ensure_ascii=False)
            )
            for _ in range(self.choice([0, 1, 1, 6]))
        ]
        line_ending = self.choice(["\n", "\r\n"])
        content = line_ending.join(lines + lines[:1]) + self.choice(["", line_ending])
        return {
            "file_path": f"c/{index}.json",
            "landed_at": self.time(),
            "content": content,
        }

    def resent_files(self) -> list[dict]:
        text = json.dumps(self.json_record())
        return [
            {"file_path": f"r/{i}", "landed_at": self.time(), "content": text}
            for i in range(9)
        ]

    def legacy_file(self, index: int) -> dict:
        format_key = self.choice(
            [str.title, str.upper, lambda name: f"{name.title()})"]
        )
        record = {format_key(name): value for name, value in self.json_record().items()}
        record |= self.choice(
            [{}, {"tempe)rature": 3}, {"temperaturE": "n/a"}, {"other": {"a": 1}}]
        )
        text = json.dumps(record, indent=2).replace("\n", self.choice(["\n", "\r\n"]))
        timestamp = self.choice(
            ["20230312_023000", "20221231_235959", "20220230_100000", "2022_1"]
        )
        return {
            "file_path": f"{index}/weather_data_{timestamp}.json",
            "content": self.damaged(text),
        }

    def response(self, fetch_id: int) -> dict:
        payload = {
            "weather": [
                {"description": self.choice(DESCRIPTIONS)},
                *self.choice([[], [3, {}]]),
            ],
            "main": {
                "temp": 2.675,
                "feels_like": -2.665,
                "humidity": 50,
                "pressure": 1e3,
            },
            "wind": {"speed": 1.5, "deg": 90, "gust": 4},
            "clouds": {"all": 0},
            "rain": self.choice([{"1h": 0.3}, {"3h": 1}]),
            "sys": {
                "sunrise": self.choice([1678604400, 1678586400, -1]),
                "sunset": 1678665599,
            },
            "dt": 1678600800 + 1800 * self.randrange(30),
            **self.choice(
                [
                    {},
                    {'n:1,"a\\': [[-1.5e-7, "x\\"], {"b.c": None}]},
                    {"Main": '{"a":1}'},
                ]
            ),
        }
        for _ in range(self.choice([0, 0, 1, 2])):
            parent = self.choice(
                [payload, *(v for v in payload.values() if isinstance(v, dict))]
            )
            key = self.choice(list(parent) or ["other"])
            parent[key] = copy.copy(self.choice([None, "n/a", "12", 7.5, True, [], {}]))
        text = json.dumps(payload, indent=self.choice([None, 1]))
        return {
            "fetch_id": fetch_id,
            "fetched_at": self.time(),
            "status_code": self.mostly([200], [203, 500, None]),
            "body": self.mostly([self.damaged(text)], [None, "\r\n"]),
        }
