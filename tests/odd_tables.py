"""Small tables of edge-case rows. All data is synthetic, and the CSV text is intentionally malformed."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.schema import ENTRY_SCHEMA, MESSAGE_SCHEMA, REQUIRED_FIELDS, TRIP_SCHEMA
from tests.support import (
    INF,
    NAN,
    VALID_ENTRY,
    VALID_TRIP,
    make_entry,
    make_message,
    make_trip,
)

LOG_ROWS = [
    make_entry(-5, department=None, state=None, city="Keshtval", date="2023-12-31"),
    *(make_entry(entry_id) for entry_id in (1, 2, 10**15)),
    make_entry(3, label=1),
    make_entry(4, label=None),
    make_entry(5, maintenance=0.0),
    make_entry(6, maintenance=-0.0),
    make_entry(7, km=NAN),
    make_entry(8, km=None),
    make_entry(9, km=INF, cost=-INF, vehicle="VH2"),
    # Rows with the same value in different columns must not count as duplicate claims.
    make_entry(10, vehicle="X", vehicle_type=None),
    make_entry(11, vehicle=None, vehicle_type="X"),
    *(
        make_entry(entry_id, label=None, **dict.fromkeys(VALID_ENTRY))
        for entry_id in (12, 13)
    ),
    # These distances sum to exactly zero only in decimal arithmetic.
    *(
        make_entry(entry_id, vehicle="VH3", km=km, date="2025-03-31")
        for entry_id, km in ((14, 0.1), (15, 0.2), (16, -0.3))
    ),
    *(
        make_entry(entry_id, vehicle="VH4", km=0.0, liters=0.0, mileage=0.0, cost=0.0)
        for entry_id in (17, 18)
    ),
    make_entry(19, vehicle="VH5", mileage=None, date="2024-02-29"),
    make_entry(
        20,
        vehicle="VH1 ",
        city="Port Ilvane, East",
        fuel="CNG",
        date="2025-01-01",
        price=200.0,
        label=1,
    ),
    make_entry(
        21,
        vehicle='#"vh1",\\',
        city="",
        state="",
        department="nan",
        route="",
        date="2024-06-30",
        mileage=4.0,
    ),
    make_entry(
        22,
        vehicle="",
        city="Ta\u0304lv",
        vehicle_type="Truck",
        liters=55.5,
        km=20.5,
        mileage=0.37,
        label=1,
    ),
    make_entry(
        23,
        vehicle="\uff21",
        city="T\u0101lv",
        vehicle_type="Truck",
        liters=30.0,
        cost=2700.01,
        mileage=5.0,
    ),
    make_entry(
        24,
        vehicle="\U0001f69a",
        city="T\u0101lv",
        vehicle_type="Truck",
        liters=30.0,
        cost=2700.01,
        mileage=5.0,
    ),
    make_entry(
        25, vehicle="VH2", liters=-10.0, cost=-900.0, date="2023-01-01", fuel="diesel"
    ),
    make_entry(
        26,
        vehicle="VH2",
        vehicle_type="Van",
        date="2025-12-17",
        fuel=None,
        route="Mixed",
        driver="DR2",
    ),
    make_entry(
        27,
        vehicle="VH6",
        date="2023-05-05",
        state="Kelmara",
        driver="DR2",
        maintenance=99999.99,
        km=333.3,
    ),
    make_entry(
        28,
        vehicle="VH6",
        date="2025-05-05",
        driver="DR3",
        department="note\r\n" * 500,
        mileage=24.0,
        price=84.0,
    ),
    make_entry(29, date=None, vehicle="VH7", cost=1234567.89),
]

FEED_ROWS = [
    make_message(9, "2026-01-02 10:00:00", 100, date="2026-01-01"),
    make_message(9, "2026-01-02 10:00:00", 100, date="2026-01-01"),
    make_message(
        2, "2026-01-09 00:00:00", 100, date="2026-01-02", cost=50.5, vehicle="VH9"
    ),
    make_message(3, "2026-01-09 23:59:59", 101, date="2026-01-02", cost=1.0),
    make_message(
        4, "2026-01-09 23:59:59", 101, date="2026-01-01", cost=NAN, fuel="Hydrogen"
    ),
    make_message(5, "2026-01-03 00:00:00", 19, vehicle="VH6", km=INF),
    make_message(6, "2026-01-03 00:00:00", 3, **dict.fromkeys(VALID_ENTRY)),
    make_message(1, "2026-01-03 00:00:00", 102, date="2026-01-03"),
    make_message(8, "2026-01-04 00:00:00", 102, date=None),
]

TRIP_ROWS = [
    make_trip(1),
    make_trip(1),
    make_trip(
        2, km=10.0, price=120.0, mileage=3.0, maintenance=10000.0, city="Keshtval"
    ),
    make_trip(3, km=9.99, price=NAN, mileage=INF, maintenance=-1.0),
    make_trip(4, **dict.fromkeys(VALID_TRIP)),
    make_trip(5, city="nan", fuel="DIESEL"),
    make_trip(5, city="nan", fuel="DIESEL"),
    make_trip(6, city="", route=""),
]

CSV_COLUMN_NAMES = [field.csv_name for field in REQUIRED_FIELDS]
HEADER = ",".join(CSV_COLUMN_NAMES)


def make_csv_line(*extra_fields: str, **overrides: str) -> str:
    return ",".join([*map(str, (VALID_ENTRY | overrides).values()), *extra_fields])


VALID_NUMBERS = (
    "+1.5",
    " 2 ",
    "1e3",
    "-.5",
    "5.",
    '"7"',
    "1E-2",
    "",
    "NA",
    '"N/A"',
    "NaN",
    "null",
)
INVALID_NUMBERS = (
    "inf",
    "1e999",
    "₹5",
    '"1,200"',
    "5 approx",
    " ",
    " NA",
    "nan",
    "1d",
    "0x10",
    "५",
    "1_0",
    "-",
    "1\t",
)
INVALID_DATES = (
    "2025-02-29",
    "2025-1-01",
    "01/02/2025",
    " 2025-01-01",
    "2025-01-01T00",
    "0000-01-01",
    "2025-13-01",
)
INVALID_QUOTING = ('"open', 'in"side', '"closed"late', ' "padded"', '"""')
VALID_TEXTS = (
    '"a, ""b"""',
    " padded ",
    '""',
    '""""',
    "#note",
    "back\\slash",
    '"' + 'x,""' * 20_000 + '"',
)

UPLOADS = {
    1: (
        f"{HEADER},Is_Fraud",
        [
            *(
                make_csv_line("1", cost=text)
                for text in VALID_NUMBERS + INVALID_NUMBERS
            ),
            *(make_csv_line("yes", date=text, km="x") for text in INVALID_DATES),
            *(
                make_csv_line("0", department=text)
                for text in INVALID_QUOTING + VALID_TEXTS
            ),
            *(
                make_csv_line(label)
                for label in ("2", "1.0", "true", " 1", '"1"', "NA")
            ),
            *(
                make_csv_line(),
                make_csv_line("0", "extra"),
                f"{HEADER},Is_Fraud",
                "",
                "   ",
                "\t",
                "," * 15,
            ),
        ],
    ),
    2: (
        "\ufeff" + ",".join(f'"{name}"' for name in CSV_COLUMN_NAMES),
        [make_csv_line(date="2024-02-29"), make_csv_line(km="-150")],
    ),
    3: (
        ",".join(reversed(CSV_COLUMN_NAMES)) + ",Date,Remarks,",
        [",".join(reversed(make_csv_line().split(","))) + ",?,,"],
    ),
    4: (HEADER.lower(), [make_csv_line(), " "]),
    5: (HEADER.replace("State,", "").replace("City", "City "), [make_csv_line()]),
    6: (f'{HEADER},"Remarks', [make_csv_line("")]),
    7: (None, []),
    8: (None, [HEADER, make_csv_line()]),
    9: (None, [HEADER, make_csv_line()]),
    10: ("", [HEADER, make_csv_line()]),
    11: (HEADER, []),
    12: (HEADER, [make_csv_line(date=""), make_csv_line(date="", vehicle="")]),
    13: (HEADER, [make_csv_line(date=""), make_csv_line(date="", vehicle="")]),
    14: (HEADER, [make_csv_line(date="", vehicle=""), make_csv_line(date="")]),
    -15: (HEADER, [make_csv_line(), make_csv_line()]),
}
UNKNOWN_UPLOAD_ID = 99

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path: Path, schema: str, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_edge_case_tables(data_dir: Path) -> str:
    lines_by_upload = {
        upload_id: lines for upload_id, (_, lines) in UPLOADS.items()
    } | {UNKNOWN_UPLOAD_ID: [HEADER, make_csv_line()]}
    # Line number gaps vary by upload, and higher upload IDs have earlier timestamps.
    lines = [
        (upload_id, 2 + index * abs(upload_id), text)
        for upload_id in lines_by_upload
        for index, text in enumerate(lines_by_upload[upload_id])
    ]
    uploads = [
        (upload_id, "a.csv", datetime.datetime(2026 - upload_id, 1, 1), header)
        for upload_id, (header, _) in UPLOADS.items()
    ]
    tables = {
        "fuel_log": (ENTRY_SCHEMA, LOG_ROWS[::-1]),
        "fuel_feed": (MESSAGE_SCHEMA, FEED_ROWS),
        "planned_trips": (TRIP_SCHEMA, TRIP_ROWS),
        "fuel_uploads": (
            "upload_id bigint, file_name string, uploaded_at timestamp_ntz, header_line string",
            uploads,
        ),
        "upload_lines": (
            "line_id bigint, upload_id bigint, line_no int, line_text string",
            [(line_id, *line) for line_id, line in enumerate(reversed(lines))],
        ),
        "city_states": (
            "city string, state_name string",
            [("Velmapur", "Orvashta"), ("Keshtval", "Ghelvar Coast")],
        ),
        "price_bands": (
            "fuel_type string, min_price_inr double, max_price_inr double",
            [("Diesel", 84.0, 97.5), ("CNG", 72.5, 86.0)],
        ),
        "mileage_bands": (
            "vehicle_type string, min_kmpl double, max_kmpl double",
            [("Car", 11.0, 24.0), ("Truck", 3.5, 10.5)],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)
