"""A small test snapshot covering nulls, duplicates, ties and malformed text. All rows are synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from listing_lake.sources.snapshot import SCHEMAS, table_path
from tests import payloads, plain
from tests.frames import make_arrow_table, utc

_IDS = [None, 1, 1, 1, 2, 3, 5, 10, -4, 2**63 - 1]
_BRANDS = [
    None,
    "",
    " ",
    "None",
    "Acme",
    "Acme",
    "acme ",
    "Kéllo",
    "Kéllo",
    "😀",
    "～",
]
_SYSTEMS = [None, "", "Linux", "linux ", "Other", "Other"]
_PRICES = [
    None,
    "",
    "n/a",
    "NaN",
    "0",
    "-1",
    "250",
    "250.0",
    " 499.5 ",
    "5e2",
    "750",
    "1000.25",
    "99900",
]
_TEXTS = (
    payloads.SQL_COMPATIBLE_OBJECTS + payloads.NON_OBJECT_JSON + payloads.INVALID_JSON
)


def write_snapshot(snapshot_dir: Path, tables: dict[str, list]) -> str:
    """Write the given rows as a snapshot. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema),
            table_path(str(snapshot_dir), table),
        )
    return str(snapshot_dir)


def table_rows(snapshot_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(snapshot_dir, table)).to_pylist()


def read_listing_rows(snapshot_dir: str) -> list[dict]:
    return [
        row | {"price": plain.price(row["price_euros"])}
        for row in table_rows(snapshot_dir, "laptops_json")
    ]


def run_duckdb_query(snapshot_dir: str, query: str):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(snapshot_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)

    def random_timestamp():
        seconds = rng.choice([0, 0.5, 60, 60.000001, 120.5, 181, 3600, 86399.999999])
        return utc("2024-02-02") + timedelta(days=rng.randrange(3), seconds=seconds)

    def random_listing() -> dict:
        fields = {
            "laptop_ID": rng.choice(_IDS),
            "Company": rng.choice([*_BRANDS, "Only new"]),
            "OpSys": rng.choice(_SYSTEMS),
            "Price_euros": rng.choice([*_PRICES, 250, 250.0, 0.5]),
            "processed_at": rng.choice(
                [
                    random_timestamp().isoformat(),
                    "2024-01-31T00:00:00+00:00",
                    "2024-02-02",
                    5,
                ]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def random_history_row() -> dict:
        day = rng.choice(
            [
                date(2023, 11, 1),
                date(2023, 12, 31),
                *(date(2024, 1, n) for n in (24, 25, 30, 31)),
            ]
        )
        return {
            "laptop_id": rng.choice([*_IDS[:-2], 77]),
            "company": rng.choice(_BRANDS),
            "product": rng.choice([None, " ", *(f"P{n}" for n in range(2000))]),
            "typename": rng.choice([None, "Slim"]),
            "inches": rng.choice([None, 14.0, float("nan"), float("inf"), 0.0]),
            "ram": rng.choice([None, "8GB", "8192 mb", "lots", "0"]),
            "opsys": rng.choice(_SYSTEMS),
            "price_euros": rng.choice(_PRICES),
            "extra": rng.choice([None, {}, {"tags": []}, {"tags": ["a", None]}]),
            "processed_at": f"{day}T00:0{rng.randrange(3)}:00{rng.choice(['', '.500000'])}+00:00",
            "processing_date": day,
        }

    history = [random_history_row() for _ in range(300)]
    history += [
        row | {"processed_at": "2024-01-31T09:00:00+00:00"} for row in history[:20]
    ] + history[:10]
    history += [
        random_history_row() | {"company": name, "price_euros": price}
        for name, price in [("No", None), ("Zero", "0")]
    ]

    texts = _TEXTS + [json.dumps(random_listing()) for _ in range(150)]
    encoded_payloads = [*map(plain.b64, texts), None, "e", "e30", "e3!0=", "//4="]
    records = [
        (str(i * 7), rng.choice(["None", "Acme", "5"]), random_timestamp(), payload)
        for i, payload in enumerate(encoded_payloads)
    ]
    event_records = [
        {"record_id": None, "data_b64": payload} for payload in encoded_payloads
    ] + [None] * 9
    lines = [text.replace("\n", " ") for text in texts + texts[:5]]
    json_arrays = [f"[{text}]" for text in _TEXTS] + [
        json.dumps([random_listing(), None, random_listing()]) for _ in range(20)
    ]
    imported_lines = [
        text.replace("\n", " ") for text in payloads.CASE_MISMATCHED_OBJECTS + texts
    ]
    imported_lines += [
        json.dumps(
            random_listing()
            | {name.lower(): value for name, value in random_listing().items()}
        )
        for _ in range(40)
    ]
    return {
        "imported_lines": [
            (n % 4, n, date(2024, 2, 1 + n % 2), line)
            for n, line in enumerate(imported_lines)
        ],
        "surge_records": [(int(record_id), *rest) for record_id, *rest in records],
        "laptops_json": history,
        "stream_records": records + rng.sample(records, 30),
        "transform_events": [
            (str(size), random_timestamp(), rng.sample(event_records, size))
            for size in range(0, 40, 3)
        ],
        "error_records": [
            (str(rng.randrange(60)), rng.choice("aA"), random_timestamp(), payload)
            for payload in encoded_payloads + encoded_payloads
        ],
        "raw_lines": [
            (
                f"file-{line_number % 9}",
                line_number,
                rng.choice([date(2024, 1, 31), date(2024, 2, 2)]),
                line,
            )
            for line_number, line in enumerate(lines, start=1)
        ]
        + [("all-broken", 1, date(2024, 2, 5), "{")],
        "listing_files": [
            (-i, "shop.json", random_timestamp(), text)
            for i, text in enumerate(json_arrays + json_arrays[:9] + _TEXTS)
        ],
    }
