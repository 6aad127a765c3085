"""A small synthetic test dataset. All names, addresses and malformed strings are fictitious.

Values are sampled from short lists to produce duplicate keys, tied versions and timestamps that fall exactly on the
boundaries used by the jobs.
"""

import json
import random
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions.times import utc
from tillhouse.model import ENTITIES, MARKETING_SPEND, SUPPLIER_PRICES
from tillhouse.sources.audit import AUDIT_COLUMNS, STATUSES
from tillhouse.sources.broker import MESSAGE_COLUMNS
from tillhouse.sources.control import CONTROL_COLUMNS, INITIAL_WATERMARK
from tillhouse.streaming.events import EVENT_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

_WATERMARK = utc(2026, 6, 1, 2)
_TIMES = [
    None,
    utc(1969, 12, 31, 23),
    utc(2026, 3, 31, 23, 59),
    utc(2026, 6, 16, 2),
    utc(2026, 7, 1, 2, 30),
] + [
    _WATERMARK + timedelta(minutes=minutes)
    for minutes in (-4000, -90, -20, 0, 10, 20, 30, 70, 30000)
]
_DAYS = [
    None,
    date(1900, 1, 1),
    date(2023, 12, 31),
    date(2026, 12, 31),
    date(2027, 1, 1),
    date(9999, 12, 31),
] + [
    date(2024, 1, 1) + timedelta(days)
    for days in (0, 5, 30, 31, 59, 120, 365, 366, 700, 731, 883, 884, 911)
]
_PRICES = [
    None,
    *map(
        Decimal,
        ("-1.00", "0.00", "0.01", "0.03", "10.00", "19.99", "333.33", "99999999.99"),
    ),
]
_NAMES = [
    None,
    "",
    "  ",
    " Ana ",
    "ana",
    "Émile\t",
    "ゼル",
    "😀",
    "￮",
    'a, "b"',
    "two\nlines",
    "a\r\nb",
    "#\\",
]
_MONEY_CELLS = [
    None,
    "",
    " ",
    "4",
    " 4.005 ",
    "-4.005",
    "+7.5",
    ".5",
    "5.",
    "1e3",
    "1,234.50",
    "4\t",
    "12.30",
    "0",
]
_MONEY_CELLS += ["999999999999.995", "9999999999999999.99", "99999999999999999"]
_DATE_CELLS = [
    "",
    "2025-02-30",
    "31.01.2025",
    "2025-1-5",
    "2024-01-31 x",
    *(f" {day}" for day in _DAYS[1:]),
]

_VALUES_BY_COLUMN = {
    "customer_id": [None, -3, *range(1, 25)],
    "product_id": [None, *range(1, 16)],
    "order_id": [None, -7, 2**62, *range(1, 70)],
    "order_item_id": [None, -(2**40), 2**63 - 1, *range(2**33, 2**33 + 300)],
    "payment_id": [None, *range(1, 60)],
    "quantity": [None, -1, 0, 1, 1, 1, 2, 2, 3, 7, 9000, 10**12],
    "customer_name": _NAMES,
    "product_name": _NAMES,
    "supplier_name": _NAMES,
    "campaign": _NAMES,
    "channel": [None, "", " ", "Search", "search", " Search "],
    "email": [
        None,
        "",
        " ",
        *(f" P{n}@Example.org" for n in range(60)),
        *(f"p{n}@example.org" for n in range(400)),
    ],
    "city": [
        None,
        "",
        " ",
        " new ORLA-on-sea",
        "NEW  orla",
        "écija",
        "ÉCIJA ",
        "\tporto",
        "o'neill bay",
    ],
    "category": [None, "", "Toys", "toys", " Toys ", "Books", "Books"],
    "status": [
        None,
        "",
        " CANCELLED ",
        "Cancelled",
        "Placed",
        "shipped",
        "Delivered",
        "Returned",
        "on hold",
    ],
    "method": [None, "", " ", " UPI ", "upi", "COD", "Wallet"],
    "ingest_date": [
        date(2026, 5, 1),
        date(2026, 5, 31),
        date(2026, 6, 1),
        date(2026, 6, 15),
        date(2026, 7, 1),
    ],
    "clicks": [
        None,
        "",
        "0",
        " 12 ",
        "-12",
        "+3",
        "1.0",
        "1.2k",
        "2147483647",
        "4300000000",
    ],
    **dict.fromkeys(("updated_at", "created_at", "paid_at"), _TIMES),
    **dict.fromkeys(("signup_date", "order_date"), _DAYS),
    **dict.fromkeys(("unit_price", "item_price", "order_amount", "amount"), _PRICES),
    **dict.fromkeys(("spend_amount", "supplier_cost"), _MONEY_CELLS),
    **dict.fromkeys(("spend_date", "effective_date"), _DATE_CELLS),
}
_ROW_COUNTS = {
    "customers": 90,
    "products": 40,
    "orders": 320,
    "order_items": 700,
    "payments": 200,
}


def _generate_rows(rng: random.Random, columns, count: int) -> list[dict]:
    rows = [
        {name: rng.choice(_VALUES_BY_COLUMN.get(name, [None])) for name in columns}
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def _inject_rescued_data(
    rng: random.Random, rows: list[dict], integer_columns: list[str]
) -> list[dict]:
    for row in rng.sample(rows, len(rows) // 4):
        column = rng.choice(integer_columns)
        value = rng.choice(_VALUES_BY_COLUMN[column][1:])
        variants = [
            value,
            value,
            f"{value:+}",
            f" {value}",
            1.5,
            None,
            "n/a",
            2**63,
            [value],
        ]
        payload = json.dumps({column: rng.choice(variants)})
        row["_rescued_data"] = rng.choice(
            [
                payload,
                payload,
                payload,
                payload[:-1],
                payload + "x",
                payload.upper(),
                f'{{"a": {payload}}}',
            ]
        )
        row[column] = rng.choice([None, row[column]])
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate events on a five-minute grid around the stream restart, the archive end and the epoch (unset clocks)."""
    messages = [
        (utc(2026, 6, 29, 11), payload)
        for payload in (None, "", "ping", "{}", "[1]", '{"event_id": "cut', "{} x")
    ]
    time_ranges = [(utc(2026, 6, 29, 10), 240)] * 380 + [
        (utc(2026, 6, 30, 22), 100)
    ] * 20
    for i, (start, minutes) in enumerate(
        time_ranges + [(utc(1969, 12, 31, 23, 45), 25)] * 60
    ):
        event_time = start + timedelta(
            minutes=rng.randrange(0, minutes, 5),
            milliseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        event = {
            "event_id": rng.choice(["e", "E", " e"]) + str(i),
            "event_type": rng.choice(
                [*EVENT_TYPES, *EVENT_TYPES[:2] * 4, "PAYMENT_RECEIVED", None]
            ),
            "event_ts": rng.choice(
                [
                    None,
                    "soon",
                    *[event_time.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"] * 18,
                ]
            ),
            "order_id": rng.choice([None, "7", *range(2**35, 2**35 + 20)]),
            "customer_id": rng.choice([*_VALUES_BY_COLUMN["customer_id"], 2**63]),
            "city": rng.choice(_NAMES[:7]),
            "product_id": rng.choice([*_VALUES_BY_COLUMN["product_id"], 99]),
            "quantity": rng.choice([None, 1, 2, "two", 1.5, 2**31]),
            "order_amount": rng.choice([None, "free", -5, 0, 10, 19.99, 250.5]),
            "payment_method": rng.choice([None, "UPI"]),
            "gift_note": {"nested": [1, 2]},
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            messages.append(
                (
                    event_time
                    + timedelta(minutes=rng.choice([-3, 0, 0, 1, 10, 25, 70])),
                    json.dumps(event),
                )
            )
    return [
        {
            "msg_key": rng.choice([None, b"", b"7"]),
            "msg_value": None if payload is None else payload.encode(),
            "topic": rng.choice(["orders", "replays"]),
            "msg_partition": rng.randrange(2),
            "msg_offset": offset,
            "msg_timestamp": arrival_time,
        }
        for offset, (arrival_time, payload) in enumerate(messages)
    ]


def _generate_audit_records(rng: random.Random) -> list[dict]:
    return [
        {
            "audit_id": 3 * i,
            "run_id": f"run-{rng.randrange(8)}",
            "job_name": rng.choice(["copy", "Copy"]),
            "table_name": rng.choice([None, "orders"]),
            "run_start_at": _WATERMARK + timedelta(milliseconds=rng.randrange(4000)),
            "run_end_at": rng.choice(
                [None, _WATERMARK + timedelta(milliseconds=rng.randrange(-4000, 4000))]
            ),
            "row_count": rng.choice([None, 0, 5]),
            "status": rng.choice(STATUSES),
        }
        for i in range(60)
    ]


def _make_control_rows() -> list[dict]:
    entries = [
        ("customers", "shop", "full", None, INITIAL_WATERMARK),
        ("products", "shop", "full", None, INITIAL_WATERMARK),
        ("orders", "shop", "incremental", "updated_at", _WATERMARK),
        ("order_items", "shop", "incremental", "created_at", _WATERMARK),
        (
            "payments",
            "shop",
            "incremental",
            "updated_at",
            _WATERMARK - timedelta(minutes=20),
        ),
    ]
    return [dict(zip(CONTROL_COLUMNS, entry)) for entry in entries]


def write_table(path: Path, columns: Mapping[str, str], rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Missing columns default to null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_dataset(
    output_dir: Path,
    seed: int = 1,
    empty: bool = False,
    only: Collection[str] | None = None,
) -> Path:
    """Write all tables, or those in ``only``, and return the directory. If ``empty``, only the control table has rows."""
    rng = random.Random(seed)

    def write_if_selected(
        name: str, columns: Mapping[str, str], rows: list[dict]
    ) -> None:
        if only is None or name in only:
            write_table(
                output_dir / f"{name}.parquet",
                columns,
                [] if empty and name != "etl_control" else rows,
            )

    for name, entity in ENTITIES.items():
        rows = _generate_rows(rng, entity.landed_columns, _ROW_COUNTS[name])
        write_if_selected(
            f"raw_{name}",
            entity.landed_columns,
            _inject_rescued_data(rng, rows, entity.integer_columns),
        )
    for flat_file, count in ((MARKETING_SPEND, 150), (SUPPLIER_PRICES, 30)):
        columns = {
            name: dtype if dtype == "bigint" else "string"
            for name, dtype in flat_file.columns.items()
        }
        write_if_selected(flat_file.name, columns, _generate_rows(rng, columns, count))
    write_if_selected("order_messages", MESSAGE_COLUMNS, _generate_messages(rng))
    write_if_selected("run_audit", AUDIT_COLUMNS, _generate_audit_records(rng))
    write_if_selected("etl_control", CONTROL_COLUMNS, _make_control_rows())
    return output_dir
