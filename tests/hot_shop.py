"""Synthetic skewed test dataset in which each hot key accounts for a third of a table's rows."""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.odd_shop import write_edge_case_dataset, write_table
from tillhouse.functions.times import utc
from tillhouse.model import ENTITIES, MARKETING_SPEND, ORDER_STATUSES, SUPPLIER_PRICES
from tillhouse.sources.broker import MESSAGE_COLUMNS
from tillhouse.streaming.events import EVENT_TYPES

ROW_COUNT = 9000
_FILES_PER_TABLE = 12
_HOT_KEY = 1


def _hash_bucket(number: int, num_buckets: int) -> int:
    """Hash a row number to a deterministic pseudo-random bucket in ``[0, num_buckets)``."""
    return number * 2654435761 % 1000003 % num_buckets


def _skewed_value(hot_remainder: int, number: int, default, hot=_HOT_KEY):
    return hot if number % 3 == hot_remainder else default


def _common_columns(number: int) -> dict:
    """Build the columns shared by all raw tables. Every third row is a version of the same hot key."""
    updated_at = utc(2026, 5, 20) + timedelta(minutes=5 * number)
    ingest_date = date(2026, 5 + _hash_bucket(number, 3), 1)
    return {
        "key": _skewed_value(0, number, number),
        "created_at": updated_at,
        "updated_at": updated_at,
        "ingest_date": ingest_date,
    }


def _pick_non_hot_key(number: int) -> int:
    return 3 * _hash_bucket(number, ROW_COUNT // 3) + 2


def _make_customer(number: int) -> dict:
    return {
        "email": f"p{_skewed_value(1, number, number)}@example.org",
        "city": f"City {_skewed_value(2, number, _hash_bucket(number, 90))}",
        "signup_date": date(2024, 1, 1),
    }


def _make_product(number: int) -> dict:
    category = f"Kind {_skewed_value(1, number, _hash_bucket(number, 30))}"
    return {"product_name": "Thing", "category": category, "unit_price": Decimal(9)}


def _make_order(number: int) -> dict:
    return {
        "customer_id": _skewed_value(2, number, _pick_non_hot_key(number), hot=2),
        "order_date": date(2025, 6, 1)
        + timedelta(_skewed_value(1, number, _hash_bucket(number, 390))),
        "status": ORDER_STATUSES[
            _skewed_value(1, number, _hash_bucket(number, 5), hot=2)
        ],
        "order_amount": Decimal(_hash_bucket(number, 500)),
    }


def _make_item(number: int) -> dict:
    return {
        "order_id": _skewed_value(1, number, _pick_non_hot_key(number), hot=4),
        "product_id": _skewed_value(2, number, number),
        "quantity": 1,
        "item_price": Decimal(_hash_bucket(number, 50)),
    }


def _make_payment(number: int) -> dict:
    order_id = _skewed_value(1, number, _pick_non_hot_key(number), hot=4)
    return {
        "order_id": order_id,
        "amount": Decimal(5),
        "method": "UPI",
        "paid_at": utc(2026, 6, 1),
    }


def _make_message(number: int) -> dict:
    """Build a message. A third duplicate one event, a third share an order, and a third share a product and city."""
    event_number = _skewed_value(0, number, number, hot=0)
    sent_at = utc(2026, 6, 28) + event_number * timedelta(days=3) / ROW_COUNT
    payload = {
        "event_id": f"e{event_number}",
        "event_type": EVENT_TYPES[_hash_bucket(event_number, 2)],
        "event_ts": sent_at.isoformat(timespec="milliseconds"),
        "order_id": _skewed_value(1, event_number, event_number // 6),
        "product_id": _skewed_value(2, event_number, event_number),
        "city": f"City {_skewed_value(2, event_number, _hash_bucket(event_number, 90))}",
        "order_amount": 2,
    }
    metadata = {
        "topic": "orders",
        "msg_partition": _skewed_value(0, number, _hash_bucket(number, 8)),
        "msg_offset": number,
    }
    return {
        "msg_value": json.dumps(payload).encode(),
        "msg_timestamp": sent_at,
        **metadata,
    }


def write_skewed_dataset(output_dir: Path) -> Path:
    """Write the dataset to ``output_dir`` and return that path. Large tables are directories of part files."""
    write_edge_case_dataset(output_dir, only=("etl_control", "run_audit"))

    def write_part_files(table_name: str, columns, rows: list[dict]) -> None:
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(_FILES_PER_TABLE):
            part_rows = rows[
                part
                * len(rows)
                // _FILES_PER_TABLE : (part + 1)
                * len(rows)
                // _FILES_PER_TABLE
            ]
            write_table(
                output_dir / f"{table_name}.parquet" / f"{part}.parquet",
                columns,
                part_rows,
            )

    for entity, make_row in zip(
        ENTITIES.values(),
        (_make_customer, _make_product, _make_order, _make_item, _make_payment),
    ):
        rows = [
            {entity.key: _common_columns(n)["key"], **_common_columns(n), **make_row(n)}
            for n in range(ROW_COUNT)
        ]
        write_part_files(f"raw_{entity.name}", entity.landed_columns, rows)
    price_rows = [
        {
            "product_id": _skewed_value(0, n, n, hot=3),
            "supplier_name": f"Supplier {_skewed_value(1, n, _hash_bucket(n, 90))}",
            "supplier_cost": "4",
            "effective_date": str(date(2024, 1, 1) + timedelta(_hash_bucket(n, 300))),
        }
        for n in range(ROW_COUNT)
    ]
    write_part_files(
        SUPPLIER_PRICES.name,
        dict.fromkeys(SUPPLIER_PRICES.columns, "string") | {"product_id": "bigint"},
        price_rows,
    )
    spend_rows = [
        {
            "spend_date": str(_make_order(n)["order_date"]),
            "channel": "Search",
            "campaign": f"c{n}",
            "spend_amount": "1",
        }
        for n in range(ROW_COUNT)
    ]
    write_part_files(
        MARKETING_SPEND.name,
        dict.fromkeys(MARKETING_SPEND.columns, "string"),
        spend_rows,
    )
    write_part_files(
        "order_messages", MESSAGE_COLUMNS, [_make_message(n) for n in range(ROW_COUNT)]
    )
    return output_dir
