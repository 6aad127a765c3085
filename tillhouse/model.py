"""The shop's table definitions: schemas, primary keys, validation rules and allowed values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import Enum

RESCUED_DATA = "_rescued_data"
INGEST_DATE = "ingest_date"

# Allowed values for order status and payment method in the source database.
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled", "Returned")
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet", "COD")


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


CALENDAR = Period(date(2024, 1, 1), date(2026, 12, 31))


class RefreshMode(Enum):
    """How a cleaned batch is written to its Silver table."""

    REPLACE = "replace"
    NEWER_WINS = "newer_wins"
    INSERT_ONLY = "insert_only"


@dataclass(frozen=True)
class Entity:
    """A table in the shop's source database.

    Attributes:
        columns: Name and Silver type of each column. The first is the primary key.
        version: The column used to pick the latest of several rows with the same key.
        required: The columns that must be populated in a valid row, in validation order.
        minimum: The minimum valid value for each required column that has one.
    """

    name: str
    columns: Mapping[str, str]
    version: str
    refresh: RefreshMode
    required: tuple[str, ...]
    minimum: Mapping[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def integer_columns(self) -> list[str]:
        """The id and count columns, whose values ingestion may have moved into the rescued data column."""
        return [
            name for name, data_type in self.columns.items() if data_type == "bigint"
        ]

    @property
    def landed_columns(self) -> dict[str, str]:
        return {**self.columns, RESCUED_DATA: "string", INGEST_DATE: "date"}


@dataclass(frozen=True)
class FlatFile:
    """A CSV source. It has no primary key and is fully reloaded on every run."""

    name: str
    columns: Mapping[str, str]

    @property
    def cell_columns(self) -> dict[str, str]:
        """The raw schema as delivered and ingested, with every column typed as string."""
        return dict.fromkeys(self.columns, "string")


CUSTOMERS = Entity(
    name="customers",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "signup_date": "date",
        "updated_at": "timestamp",
    },
    version="updated_at",
    refresh=RefreshMode.REPLACE,
    required=("customer_id",),
)

PRODUCTS = Entity(
    name="products",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(10,2)",
        "updated_at": "timestamp",
    },
    version="updated_at",
    refresh=RefreshMode.REPLACE,
    required=("product_id", "product_name", "category", "unit_price"),
    minimum={"unit_price": 0},
)

ORDERS = Entity(
    name="orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "order_amount": "decimal(12,2)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    version="updated_at",
    refresh=RefreshMode.NEWER_WINS,
    required=("order_id",),
)

ORDER_ITEMS = Entity(
    name="order_items",
    columns={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "item_price": "decimal(10,2)",
        "created_at": "timestamp",
    },
    version="created_at",
    refresh=RefreshMode.INSERT_ONLY,
    required=("order_item_id", "order_id", "product_id", "quantity", "item_price"),
    minimum={"quantity": 1, "item_price": 0},
)

PAYMENTS = Entity(
    name="payments",
    columns={
        "payment_id": "bigint",
        "order_id": "bigint",
        "amount": "decimal(12,2)",
        "method": "string",
        "paid_at": "timestamp",
        "updated_at": "timestamp",
    },
    version="updated_at",
    refresh=RefreshMode.NEWER_WINS,
    required=("payment_id", "order_id", "amount", "method"),
    minimum={"amount": 0},
)

MARKETING_SPEND = FlatFile(
    name="marketing_spend",
    columns={
        "spend_date": "date",
        "channel": "string",
        "campaign": "string",
        "spend_amount": "decimal(18,2)",
        "clicks": "int",
    },
)

SUPPLIER_PRICES = FlatFile(
    name="supplier_price_list",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "supplier_name": "string",
        "supplier_cost": "decimal(18,2)",
        "effective_date": "date",
    },
)

ENTITIES = {
    entity.name: entity
    for entity in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
}
FLAT_FILES = {
    flat_file.name: flat_file for flat_file in (MARKETING_SPEND, SUPPLIER_PRICES)
}
SILVER_TABLES: dict[str, Entity | FlatFile] = {**ENTITIES, **FLAT_FILES}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
