"""Storage layout of the streaming tables under a single root folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from tillhouse.functions.times import DAY, SECOND
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import KeyedTable, StoredTable
from tillhouse.streaming.events import DECODED_COLUMNS, EVENT_COLUMNS
from tillhouse.streaming.matching import MATCH_COLUMNS
from tillhouse.streaming.tables import CHECKPOINT, StreamTable
from tillhouse.streaming.windows import ARRIVAL_COLUMNS, REVENUE_COLUMNS

QUARANTINE_COLUMNS = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "reason": "string",
    "msg_value": "string",
}

_SECONDS_PER_RANGE = 30 * DAY // SECOND
# Each micro-batch rewrites the ranges it affects, so a range is sized to roughly one file.
_ORDERS_PER_RANGE = 2**18


@dataclass(frozen=True)
class EventStore:
    """The tables under ``root``, each with its own checkpoint. Any application can resume from the same root."""

    root: Folder

    @property
    def bronze(self) -> StreamTable:
        """All raw, unparsed messages."""
        return StreamTable(self.root / "bronze_messages", DECODED_COLUMNS)

    @property
    def silver(self) -> StreamTable:
        """Typed events, deduplicated by event id."""
        return StreamTable(self.root / "silver_events", EVENT_COLUMNS)

    @property
    def gold(self) -> StreamTable:
        """Closed five-minute revenue windows."""
        return StreamTable(self.root / "gold_revenue", REVENUE_COLUMNS)

    @property
    def valid_events(self) -> StreamTable:
        """Events that pass validation, including duplicates."""
        return StreamTable(self.root / "valid_events", EVENT_COLUMNS)

    @property
    def quarantine(self) -> StreamTable:
        """Messages that fail validation, with their rejection reasons."""
        return StreamTable(self.root / "quarantined_messages", QUARANTINE_COLUMNS)

    @property
    def arrivals(self) -> StreamTable:
        """Placed order counts per city for closed sliding windows."""
        return StreamTable(self.root / "order_arrivals", ARRIVAL_COLUMNS)

    @property
    def payment_matches(self) -> StreamTable:
        """Placed orders joined to their payments, including unpaid orders."""
        return StreamTable(self.root / "payment_matches", MATCH_COLUMNS)

    @property
    def order_states(self) -> KeyedTable:
        """The current state of each order."""
        return KeyedTable(self.root / "order_states", "order_id", _ORDERS_PER_RANGE)

    @property
    def category_revenue(self) -> KeyedTable:
        """Payment counts and revenue per hour and category."""
        return KeyedTable(
            self.root / "category_revenue", "hour_start", _SECONDS_PER_RANGE
        )

    @property
    def all_payments(self) -> KeyedTable:
        """All Bronze payments as of the last repair, including late arrivals, partitioned by day."""
        return KeyedTable(self.root / "all_payments", "event_ts", DAY // SECOND)

    @property
    def recounted_revenue(self) -> KeyedTable:
        """Revenue windows recomputed from ``all_payments``, including open ones, each with its latest payment."""
        return KeyedTable(
            self.root / "recounted_revenue", "window_start", _SECONDS_PER_RANGE
        )

    @property
    def corrected_revenue(self) -> KeyedTable:
        """A copy of ``gold`` corrected for late-arriving payments."""
        return KeyedTable(
            self.root / "corrected_revenue", "window_start", _SECONDS_PER_RANGE
        )

    @property
    def product_counts(self) -> StoredTable:
        """The running summary of the most-ordered products."""
        return StoredTable(self.root / "product_counts")

    @property
    def daily_summary(self) -> StoredTable:
        """Daily orders and revenue, as of the last hourly job."""
        return StoredTable(self.root / "daily_summary")

    def superseded_folders(
        self, other_checkpoints: Iterable[Folder] = ()
    ) -> list[Folder]:
        """Return compacted Bronze, Silver and Gold folders not needed by this store's streams or ``other_checkpoints``."""
        checkpoints = [
            *(self.root / name / CHECKPOINT for name in self.root.names()),
            *other_checkpoints,
        ]
        tables = (self.bronze, self.silver, self.gold)
        return [
            folder
            for table in tables
            for folder in table.superseded_folders(checkpoints)
        ]
