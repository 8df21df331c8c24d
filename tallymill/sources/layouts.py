"""Definitions of the delimited input feeds, their file layouts and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from tallymill.sources import schemas
from tallymill.sources.dialects import (
    Dialect,
    PipeDelimitedDialect,
    UnquotedCsvDialect,
    QuotedCsvDialect,
)


@dataclass(frozen=True)
class Feed:
    """An input folder of delimited files. `table` is the name of its raw lines table in a data folder."""

    table: str
    dialect: Dialect
    header_prefixes: tuple[str, ...]

    @property
    def layouts(self) -> list[Layout]:
        return [layout for layout in LAYOUTS if layout.feed is self]


@dataclass(frozen=True)
class Layout:
    """The schema of one kind of file in a feed. Files are matched by name prefix, never by field count."""

    name: str
    feed: Feed
    file_prefix: str
    columns: schemas.Columns

    def index(self, column: str) -> int:
        return list(self.columns).index(column)


RETAIL_FEED = Feed("retail_csv_lines", QuotedCsvDialect(), ("Row ID",))
ORDER_FEED = Feed(
    "order_tbl_lines", PipeDelimitedDialect(), ("Customer ID", "Order ID")
)
VIEWING_FEED = Feed("viewing_csv_lines", UnquotedCsvDialect(), ("id_",))
FEEDS = (RETAIL_FEED, ORDER_FEED, VIEWING_FEED)

SALES = Layout("sales", RETAIL_FEED, "", schemas.SALE)
CUSTOMERS = Layout("customers", ORDER_FEED, "customers", schemas.CUSTOMER)
ORDERS = Layout("orders", ORDER_FEED, "orders", schemas.ORDER)
VIEWINGS = Layout("viewings", VIEWING_FEED, "viewings", schemas.VIEWING)
TITLES = Layout("titles", VIEWING_FEED, "titles", schemas.TITLE)
MEMBERS = Layout("members", VIEWING_FEED, "members", schemas.MEMBER)
LOCATIONS = Layout("locations", VIEWING_FEED, "locations", schemas.LOCATION)
LAYOUTS = (SALES, CUSTOMERS, ORDERS, VIEWINGS, TITLES, MEMBERS, LOCATIONS)
