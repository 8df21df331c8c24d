"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

# `record_no` is a line's position within its source directory; later lines have higher numbers.
LINE = {"record_no": "bigint", "file_name": "string", "line": "string"}

SALE = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "string",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "decimal(18,4)",
    "quantity": "double",
    "discount": "decimal(18,4)",
    "profit": "decimal(18,4)",
}

CUSTOMER = {
    "c_custkey": "bigint",
    "c_name": "string",
    "c_address": "string",
    "c_nationkey": "int",
    "c_phone": "string",
    "c_acctbal": "decimal(12,2)",
    "c_mktsegment": "string",
    "c_comment": "string",
}

ORDER = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "decimal(12,2)",
    "o_orderdate": "date",
    "o_orderpriority": "string",
    "o_clerk": "string",
    "o_shippriority": "int",
    "o_comment": "string",
}

VIEWING = {
    "viewing_id": "bigint",
    "member_id": "bigint",
    "title_id": "bigint",
    "device_id": "bigint",
    "location_id": "bigint",
    "start_date_id": "string",
    "start_hour_id": "int",
    "watch_seconds": "double",
    "is_complete": "string",
    "viewing_cost": "decimal(18,4)",
}

TITLE = {
    "title_id": "bigint",
    "title_name": "string",
    "content_type": "string",
    "main_genre": "string",
    "secondary_genres": "string",
    "runtime_minutes": "int",
    "is_original": "string",
    "origin_country": "string",
    "original_language": "string",
    "added_date": "date",
    "minimum_age": "int",
}

CONTENT_TYPES = ("Film", "Series", "Documentary", "Short")

MEMBER = {
    "member_id": "bigint",
    "country": "string",
    "age": "int",
    "age_band": "string",
    "gender": "string",
    "signup_date": "date",
    "tenure_months": "int",
    "plan": "string",
    "main_device": "string",
    "status": "string",
}

LOCATION = {
    "location_id": "bigint",
    "country": "string",
    "region": "string",
    "city": "string",
    "utc_offset": "string",
    "language": "string",
    "currency": "string",
    "population": "bigint",
    "mean_income": "decimal(12,2)",
    "internet_penetration": "decimal(5,4)",
}

WEIGHT = {
    "feature": "string",
    "title_id": "bigint",
    "member_id": "bigint",
    "level": "string",
    "weight": "double",
}

_RECORD_NO_SCHEMA = {"record_no": "bigint"}
_LOADED_AT_SCHEMA = {"loaded_at": "timestamp_ntz"}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "corpus_lines": LINE,
    "retail_csv_lines": LINE,
    "order_tbl_lines": LINE,
    "viewing_csv_lines": LINE,
    "viewings": VIEWING | _LOADED_AT_SCHEMA,
    "titles": _RECORD_NO_SCHEMA | TITLE | _LOADED_AT_SCHEMA,
    "members": _RECORD_NO_SCHEMA | MEMBER | _LOADED_AT_SCHEMA,
    "locations": LOCATION,
    "store_order_rows": SALE,
    "completion_model": _RECORD_NO_SCHEMA | WEIGHT,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
