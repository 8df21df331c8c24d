"""Store the denormalized retail order lines as a star schema with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.concurrency import run_concurrently
from tallymill.errors import ReconciliationError
from tallymill.functions.parsing import non_empty
from tallymill.operators.aggregates import union_with_tag
from tallymill.operators.joins import Dimension, join_star
from tallymill.operators.ordering import with_row_number
from tallymill.sources.schemas import SALE
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

FACT_TABLE = "sales"


@dataclass(frozen=True)
class StarDimension:
    """A dimension with one row per natural key (`identity`), including null, and its latest non-null `attributes`."""

    name: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key, *self.identity, *self.attributes

    def signature(self) -> Column:
        """Serialize the natural key to a non-null JSON join key, aliased to the dimension name."""
        return F.to_json(F.struct(*self.identity)).alias(self.name)

    def updated(self, store: Store, source_df: DataFrame) -> DataFrame:
        """Return the updated dimension, preserving existing surrogate keys and rows missing from the source."""

        def latest_non_null(name: str) -> Column:
            has_key_and_value = F.isnotnull(name) & F.isnotnull(self.identity[0])
            return F.max(F.when(has_key_and_value, F.struct("row_id", name)))[
                name
            ].alias(name)

        incoming_df = source_df.groupBy(*self.identity).agg(
            self.signature(), *map(latest_non_null, self.attributes)
        )
        if self.name not in store:
            return with_row_number(incoming_df, [self.name], self.key).select(
                *self.columns
            )

        incoming_df = materialize(incoming_df)
        existing_df = store.read(self.name).select("*", self.signature())
        max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
        new_df = with_row_number(
            incoming_df.join(existing_df, self.name, "left_anti"), [self.name], self.key
        )
        matched_df = incoming_df.join(
            existing_df.select(self.name, self.key), self.name
        )
        retained_df = existing_df.join(incoming_df, self.name, "left_anti")
        merged_df = (
            new_df.withColumn(self.key, F.col(self.key) + max_key)
            .unionByName(matched_df)
            .unionByName(retained_df)
        )
        return materialize(merged_df.select(*self.columns))


DIMENSIONS = (
    StarDimension("customer", ("customer_id",), ("customer_name", "segment")),
    StarDimension(
        "product", ("product_id",), ("product_name", "category", "sub_category")
    ),
    StarDimension("place", ("country", "region", "state", "city", "postal_code")),
)


def _check_referential_integrity(written: Mapping[str, DataFrame]) -> None:
    def find_invalid_keys(dim: StarDimension) -> DataFrame:
        unique_keys_df = (
            written[dim.name].groupBy(dim.key).count().filter(F.col("count") == 1)
        )
        return (
            written[FACT_TABLE]
            .select(dim.key)
            .distinct()
            .join(unique_keys_df, dim.key, "left_anti")
            .toDF("key")
        )

    if violation := union_with_tag(
        {dim.name: find_invalid_keys(dim) for dim in DIMENSIONS}, "table"
    ).first():
        raise ReconciliationError(
            f"key {violation.key} does not have exactly one row in {violation.table}"
        )


def build_retail_star(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store the order lines as a fact table with customer, product and place dimensions, and return them joined.

    A rerun overwrites the fact table and preserves all previously assigned surrogate keys.
    """
    columns = [
        non_empty(name).alias(name) if sql_type == "string" else name
        for name, sql_type in SALE.items()
    ]
    store = Store(spark, store_path)
    source_df = read_table(spark, data_dir, "store_order_rows").select(*columns)
    dim_dfs = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, [partial(dim.updated, store, source_df) for dim in DIMENSIONS]
            ),
        )
    )

    dim_columns = [name for dim in DIMENSIONS for name in dim.columns]
    fact_df = source_df.select(
        *(name for name in SALE if name not in dim_columns),
        *(dim.signature() for dim in DIMENSIONS),
    )
    key_lookups = [
        Dimension(dim_df.select(dim.signature(), dim.key), dim.name, "left")
        for dim, dim_df in dim_dfs.items()
    ]
    store.commit(
        store.replace(
            FACT_TABLE,
            join_star(fact_df, key_lookups).drop(*(dim.name for dim in DIMENSIONS)),
        ),
        *(store.replace(dim.name, dim_df) for dim, dim_df in dim_dfs.items()),
        check=_check_referential_integrity,
    )
    joined_df = join_star(
        store.read(FACT_TABLE),
        [Dimension(store.read(dim.name), dim.key) for dim in DIMENSIONS],
    )
    return joined_df.select(
        "row_id", "order_id", "order_date", *dim_columns, "sales", "profit"
    )
