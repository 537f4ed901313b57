"""Shop entities mapped from the source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.scans import number_rows
from filmlake.sources.tables import SourceTables

DELIVERY_DAYS = 28


class ShopTables:
    """Source tables mapped to the shop schema. A product's category comes from ``p_type``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._raw = SourceTables(spark, data_dir)

    @property
    def products(self) -> DataFrame:
        """One row per product, with its category name."""
        return self._raw["part"].selectExpr(
            "p_partkey AS product_id",
            "p_name AS product_name",
            "p_retailprice AS unit_price",
            "p_brand AS brand",
            "p_size AS size",
            "p_type AS category_name",
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Distinct product categories, with ids assigned in alphabetical order."""
        category_names = self.products.select("category_name").dropna().distinct()
        return number_rows(category_names, ["category_name"], "category_id").select(
            "category_id", "category_name"
        )

    @property
    def orders(self) -> DataFrame:
        """Order header columns, shared by all lines of an order."""
        return self._raw["orders"].selectExpr(
            "o_orderkey AS order_id",
            "o_orderdate AS order_date",
            "o_custkey AS customer_id",
        )

    @property
    def lines(self) -> DataFrame:
        """Order lines without deduplication; a product can appear more than once in an order."""
        return self._raw["lineitem"].selectExpr(
            "l_orderkey AS order_id",
            "l_partkey AS product_id",
            "l_quantity AS quantity",
            "l_extendedprice AS price",
            "l_discount AS discount",
        )

    def entity_tables(self) -> dict[str, DataFrame]:
        """Return the four entity tables to persist, each with one row per primary key."""
        grouped_lines = self.lines.filter("product_id IS NOT NULL").groupBy(
            "order_id", "product_id"
        )
        return {
            "categories": self.categories,
            "products": self.products.join(
                self.categories, "category_name", "left"
            ).drop("category_name"),
            "orders": self._orders_with_shipping(),
            "order_lines": grouped_lines.agg(
                F.sum("quantity").alias("quantity"),
                F.sum("price").alias("price"),
                F.expr("try_divide(sum(price * discount), sum(price))").alias(
                    "discount"
                ),
            ),
        }

    def _orders_with_shipping(self) -> DataFrame:
        """Return orders with shipping details. ``shipped_date`` is the latest line ship date, or null if unfulfilled."""
        shipments = (
            self._raw["lineitem"]
            .groupBy("l_orderkey")
            .agg(F.max("l_shipdate").alias("last_shipment"))
        )
        recipients = self._raw["customer"].join(
            self._raw["nation"], F.expr("c_nationkey = n_nationkey"), "left"
        )
        return (
            self._raw["orders"]
            .join(shipments, F.expr("o_orderkey = l_orderkey"), "left")
            .join(recipients, F.expr("o_custkey = c_custkey"), "left")
            .selectExpr(
                "o_orderkey AS order_id",
                "o_orderdate AS order_date",
                f"o_orderdate + INTERVAL {DELIVERY_DAYS} DAYS AS required_date",
                "if(o_orderstatus = 'F', last_shipment, NULL) AS shipped_date",
                "c_name AS ship_name",
                "n_name AS ship_city",
            )
        )
