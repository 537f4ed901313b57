"""Denormalized product, order line and order documents. Rows with a missing parent are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import Keys, filter_by_keys
from filmlake.operators.nesting import PAGE_SIZE, nest_children, pack_struct

ORDER_DOCUMENT_SCHEMA = """
    order_id bigint, order_date timestamp_ntz, customer_id bigint, page int, page_count int, lines_total bigint,
    lines array<struct<
        product_id: bigint, quantity: double, price: double, discount: double,
        product: struct<
            product_name: string, unit_price: double, brand: string, size: int,
            category: struct<category_id: bigint, category_name: string>>>>
"""


def build_product_documents(
    products: DataFrame,
    categories: DataFrame,
    product_ids: Keys = None,
    category_ids: Keys = None,
) -> DataFrame:
    """Return products with a nested ``category`` struct, optionally filtered by product or category id."""
    selected_categories = filter_by_keys(categories, "category_id", category_ids)
    category_structs = selected_categories.select(
        "category_name", F.struct(*categories.columns).alias("category")
    )
    return (
        filter_by_keys(products, "product_id", product_ids)
        .join(category_structs, "category_name")
        .drop("category_name")
    )


def build_line_documents(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    order_ids: Keys = None,
    product_ids: Keys = None,
) -> DataFrame:
    """Return order lines with nested ``order`` and ``product`` structs, optionally filtered by order or product id."""
    return (
        filter_by_keys(
            filter_by_keys(lines, "order_id", order_ids), "product_id", product_ids
        )
        .join(pack_struct(products, "product_id", "product"), "product_id")
        .join(pack_struct(orders, "order_id", "order"), "order_id")
    )


def build_order_documents(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    order_ids: Keys = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return orders with nested ``lines``, optionally filtered by id. ``products`` comes from ``build_product_documents``."""
    enriched_lines = filter_by_keys(lines, "order_id", order_ids).join(
        pack_struct(products, "product_id", "product"), "product_id"
    )
    return nest_children(
        filter_by_keys(orders, "order_id", order_ids),
        "order_id",
        {"lines": enriched_lines},
        page_size,
    )


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Explode order documents to one row per line. An order without lines yields one row with null line columns."""
    return documents.withColumn("line", F.explode_outer("lines")).select(
        "order_id",
        "order_date",
        "customer_id",
        F.col("lines_total").alias("line_count"),
        "line.product_id",
        "line.product.product_name",
        "line.product.category.category_name",
        "line.quantity",
        "line.price",
        "line.discount",
    )
