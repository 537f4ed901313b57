"""Search, data quality checks and aggregations for products and order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.times import start_of_month
from filmlake.operators.combining import flag_key_exists


def find_products(products: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """Return one row per product and ``search_text`` found in its name as a literal, case-sensitive substring."""
    search_text = F.explode(
        F.lit(sorted(set(search_texts))).cast("array<string>")
    ).alias("search_text")
    return products.select(search_text, "*").filter(
        F.contains("product_name", "search_text")
    )


def find_invalid_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the ``(order_id, product_id)`` pairs that are duplicated or missing their order, product or category."""
    line_counts = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("line_count")
    )
    return (
        flag_key_exists(line_counts, orders, "order_id", "has_order")
        .join(
            products.selectExpr("product_id", "category_name IS NULL AS uncategorised"),
            "product_id",
            "left",
        )
        .selectExpr(
            *line_counts.columns,
            "NOT has_order AS missing_order",
            "uncategorised IS NULL AS missing_product",
            "uncategorised IS TRUE AS missing_category",
        )
        .filter(
            "line_count > 1 OR missing_order OR missing_product OR missing_category"
        )
    )


def compute_monthly_revenue(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute order count, line count and revenue after discounts per category and month.

    Lines are pre-aggregated by order and category, which avoids a distinct count of orders.
    """
    return (
        lines.join(products.filter("category_name IS NOT NULL"), "product_id")
        .groupBy("order_id", "category_name")
        .agg(
            F.count("*").alias("lines"),
            F.expr("sum(price * (1 - discount))").alias("revenue"),
        )
        .join(orders.filter("order_date IS NOT NULL"), "order_id")
        .groupBy(
            "category_name", start_of_month(F.col("order_date")).alias("order_month")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def summarize_product_orders(line_documents: DataFrame) -> DataFrame:
    """Aggregate ``build_line_documents`` output by product: line and order counts, quantity and order date range."""
    return line_documents.groupBy("product_id", "product.product_name").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order.order_date").alias("first_order_date"),
        F.max("order.order_date").alias("last_order_date"),
    )
