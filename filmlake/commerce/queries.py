"""Shop jobs that read from a directory of source tables. Id filters accept a single value, a list or a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.commerce import categories, documents, reports
from filmlake.commerce.entities import ShopTables
from filmlake.operators.combining import Keys, join_skewed
from filmlake.request_log.routing import get_reads_by_id
from filmlake.sources.schemas import empty_table
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Store
from filmlake.sources.tables import SourceTables

PRODUCT_SEARCHES = ("red", "Red", "l r", "get", "%")


def load_commerce(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the category, product, order and order line tables and return all order headers."""
    with Store(spark, store_dir).transaction() as tx:
        tx.replace_all(ShopTables(spark, data_dir).entity_tables())
    return tx.read("orders")


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop's categories with their product counts."""
    shop = ShopTables(spark, data_dir)
    product_counts = shop.products.groupBy("category_name").agg(
        F.count("*").alias("product_count")
    )
    return shop.categories.join(product_counts, "category_name").select(
        "category_id", "category_name", "product_count"
    )


def get_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and its category for each logged request that reads a product by id."""
    shop = ShopTables(spark, data_dir)
    read_requests = get_reads_by_id(
        SourceTables(spark, data_dir)["requests"], "/api/products", "product_id"
    )
    matches = join_skewed(
        read_requests,
        documents.build_product_documents(shop.products, shop.categories),
        "product_id",
    )
    return matches.select(
        "request_id", "product_id", "product_name", "unit_price", "category.*"
    )


def get_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents of orders read by id in the request log, flattened to one row per line."""
    shop = ShopTables(spark, data_dir)
    read_requests = materialize(
        get_reads_by_id(
            SourceTables(spark, data_dir)["requests"], "/api/orders", "order_id"
        )
    )
    products = documents.build_product_documents(shop.products, shop.categories)
    return documents.flatten_orders(
        materialize(
            documents.build_order_documents(
                shop.orders, shop.lines, products, read_requests
            )
        )
    )


def products_by_category(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    product_ids: Keys = None,
    category_ids: Keys = None,
) -> DataFrame:
    """Export products with their category nested and return the flattened rows."""
    shop = ShopTables(spark, data_dir)
    product_documents = documents.build_product_documents(
        shop.products, shop.categories, product_ids, category_ids
    )
    with Store(spark, store_dir).transaction() as tx:
        products = tx.replace("products_by_category", product_documents)
    return products.select("product_id", "product_name", "unit_price", "category.*")


def products_by_name(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = PRODUCT_SEARCHES
) -> DataFrame:
    """Find products whose name contains any of the given literal, case-sensitive substrings."""
    matches = reports.find_products(ShopTables(spark, data_dir).products, texts)
    return matches.select("search_text", "product_id", "product_name", "unit_price")


def order_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: Keys = None,
) -> DataFrame:
    """Export one nested document per order and return the stored documents, flattened to one row per line."""
    shop = ShopTables(spark, data_dir)
    products = documents.build_product_documents(shop.products, shop.categories)
    with Store(spark, store_dir).transaction() as tx:
        tx.replace(
            "order_documents",
            documents.build_order_documents(
                shop.orders, shop.lines, products, order_ids
            ),
        )
    return documents.flatten_orders(
        tx.read("order_documents", documents.ORDER_DOCUMENT_SCHEMA)
    )


def lines_by_order(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: Keys = None,
) -> DataFrame:
    """Export order lines with their order and product nested and return the flattened rows."""
    shop = ShopTables(spark, data_dir)
    with Store(spark, store_dir).transaction() as tx:
        lines = tx.replace(
            "lines_by_order",
            documents.build_line_documents(
                shop.lines, shop.orders, shop.products, order_ids
            ),
        )
    return lines.select(
        *shop.lines.columns, "order.*", "product.product_name", "product.unit_price"
    )


def lines_by_product(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    product_ids: Keys = None,
) -> DataFrame:
    """Export nested order lines sorted by product and return a summary of each product's order history."""
    shop = ShopTables(spark, data_dir)
    line_documents = documents.build_line_documents(
        shop.lines, shop.orders, shop.products, product_ids=product_ids
    )
    with Store(spark, store_dir).transaction() as tx:
        # Include order_id in the sort key so a high-volume product can span several files, avoiding skew.
        lines = tx.replace(
            "lines_by_product", line_documents.orderBy("product_id", "order_id")
        )
    return reports.summarize_product_orders(lines)


def audit_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that are duplicated or are missing their order, product or category."""
    shop = ShopTables(spark, data_dir)
    return reports.find_invalid_lines(shop.lines, shop.orders, shop.products)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, line count and revenue after discounts per category and month."""
    shop = ShopTables(spark, data_dir)
    return reports.compute_monthly_revenue(shop.lines, shop.orders, shop.products)


def maintain_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the logged creates, updates and deletes by id and return the resulting categories."""
    with Store(spark, store_dir).transaction() as tx:
        categories.apply_category_requests(tx, _load_category_requests(spark, data_dir))
    return categories.read_stored_categories(tx)


def create_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the requests by id, then insert the categories created without an id and return their assigned ids."""
    requests = materialize(_load_category_requests(spark, data_dir))
    with Store(spark, store_dir).transaction() as tx:
        categories.apply_category_requests(tx, requests)
        categories.add_categories(tx, requests)
    return tx.read("added_categories")


def category_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged category requests by id and return the service's point-in-time response to each."""
    requests_with_id = _load_category_requests(spark, data_dir).filter(
        "category_id IS NOT NULL"
    )
    return categories.build_responses(
        categories.evaluate_requests(
            requests_with_id, empty_table(spark, categories.SCHEMA)
        )
    )


def _load_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.parse_category_requests(SourceTables(spark, data_dir)["requests"])
