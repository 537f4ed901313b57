"""Categories, products, orders and order lines."""
