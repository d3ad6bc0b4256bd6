"""Reports on sales, products, clients and baskets. Most of them read `plans.facts`."""
