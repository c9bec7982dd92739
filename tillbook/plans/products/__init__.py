"""Reports on product sales, pricing, and the cost of discounts and returns."""
