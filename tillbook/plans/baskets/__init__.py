"""Market basket analysis. A basket is the set of product IDs in one completed order, including unknown products."""
