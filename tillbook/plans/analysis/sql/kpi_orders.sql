SELECT order_count, order_count_prior, orders_yoy_pct FROM $headline
