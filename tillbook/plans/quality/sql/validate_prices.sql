SELECT *, if(unit_price > 0, 'valid', 'rejected') AS verdict FROM order_items
